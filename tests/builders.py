"""Test data builders for small exports, landing files and topics. All data is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.topic import MESSAGE_SCHEMA, read_recorded_stream
from tallyhouse.warehouse import tables

_LINE_SCHEMA = "line_id bigint, file_path string, line_text string"
_USER_SCHEMA = "user_id bigint, user_uuid string, is_test_user int"
EXPORT_SCHEMAS = {
    "transactions_raw": f"_ingest_seq bigint, {tables.TRANSACTION_COLUMNS},"
    " _batch_id string, _source string, _loaded_at timestamp",
    "cancellations_raw": tables.CANCELLATIONS_RAW.schema,
    "exchange_rates_raw": tables.EXCHANGE_RATES_RAW.schema,
    "users": _USER_SCHEMA,
    "user_updates": f"update_seq bigint, {_USER_SCHEMA}, inserted_at timestamp",
    "test_users": tables.TEST_USERS.schema,
    "promo_codes": tables.PROMO_CODES.schema,
    "transaction_files": _LINE_SCHEMA,
    "cancellation_files": _LINE_SCHEMA,
    "rate_files": _LINE_SCHEMA,
    "reference_files": _LINE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EPOCH = datetime(1970, 1, 1)


def utc_time(text: str) -> datetime:
    """Parse text such as ``05-01 10:30`` as a UTC time in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def day(text: str) -> date:
    return utc_time(text).date()


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [
        dict(zip([name for name, _ in fields], row, strict=True)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_export(folder: Path, **rows: list[tuple]) -> str:
    """Write an export with the given rows per table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in EXPORT_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, rows.pop(name, []))
    assert not rows, f"Unknown tables: {list(rows)}"
    return str(folder)


def deliveries(*overrides: dict) -> list[tuple]:
    """Build one raw row per override. Defaults are valid purchases by user 1 with ids from 1."""
    rows = []
    for row_number, override in enumerate(overrides, start=1):
        defaults = {
            "_ingest_seq": row_number,
            "transaction_id": row_number,
            "user_id": 1,
            "user_uuid": "u",
            "amount": 100,
            "currency": "TGRK",
            "transaction_type": "purchase",
            "promo_code_id": None,
            "status": "completed",
            "created_at": utc_time("05-01 10:00"),
            "_batch_id": "2026-05-01_10-00",
            "_source": "batch_s3",
            "_loaded_at": utc_time("05-01 10:10"),
        }
        rows.append(tuple((defaults | override).values()))
    return rows


def real_users(ids) -> list[tuple]:
    return [(user_id, f"u-{user_id}", 0) for user_id in ids]


def transaction(transaction_id, **overrides) -> str:
    """Build a valid purchase by user 1 as JSON, usable as a file line or a message payload."""
    defaults = {
        "_source": "transaction",
        "transaction_id": transaction_id,
        "user_id": "1",
        "user_uuid": "u",
        "amount": 100,
        "currency": "TGRK",
        "transaction_type": "purchase",
        "status": "completed",
        "created_at": utc_time("05-01 10:00"),
    }
    return to_json(defaults | overrides)


def cancellation(transaction_id, cancelled_at="2026-05-01 11:00:00") -> str:
    fields = {"original_transaction_id": transaction_id, "cancelled_at": cancelled_at}
    return to_json(
        {"_source": "cancellation", "reason": "error", "refund_amount": 5, **fields}
    )


def rate(timestamp: datetime, punk: float, rub: float) -> str:
    fields = {"timestamp": timestamp, "rate_tgrk_punk": punk, "rate_tgrk_rub": rub}
    return to_json({"_source": "exchange_rate", **fields})


def to_json(fields: dict) -> str:
    """Serialize to JSON, encoding timestamps as Unix seconds."""
    return json.dumps(
        fields, default=lambda timestamp: int((timestamp - EPOCH).total_seconds())
    )


class FakeLandingFolder:
    """A landing folder that tests can write input files to."""

    def __init__(self, spark, root: Path):
        self.root = root
        self.landing = LandingFolder(spark, str(root))

    def put(self, path: str, *lines: str) -> None:
        (self.root / path).parent.mkdir(parents=True, exist_ok=True)
        (self.root / path).write_text("".join(f"{line}\n" for line in lines), "utf-8")

    def put_slot(self, slot: str, *lines: str) -> None:
        self.put(f"day=2026-05-01/slot={slot}/transactions.jsonl", *lines)

    def put_users(self, *ids: int) -> None:
        self.put(
            "reference/users.jsonl",
            *[to_json({"user_id": n, "user_uuid": "u"}) for n in ids],
        )


class FakeTopic:
    """A file-backed topic. Each delivery adds one file, which is read as one micro-batch."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self._spark = spark
        self._batches = 0
        self._last_id = 0

    @property
    def stream(self):
        return read_recorded_stream(self._spark, str(self.folder), files_per_batch=1)

    def deliver(self, messages: list[tuple]) -> None:
        self._batches += 1
        temp_file = self.folder / f".{self._batches}"
        write_table(temp_file, MESSAGE_SCHEMA, messages)
        temp_file.rename(self.folder / f"{self._batches}.parquet")

    def send(
        self, *payloads: str | None, received_at: datetime = utc_time("05-01 12:00")
    ) -> None:
        first_id, self._last_id = self._last_id + 1, self._last_id + len(payloads)
        self.deliver(
            [
                (n, received_at, payload)
                for n, payload in enumerate(payloads, start=first_id)
            ]
        )


def wait_for_stream(query) -> None:
    """Wait for the stream to catch up. The first wait can end on a poll that predates the call."""
    query.processAllAvailable()
    query.processAllAvailable()

"""Generate a random export full of the edge cases the schemas allow. All data is synthetic.

Values come from small pools, so ties, duplicates and boundary values are common. Keys are skewed:
one user, one transaction id and one promo code each account for about a third of the rows. The
JSON includes deliberately malformed text.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import EPOCH, utc_time, day, to_json, write_export

_DAYS = [
    "04-27",
    "04-30",
    "05-01",
    "05-03",
    "05-04",
    "05-08",
    "05-11",
    "05-18",
    "05-25",
    "05-28",
]
_SECONDS = [
    0,
    0,
    60,
    61,
    121,
    600,
    601,
    1800,
    3599,
    3600,
    3601,
    5401,
    6900,
    7200,
    7300,
    86_399,
]
_MALFORMED_PAYLOADS = [
    '{"amount": 1',
    "[1]",
    "<p>",
    "{'amount': 1}",
    '{"amount": 1} {}',
    "null",
]
_TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%dT%H:%M:%S-01:00",
    "%Y %b %d %H:%M",
    "%d/%m/%Y %H:%M:%S",
]
_BAD_TIMES = [
    "soon",
    "",
    None,
    "2026-02-30 10:00:00",
    " 2026-05-01 10:00:00",
    1777629600,
]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.08 else common_values)

    def hot(self, max_id: int) -> int:
        return 1 if self.random() < 0.34 else self.randint(2, max_id)

    def time(self) -> datetime:
        return utc_time(self.choice(_DAYS)) + timedelta(seconds=self.choice(_SECONDS))

    def fine_time(self) -> datetime:
        return self.time() + timedelta(microseconds=self.mostly([0], [1, 500_000]))

    def user(self, user_id: int) -> tuple:
        uuid = self.mostly(
            [f"u{user_id}"], ["", f"U{user_id}", f"u{user_id + 1}", "ü", " "]
        )
        return user_id, uuid, int(user_id > 1 and self.random() < 0.15)

    def promo(self) -> tuple:
        code = self.choice(["a", "B", "", "я", "📦"])
        max_uses = self.choice([0, 3, 12, 20, 2**32 - 1])
        return self.randint(1, 10), code, max_uses, day(self.choice(_DAYS))

    def transaction(self) -> dict:
        user_id = self.hot(34)
        return {
            "transaction_id": self.mostly([self.hot(1200)], [2**32 - 1, 2]),
            "user_id": self.mostly([user_id], [None]),
            "user_uuid": (
                self.user(user_id)[1] if self.random() < 0.2 else f"u{user_id}"
            ),
            "amount": self.mostly([10, 10, 25, -10], [0, 900, 2**31 - 1, -(2**31)]),
            "currency": self.mostly(["TGRK", "PUNK", "RUB"], ["", " ", "rub", "РУБ"]),
            "transaction_type": self.mostly(
                ["purchase"] * 3 + ["refund", "transfer"], ["", "Refund"]
            ),
            "promo_code_id": self.choice([None, self.hot(12), self.randint(1, 60)]),
            "status": self.mostly(
                ["completed", "completed", "failed"], ["", " failed"]
            ),
            "created_at": self.mostly([self.fine_time()], [EPOCH, self.time()]),
        }

    def retry(self, payment: dict) -> dict:
        """Return a retry of the payment with a new id, at or just past a report window boundary."""
        delay = timedelta(seconds=self.choice([0, 60, 600, 1800, 3600]))
        return payment | {
            "transaction_id": self.randint(2000, 9000),
            "status": self.choice(["completed", "completed", "failed"]),
            "created_at": payment["created_at"]
            + delay
            + timedelta(microseconds=self.randint(0, 1)),
        }

    def cancellation(self) -> dict:
        return {
            "cancellation_id": self.choice([None, self.randint(1, 20)]),
            "original_transaction_id": self.hot(300),
            "reason": self.mostly(["fraud", "error"], ["", "Fraud", "two\nlines"]),
            "cancelled_at": self.fine_time(),
            "refund_amount": self.mostly([10, 25], [0, -5, 2**31 - 1]),
        }

    def rate(self) -> dict:
        return {
            "update_id": self.choice([None, 1, 2]),
            "timestamp": utc_time(self.choice(_DAYS[1:-2:2]))
            + timedelta(seconds=self.choice(_SECONDS)),
            "rate_tgrk_punk": self.choice([2.0, 4.0, 0.0]),
            "rate_tgrk_rub": self.choice([8.0, 16.0, -0.5]),
        }

    def on_the_wire(self, fields: dict) -> str:
        """Serialize to JSON with some fields missing, null, quoted, invalid or not in the schema."""
        payload = {"client": {"amount": "x"}} if self.random() < 0.1 else {}
        for name, value in fields.items():
            if name == "cancelled_at":
                value = self.mostly(
                    [value.strftime(self.choice(_TIME_FORMATS))], _BAD_TIMES
                )
            elif name == "user_id" and "amount" in fields:
                edge_case_ids = ["-1", 7.0, "4294967296", " 1", "01", True]
                value = self.mostly([value, str(value)], edge_case_ids)
            elif isinstance(value, int | float):
                value = self.mostly([value], [str(value), None])
            if name == "expiry_date" or self.random() > 0.01:
                payload[name] = value
        return to_json(payload)

    def message(self) -> str | None:
        event_type, make_event = self.choices(
            [("transaction", self.transaction), ("cancellation", self.cancellation)]
            + [
                ("exchange_rate", self.rate),
                (self.choice([None, 7, "Transaction"]), self.rate),
            ],
            weights=[40, 8, 1, 1],
        )[0]
        payload = self.on_the_wire(make_event() | {"_source": event_type})
        return self.mostly(
            [payload],
            [None, "", " \n", '{"amount": 1.5}', payload, *_MALFORMED_PAYLOADS],
        )

    def files(self, paths: list[str], make_event, count: int) -> list[tuple]:
        """Generate lines for ``paths``. The first file has a malformed line; the second is blank."""
        lines = [
            (self.choice(paths[2:]), self.on_the_wire(make_event()))
            for _ in range(count)
        ]
        lines += self.sample(lines, 3) + [(paths[2], " \t"), (paths[1], "")]
        lines += [
            (paths[0], self.on_the_wire(make_event())),
            (paths[0], self.choice(_MALFORMED_PAYLOADS)),
        ]
        return _add_row_numbers(lines)


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def _daily_paths(folder: str, name: str) -> list[str]:
    days = ["05-26", "05-27", "05-28", "05-29", "05-01", "05-03", "02-30", "06-02"]
    return [f"{folder}/day=2026-{d}/{name}.jsonl" for d in days] + [
        f"{folder}/{name}.jsonl.tmp"
    ]


def _generate_reference_lines(rng: _RandomDataGenerator) -> list[tuple]:
    lines = []
    for user_id in [1, *rng.choices(range(2, 32), k=45)]:
        user_id, uuid, is_test_user = rng.user(user_id)
        is_test_user = rng.choice([is_test_user, bool(is_test_user)])
        user = {"user_id": user_id, "user_uuid": uuid, "is_test_user": is_test_user}
        promo_id, code, max_uses, expiry = rng.promo()
        promo = dict(
            promo_code_id=promo_id,
            code=code,
            max_uses=max_uses,
            expiry_date=str(expiry),
        )
        lines += [
            ("reference/users.jsonl", to_json(user)),
            ("reference/test_users.jsonl", rng.on_the_wire({"test_user_uuid": uuid})),
            ("reference/promo_codes.jsonl", rng.on_the_wire(promo)),
        ]
    lines += [("reference/users.jsonl", "{}"), ("old/reference/users.jsonl", "<p>")]
    return _add_row_numbers(lines)


def write_edge_case_export(folder: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)

    def generate_lineage(file_batch, stream_batch) -> tuple:
        batch, channel = rng.choice(
            [(file_batch, "batch_s3"), (stream_batch, "stream_kafka")]
        )
        return batch, channel, rng.fine_time()

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 2)
        return rng.sample(rows, len(rows))

    def generate_daily_rows(make_event, count: int) -> list[tuple]:
        events = add_duplicates([tuple(make_event().values()) for _ in range(count)])
        return [
            event + generate_lineage(day("05-01"), day("05-03")) for event in events
        ]

    payments = [rng.transaction() for _ in range(1500)]
    payments += [rng.retry(payment) for payment in rng.choices(payments[:200], k=700)]
    events = add_duplicates([tuple(payment.values()) for payment in payments])
    raw_rows = [
        event + generate_lineage("2026-05-25_00-00", "stream_2026-05-25")
        for event in events
    ]
    slots = ["09-00", "09-10", "00-00", "00-10", "00-13", "23-50", "24-00", "9-00"]
    slot_paths = [f"day=2026-05-25/slot={slot}/transactions.jsonl" for slot in slots]
    updates = [(*rng.user(rng.randint(1, 36)), rng.fine_time()) for _ in range(50)]
    messages = _add_row_numbers([(rng.fine_time(), rng.message()) for _ in range(900)])
    return write_export(
        folder,
        transactions_raw=_add_row_numbers(raw_rows),
        cancellations_raw=generate_daily_rows(rng.cancellation, 200),
        exchange_rates_raw=generate_daily_rows(rng.rate, 30),
        users=[rng.user(user_id) for user_id in [*range(1, 31), *range(1, 9)]],
        user_updates=_add_row_numbers(updates),
        test_users=[(rng.user(rng.randint(1, 40))[1],) for _ in range(15)],
        promo_codes=[rng.promo() for _ in range(16)],
        transaction_files=rng.files(slot_paths, rng.transaction, 400),
        cancellation_files=rng.files(
            _daily_paths("cancellations", "cancellations"), rng.cancellation, 150
        ),
        rate_files=rng.files(_daily_paths("exchange_rates", "rates"), rng.rate, 30),
        reference_files=_generate_reference_lines(rng),
        topic_messages=add_duplicates(messages),
    )

"""The schemas, layout and keys of the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from tallyhouse.functions.times import month_key

MONTH = "yyyymm"


@dataclass(frozen=True)
class Table:
    """A table definition.

    Rows are partitioned by the month of ``month_of`` and sorted by ``sort_by`` within each file.
    Appending to a table with a ``key`` is an upsert: readers see only the row with the highest
    ``precedence``, regardless of write order. Sort and precedence terms are SQL expressions.
    Compaction drops superseded rows unless ``keeps_history`` is set. Rows are deleted by key, or
    by the ``batch`` columns if the table has no key.
    """

    name: str
    schema: str
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    keeps_history: bool = False
    batch: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    @property
    def month(self) -> Column:
        """The partition column expression; 0 if the table is not partitioned by month."""
        return month_key(self.month_of) if self.month_of else lit(0)


# A transaction's payload, excluding its id. Deliveries that match on all of these are duplicates.
CONTENT_COLUMNS = (
    "user_id",
    "user_uuid",
    "amount",
    "currency",
    "transaction_type",
    "promo_code_id",
    "status",
    "created_at",
)

# The order of deliveries in an exported raw table.
EXPORT_ORDER = ("_loaded_at", "_ingest_seq")

# The order of files and messages in the warehouse. On load time ties, files outrank messages, and
# both outrank exported rows, which have no rank or position. ``_position`` is the slot or message id.
_ARRIVAL_ORDER = ("_loaded_at", "_channel_rank", "coalesce(_position, _ingest_seq)")

# Ties within a file are broken by content, because a file read in splits has no line order.
LOAD_ORDER = (*_ARRIVAL_ORDER, *CONTENT_COLUMNS, "_ingest_seq")
TIE_BREAK_COLUMNS = ("_ingest_seq", "_channel_rank", "_position")

TRANSACTION_COLUMNS = """
    transaction_id bigint, user_id bigint, user_uuid string, amount int, currency string,
    transaction_type string, promo_code_id bigint, status string, created_at timestamp"""
_LINEAGE_SCHEMA = "_source string, _loaded_at timestamp"
_TIE_BREAK_SCHEMA = "_ingest_seq bigint, _channel_rank int, _position bigint"

TRANSACTIONS_RAW = Table(
    "transactions_raw",
    f"{TRANSACTION_COLUMNS}, _batch_id string, {_LINEAGE_SCHEMA}, {_TIE_BREAK_SCHEMA}",
    month_of="created_at",
    sort_by=("to_date(created_at)", "transaction_id"),
    batch=("_source", "_batch_id"),
)

CANCELLATIONS_RAW = Table(
    "cancellations_raw",
    f"""cancellation_id bigint, original_transaction_id bigint, reason string,
    cancelled_at timestamp, refund_amount int, _batch_date date, {_LINEAGE_SCHEMA}""",
    month_of="cancelled_at",
    sort_by=("original_transaction_id",),
)

EXCHANGE_RATES_RAW = Table(
    "exchange_rates_raw",
    f"""update_id bigint, rate_timestamp timestamp, rate_tgrk_punk double, rate_tgrk_rub double,
    _batch_date date, {_LINEAGE_SCHEMA}""",
    sort_by=("rate_timestamp",),
)

# Writers resolve ties within a file, so readers can deduplicate without scanning content columns.
TRANSACTIONS_CLEAN = Table(
    "transactions_clean",
    f"{TRANSACTION_COLUMNS}, {_LINEAGE_SCHEMA}, {_TIE_BREAK_SCHEMA}",
    month_of="created_at",
    sort_by=("transaction_id",),
    key=("transaction_id",),
    precedence=(*_ARRIVAL_ORDER, "_ingest_seq"),
)

# Rows from the initial load have no ``inserted_at`` or ``update_seq``, so any update supersedes them.
USERS = Table(
    "users",
    "user_id bigint, user_uuid string, is_test_user int, inserted_at timestamp, update_seq bigint",
    sort_by=("user_id",),
    key=("user_id",),
    precedence=("inserted_at", "update_seq", "is_test_user", "user_uuid"),
    keeps_history=True,
)

# A bitmap of real user ids. It is updated together with the user reference data, so loads and
# micro-batches share one small lookup table that is never stale.
REAL_USERS = Table("real_users", "_word bigint, _bits bigint", sort_by=("_word",))

TEST_USERS = Table(
    "test_users",
    "test_user_uuid string",
    sort_by=("test_user_uuid",),
    key=("test_user_uuid",),
    precedence=("test_user_uuid",),
)

PROMO_CODES = Table(
    "promo_codes",
    "promo_code_id bigint, code string, max_uses bigint, expiry_date date",
    sort_by=("promo_code_id",),
    key=("promo_code_id",),
    precedence=("code", "max_uses", "expiry_date"),
)

# Lines and messages that could not be loaded. ``origin`` is the file path or the message id.
REJECTS = Table(
    "rejects",
    f"origin string, reason string, payload string, {_LINEAGE_SCHEMA}",
    month_of="_loaded_at",
)

# Malformed lines that caused a file load to fail. They are retained after the file is repaired.
BROKEN_LINES = Table(
    "broken_lines", "file_path string, line_text string, first_seen_at timestamp"
)

# One row per attempted slot, day or reference file, so that loaders can find pending work without
# reading the raw tables. The outcome 'loaded' is final and takes precedence over 'failed'.
FILE_LOADS = Table(
    "file_loads",
    """feed string, batch string, outcome string, broken_lines bigint, appended_rows bigint,
    rejected_rows bigint, attempted_at timestamp""",
    key=("feed", "batch"),
    precedence=("outcome = 'loaded'", "attempted_at", "broken_lines"),
)

RAW_TABLES = (TRANSACTIONS_RAW, CANCELLATIONS_RAW, EXCHANGE_RATES_RAW)
REFERENCE_TABLES = (USERS, TEST_USERS, PROMO_CODES)
MAIN_TABLES = (*RAW_TABLES, *REFERENCE_TABLES, TRANSACTIONS_CLEAN)

_TOTALS_SCHEMA = "tx_count bigint, total_amount bigint"
MART_SCHEMAS = {
    "mart_hourly_distribution": f"""dt timestamp, transaction_type string, currency string,
        {_TOTALS_SCHEMA}""",
    "mart_purchases_hourly": f"dt timestamp, currency string, {_TOTALS_SCHEMA}",
    "mart_revenue_daily": "date date, tx_count bigint, revenue_tgrk double",
    "mart_promo_analysis": """promo_code_id bigint, code string, max_uses bigint, expiry_date date,
        actual_uses bigint, usage_pct double, is_expired boolean, is_over_limit boolean""",
    "mart_cancellations": """date date, reason string, cancel_count bigint, total_refund bigint,
        avg_hours_to_cancel double""",
    "mart_test_vs_real": f"""date date, is_test int, transaction_type string, status string,
        {_TOTALS_SCHEMA}""",
    "mart_cohort_users": "date date, new_users bigint, returning_users bigint",
}

# Materialized marts, so that readers do not have to recompute them.
PUBLISHED_TABLES = {
    name: Table(f"published_{name}", schema) for name, schema in MART_SCHEMAS.items()
}

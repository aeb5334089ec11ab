"""Raise one alert per promo code, on the first streamed use that exceeds its limit.

Each batch increments a counter per code. A code's uses are ranked only when it crosses its limit,
or when a late message precedes its alert and so moves the alert earlier. Uses that arrive before
the codes are loaded are stored and counted once the codes are available.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    unix_micros,
)

from tallyhouse.core.cleaning import is_complete
from tallyhouse.functions import rules
from tallyhouse.jobs.user_lookup import filter_valid_with_user_lookup
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.membership import semi_join
from tallyhouse.operators.ordered import remaining_sum, scan_groups
from tallyhouse.operators.ranges import time_ranges_from
from tallyhouse.scratch import materialize
from tallyhouse.streaming.ingest import replay
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.routes import streamed_transactions
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import PROMO_CODES, TRANSACTIONS_CLEAN, USERS, Table

_PROMO_KEY = "promo_code_id"
_USE_KEY = (_PROMO_KEY, "transaction_id")
_ARRIVAL_ORDER = ("received_at", "message_id")
_ALERT_COLUMNS = ("transaction_id", "alerted_at", "message_id")

# Promo uses already in the clean table when the job first started.
STORED_PROMO_USES = Table(
    "stored_promo_uses",
    "promo_code_id bigint, transaction_id bigint",
    sort_by=("transaction_id",),
)

# The earliest message for each use streamed since the job first started.
STREAMED_PROMO_USES = Table(
    "streamed_promo_uses",
    "promo_code_id bigint, transaction_id bigint, received_at timestamp, message_id bigint",
    month_of="received_at",
    sort_by=("transaction_id",),
    key=_USE_KEY,
    precedence=("-unix_micros(received_at)", "-message_id"),
)

# Use count and alert (if any) per known code. Counts only increase and alerts only move earlier.
PROMO_COUNTERS = Table(
    "promo_counters",
    """promo_code_id bigint, max_uses bigint, stored_uses bigint, transaction_id bigint,
    alerted_at timestamp, total_uses bigint, message_id bigint""",
    sort_by=(_PROMO_KEY,),
    key=(_PROMO_KEY,),
    precedence=("total_uses", "-unix_micros(alerted_at)", "-message_id"),
)


def _find_first_use_over_limit(
    snapshot: Snapshot, counters: DataFrame, since_micros: int
) -> DataFrame:
    """Return each counter's first streamed use over the limit as an ``alert`` struct.

    That use cannot precede the counter's ``earliest``, so it is found by counting back from the
    last use. Only messages received from ``since_micros``, the minimum ``earliest``, are scanned.
    """
    recent_uses = snapshot.scan_during(
        STREAMED_PROMO_USES, time_ranges_from(since_micros)
    )
    recent_uses = materialize(
        semi_join(recent_uses, counters, _PROMO_KEY).select(*_USE_KEY)
    )
    uses = snapshot.read_matching(STREAMED_PROMO_USES, recent_uses, "transaction_id")
    excess_counts = counters.selectExpr(
        _PROMO_KEY, "total_uses - greatest(max_uses, stored_uses) AS excess"
    )
    uses = lookup_join(uses, excess_counts, _PROMO_KEY, "inner")
    ranked_uses = scan_groups(
        uses, [_PROMO_KEY], _ARRIVAL_ORDER, from_last=remaining_sum(lit(1))
    )
    alert = struct(
        "transaction_id", col("received_at").alias("alerted_at"), "message_id"
    )
    return ranked_uses.filter("from_last = excess").select(
        _PROMO_KEY, alert.alias("alert")
    )


def _update_counters(
    commit: Commit, counters: DataFrame, changed_uses: DataFrame
) -> None:
    """Apply ``changed_uses`` to ``counters``, raise or update alerts, and upsert the result."""
    deltas = changed_uses.groupBy(_PROMO_KEY).agg(
        count_if(col("heard").isNull()).alias("added"),
        F.min("received_at").alias("earliest"),
    )
    total = expr("total_uses + coalesce(added, 0)")
    counters = materialize(
        counters.join(deltas, _PROMO_KEY, "left").withColumn("total_uses", total)
    )
    alert_may_change = col("earliest") <= coalesce("alerted_at", "earliest")
    pending_counters = counters.filter(
        (col("total_uses") > col("max_uses")) & alert_may_change
    )
    (since_micros,) = pending_counters.agg(F.min(unix_micros("earliest"))).first()
    if since_micros is not None:
        counters = counters.join(
            _find_first_use_over_limit(commit.after, pending_counters, since_micros),
            _PROMO_KEY,
            "left",
        )
        counters = counters.withColumns(
            {n: coalesce(f"alert.{n}", n) for n in _ALERT_COLUMNS}
        )
    commit.append(PROMO_COUNTERS, counters)


def _initialize_counters(warehouse: Warehouse) -> None:
    """Record existing uses on the first run, and backfill the counters once codes are loaded."""
    with warehouse.commit("open_promo_counters") as commit:
        if commit.progress is None and not commit.before.folders(PROMO_COUNTERS):
            uses = commit.before.read(TRANSACTIONS_CLEAN).filter(rules.is_promo_use())
            commit.append(STORED_PROMO_USES, uses)
            commit.progress = "begun"
        snapshot = commit.after
        if snapshot.folders(PROMO_CODES) and not snapshot.folders(PROMO_COUNTERS):
            stored_counts = snapshot.read(STORED_PROMO_USES).groupBy(_PROMO_KEY).count()
            initial_values = dict.fromkeys(
                ["stored_uses", "total_uses"], coalesce("count", lit(0))
            )
            counters = (
                snapshot.read(PROMO_CODES)
                .join(stored_counts, _PROMO_KEY, "left")
                .withColumns(initial_values)
            )
            counters = snapshot.read(PROMO_COUNTERS).unionByName(
                counters, allowMissingColumns=True
            )
            streamed_uses = snapshot.read(STREAMED_PROMO_USES).withColumn(
                "heard", lit(None)
            )
            _update_counters(commit, counters, streamed_uses)


def _filter_new_or_earlier_uses(snapshot: Snapshot, uses: DataFrame) -> DataFrame:
    """Return uses that are new (null ``heard``) or precede the arrival recorded in ``heard``."""
    arrival = struct(*_ARRIVAL_ORDER)
    streamed_uses = snapshot.scan_matching(STREAMED_PROMO_USES, uses, "transaction_id")
    stored_uses = snapshot.scan_matching(STORED_PROMO_USES, uses, "transaction_id")
    # Stored uses have null arrival fields. Nulls sort first, so no message can precede them.
    known_uses = streamed_uses.unionByName(stored_uses, allowMissingColumns=True)
    first_arrivals = known_uses.groupBy(*_USE_KEY).agg(F.min(arrival).alias("heard"))
    is_new_or_earlier = col("heard").isNull() | (arrival < col("heard"))
    return uses.join(first_arrivals, list(_USE_KEY), "left").filter(is_new_or_earlier)


def _process_batch(commit: Commit, rows: DataFrame) -> None:
    snapshot = commit.before
    valid_df = filter_valid_with_user_lookup(snapshot, rows).select(
        *STREAMED_PROMO_USES.columns
    )
    uses = materialize(
        latest_by_key(valid_df, _USE_KEY, STREAMED_PROMO_USES.precedence)
    )
    changed_uses = materialize(_filter_new_or_earlier_uses(snapshot, uses))
    commit.append(STREAMED_PROMO_USES, changed_uses)
    if snapshot.folders(PROMO_COUNTERS):
        _update_counters(
            commit,
            snapshot.read_matching(PROMO_COUNTERS, changed_uses, _PROMO_KEY),
            changed_uses,
        )


def promo_watch() -> StreamJob:
    """Build a job that maintains ``promo_counters``, the source for :func:`read_alerts`."""

    def prepare(messages: DataFrame) -> DataFrame:
        return streamed_transactions(messages).filter(
            rules.is_promo_use() & is_complete()
        )

    return StreamJob(
        "promo_watch", prepare, _process_batch, upkeep=[_initialize_counters]
    )


def read_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the codes that are over their limit, each with the use that triggered the alert."""
    return (
        snapshot.read(PROMO_COUNTERS)
        .filter("alerted_at IS NOT NULL")
        .drop("message_id")
    )


def stream_promo_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per promo code, identifying the first streamed use over its limit."""
    seed_tables = USERS, PROMO_CODES, TRANSACTIONS_CLEAN
    return read_alerts(replay(spark, data_dir, promo_watch(), *seed_tables))

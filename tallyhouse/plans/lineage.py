"""Transaction lineage: cleaning outcomes, id conflicts and version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from tallyhouse.core.cleaning import is_complete, filter_valid_transactions
from tallyhouse.core.directories import with_user_kind
from tallyhouse.functions import rules
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import semi_join
from tallyhouse.operators.ordered import (
    next_non_null,
    previous_non_null,
    remaining_sum,
    running_sum,
    scan_groups,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset
from tallyhouse.warehouse.tables import CONTENT_COLUMNS


def classify_deliveries(
    raw: DataFrame, users: DataFrame, clean: DataFrame
) -> DataFrame:
    """Return each raw record's cleaning outcome as ``verdict``.

    ``kept_seq`` is the ingest sequence number of the record retained for that transaction id.
    """
    retained = clean.select("transaction_id", col("_ingest_seq").alias("kept_seq"))
    rejection_reason = (
        when(col("user_id").isNull(), "no_user")
        .when(~rules.has_required_text(), "empty_text")
        .when(col("amount") == 0, "zero_amount")
        .when(col("user_kind") == "unknown", "unknown_user")
        .when(col("user_kind") == "test", "test_user")
    )
    enriched = with_user_kind(raw, users)
    classified = enriched.select(
        "_ingest_seq", "transaction_id", rejection_reason.alias("fault")
    )
    dedup_status = when(col("_ingest_seq") == col("kept_seq"), "kept").otherwise(
        "superseded"
    )
    return lookup_join(classified, retained, "transaction_id").select(
        "_ingest_seq",
        "transaction_id",
        coalesce("fault", dedup_status).alias("verdict"),
        "kept_seq",
    )


def find_id_conflicts(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Find transaction ids whose records have conflicting content.

    Reports show only one valid variant per id; ``hidden_contents`` counts the other valid ones.
    Validity depends only on content, so duplicates are aggregated before the first shuffle.
    """
    is_valid = is_complete() & (col("user_kind") == "real")
    variants = raw.groupBy("transaction_id", *CONTENT_COLUMNS).agg(
        count("*").alias("copies")
    )
    return (
        with_user_kind(variants, users)
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("contents"),
            count_distinct("user_id").alias("user_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            greatest(count_if(is_valid) - 1, lit(0)).alias("hidden_contents"),
        )
        .filter("contents > 1")
    )


def _build_version_intervals(valid: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Collapse consecutive records with equal content into versions that end as the next starts."""
    sort_exprs = {f"_order_{i}": F.expr(expr) for i, expr in enumerate(order_by)}
    keys, order_by, content = (
        ["transaction_id"],
        list(sort_exprs),
        struct(*CONTENT_COLUMNS),
    )
    deliveries = scan_groups(
        valid.withColumns(sort_exprs).selectExpr(
            *keys, *CONTENT_COLUMNS, "_loaded_at AS valid_from", *order_by
        ),
        keys,
        order_by,
        previous=previous_non_null(content),
        from_here=remaining_sum(lit(1)),
    )
    versions = scan_groups(
        deliveries.filter(~content.eqNullSafe(col("previous"))).drop("previous"),
        keys,
        order_by,
        version_no=running_sum(lit(1)),
        from_next=next_non_null(col("from_here")),
        valid_to=next_non_null(col("valid_from")),
    )
    return versions.withColumn(
        "deliveries", F.expr("from_here - coalesce(from_next, 0)")
    )


def version_history(valid: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per transaction id and run of identical records.

    Each version is valid from its first load until the next version starts. Most ids never change
    and need only an aggregation, so only the records of changed ids are sorted.
    """
    content = struct(*CONTENT_COLUMNS)
    id_summary = materialize(
        valid.groupBy("transaction_id").agg(
            F.min(content).alias("content"),
            (F.min(content) != F.max(content)).alias("changes"),
            count("*").alias("deliveries"),
            F.min("_loaded_at").alias("valid_from"),
        )
    )
    unchanged = id_summary.filter("NOT changes").selectExpr(
        "transaction_id",
        "1L AS version_no",
        "content.*",
        "deliveries",
        "valid_from",
        "timestamp(NULL) AS valid_to",
    )
    changed = semi_join(valid, id_summary.filter("changes"), "transaction_id")
    return unchanged.union(
        _build_version_intervals(changed, order_by).select(*unchanged.columns)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first rule each raw record failed, or whether it was kept or superseded."""
    dataset = open_dataset(spark, data_dir)
    return classify_deliveries(dataset.raw, dataset.users, dataset.clean)


def shared_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids shared by different transactions and how many valid ones deduplication drops."""
    dataset = open_dataset(spark, data_dir)
    return find_id_conflicts(dataset.raw, dataset.users)


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table's version history per transaction id, to reproduce past reports."""
    dataset = open_dataset(spark, data_dir)
    return version_history(
        filter_valid_transactions(dataset.raw, dataset.users), dataset.load_order
    )

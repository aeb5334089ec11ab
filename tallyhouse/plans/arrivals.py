"""Pre-load data quality checks for landing files and topic messages."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    map_entries,
    schema_of_variant,
    timestamp_add,
    transform_values,
    when,
)

from tallyhouse import period
from tallyhouse.functions import rules
from tallyhouse.functions.json_text import json_type, with_variant_fields
from tallyhouse.functions.times import SLOT_FORMAT, read_time, detect_time_format
from tallyhouse.sources.dataset import Export
from tallyhouse.sources.landing import (
    FEEDS,
    TRANSACTION_FEED,
    Feed,
    LandingSource,
    is_blank_line,
)
from tallyhouse.sources.wire import MESSAGE_FIELDS, TEXT, decode

SLOT_MINUTES = 10


def validate_files(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return a validation result per ``file_path``. Paths that match no feed are 'ignored'."""
    file_stats = lines.groupBy("file_path").agg(
        count("*").alias("line_count"), count_if(is_blank_line()).alias("blank_lines")
    )
    non_blank = lines.select("file_path", "line_text").filter(~is_blank_line())
    malformed_by_feed = [
        decode(non_blank.filter(feed.resembles_layout()), "line_text", feed.fields)
        .filter("is_broken")
        .select("file_path")
        for feed in feeds
    ]
    malformed_counts = (
        reduce(DataFrame.union, malformed_by_feed).groupBy("file_path").count()
    )
    has_feed = coalesce(*[feed.batch() for feed in feeds]).isNotNull()
    verdict = (
        when(~has_feed, "ignored").when(col("count") > 0, "failed").otherwise("ok")
    )
    return (
        file_stats.join(malformed_counts, "file_path", "left")
        .withColumn("broken_lines", when(has_feed, coalesce("count", lit(0))))
        .withColumn("verdict", verdict)
        .drop("count")
    )


def parse_cancellation_times(lines: DataFrame) -> DataFrame:
    """Return each JSON object's raw and parsed ``cancelled_at`` and its detected format.

    The format is 'unreadable' if the value cannot be parsed.
    """
    raw_text = col("raw_text")
    time_format = when(col("cancelled_at").isNull(), "unreadable").otherwise(
        detect_time_format(raw_text)
    )
    return (
        decode(lines, "line_text", {"cancelled_at": TEXT})
        .filter("NOT is_broken")
        .withColumnRenamed("cancelled_at", "raw_text")
        .withColumn("cancelled_at", read_time(raw_text))
        .select("line_id", raw_text, time_format.alias("time_form"), "cancelled_at")
    )


def audit_slots(
    landing: LandingSource, raw: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Reconcile landing file line counts with loaded row counts for each time slot.

    A slot is 'missing' if it has neither a file nor rows, 'pending' if it has only a file,
    'mismatch' if the counts differ, and 'loaded' otherwise. The result covers every slot in the
    date range, plus any other slot that has a file or rows.
    """
    total_minutes = ((last_day - first_day).days + 1) * 24 * 60
    slot_start = timestamp_add("MINUTE", "id", lit(first_day).cast("timestamp"))
    expected = raw.sparkSession.range(
        0, total_minutes, SLOT_MINUTES, numPartitions=1
    ).select(date_format(slot_start, SLOT_FORMAT.pattern).alias("batch_id"))
    line_counts = (
        landing.lines(TRANSACTION_FEED, list(landing.batches(TRANSACTION_FEED)))
        .groupBy(col("batch").alias("batch_id"))
        .agg(count_if(~is_blank_line()).alias("file_lines"))
    )
    load_counts = (
        raw.filter(rules.is_from_file())
        .groupBy(col("_batch_id").alias("batch_id"))
        .agg(
            count("*").alias("loaded_rows"),
            count_distinct("_loaded_at").alias("load_runs"),
        )
    )
    file_lines = col("file_lines")
    loaded_rows = col("loaded_rows")
    load_state = (
        when(loaded_rows.isNull() & file_lines.isNull(), "missing")
        .when(loaded_rows.isNull(), "pending")
        .when(file_lines != loaded_rows, "mismatch")
        .otherwise("loaded")
    )
    slots = expected.join(line_counts, "batch_id", "full").join(
        load_counts, "batch_id", "full"
    )
    return slots.withColumn("load_state", load_state).fillna(
        0, ["loaded_rows", "load_runs"]
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return distinct message counts and time ranges by event kind, top-level field and JSON type.

    Unlike decoding, profiling includes undeclared fields and values of the wrong type. Messages
    are deduplicated only after their payloads are reduced to field names and types.
    """
    source_tag = col("fields")["_source"]
    kind = when(
        schema_of_variant(source_tag) == "STRING", source_tag.cast("string")
    ).otherwise("")
    schemas = transform_values("fields", lambda _, value: schema_of_variant(value))
    field_types = map_entries(
        transform_values(schemas, lambda _, schema: json_type(schema))
    )
    return (
        with_variant_fields(messages, "fields", col("payload"))
        .select(
            "message_id",
            "received_at",
            kind.alias("event_kind"),
            field_types.alias("shape"),
        )
        .distinct()
        .selectExpr(
            "event_kind",
            "received_at",
            "inline_outer(shape) AS (field_name, json_type)",
        )
        .filter("field_name IS NOT NULL")
        .groupBy("event_kind", "field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("is_declared", col("field_name").isin(*MESSAGE_FIELDS))
    )


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's path layout and schema to find files that would fail to load."""
    landing = Export(spark, data_dir).landing

    def validate_archive(archive: str) -> DataFrame:
        feeds = [feed for feed in FEEDS if feed.archive == archive]
        results = validate_files(landing.all_lines(archive), feeds)
        return results.select(lit(archive).alias("source_table"), "*")

    return reduce(
        DataFrame.union, map(validate_archive, sorted({feed.archive for feed in FEEDS}))
    )


def normalize_cancellation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each cancellation line's timestamp to UTC and report its source format."""
    return parse_cancellation_times(
        Export(spark, data_dir).landing.all_lines("cancellation_files")
    )


def slot_load_audit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Classify ten-minute slots as loaded, pending, missing or mismatched to plan a backfill."""
    export = Export(spark, data_dir)
    return audit_slots(export.landing, export.raw, first_day, last_day)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic schema drift: fields and JSON types per event kind, with first-seen times."""
    return profile_fields(Export(spark, data_dir).messages)

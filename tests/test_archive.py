"""Tests for landing files archived in an export as tables with one row per line."""

from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.sources.landing import TRANSACTION_FEED, LandingArchive
from tests.compare import assert_rows


def test_consecutive_files_span_partitions_without_losing_lines(
    spark, small_export, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    archive = LandingArchive(spark, small_export)
    batches = list(archive.batches(TRANSACTION_FEED))[-100:]
    lines_df = archive.lines(TRANSACTION_FEED, batches).select("file_path", "line_text")
    in_batches = col("file_path").isin(*map(TRANSACTION_FEED.path, batches))
    expected_df = (
        archive.all_lines(TRANSACTION_FEED.archive)
        .filter(in_batches)
        .select(lines_df.columns)
    )
    assert_rows(lines_df, map(tuple, expected_df.collect()))
    assert lines_df.select(spark_partition_id()).distinct().count() > 1

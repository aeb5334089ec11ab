"""Deterministic, exact-size stratified sampling for strata of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, pmod, row_number, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    row_id: str,
    downsample_factor: int,
    seed: int,
    lots: int = 4096,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` of each stratum's n rows, adding size and weight.

    A seeded hash of the unique ``row_id`` assigns rows to buckets, sized so that the sample fills
    about ``lots`` of them. Bucket counts determine which are needed, and only their rows are
    ranked, so no task sorts a whole stratum. Buckets far beyond the expected cutoff are merged into
    one overflow bucket; only tiny strata reach it, and their samples are still exact.
    """
    row_hash = xxhash64(lit(seed), row_id)
    bucketed = rows.withColumn(
        "_lot", least(pmod(row_hash, lit(lots * downsample_factor)), lit(2 * lots))
    )
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_lot")) - col("count")
    sample_size = ceil(col("stratum_rows") / downsample_factor)
    selected_buckets = (
        bucketed.groupBy(*strata, "_lot")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("sample_weight", col("stratum_rows") / sample_size)
        .withColumn("_wanted", sample_size - preceding_count)
        .filter("_wanted > 0")
        .drop("count")
    )
    bucket_window = Window.partitionBy(*strata, "_lot").orderBy(row_hash, row_id)
    return (
        lookup_join(bucketed, materialize(selected_buckets), [*strata, "_lot"], "inner")
        .withColumn("_place", row_number().over(bucket_window))
        .filter("_place <= _wanted")
        .select(*rows.columns, "stratum_rows", "sample_weight")
    )

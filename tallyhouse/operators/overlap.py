"""Exact set overlap join: find pairs of sets that share at least a given number of members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, tile_size: int = 512
) -> DataFrame:
    """Find pairs of sets with at least ``min_shared`` common members in ``(set_id, member)`` rows.

    Returns one row per pair ``set_a < set_b``, with ``shared``, ``size_a`` and ``size_b``.

    This is a prefix-filtered overlap join (Chaudhuri, Ganti and Kaushik, 2006). Each set's
    ``min_shared - 1`` most frequent members form its suffix, and the rest its prefix. Qualifying
    pairs must share a prefix member, so only prefixes generate candidates. A member of nearly every
    set generates no candidates and is counted afterwards by a lookup.
    """
    pruned = _prune_memberships(memberships, min_shared)
    rank = struct("degree", "member")
    window = Window.partitionBy("set_id").orderBy(rank.desc())
    sets = materialize(
        pruned.withColumn("place", row_number().over(window))
        .filter(col("place") <= min_shared)
        .groupBy("set_id", "size")
        .agg(
            collect_list(when(col("place") < min_shared, col("member"))).alias(
                "held_back"
            ),
            F.max(when(col("place") == min_shared, rank)).alias("last_kept"),
        )
        .filter(col("last_kept").isNotNull())
    )
    with_prefix_end = lookup_join(
        pruned, sets.select("set_id", "last_kept"), "set_id", "inner"
    )
    candidates = _count_prefix_overlaps(
        with_prefix_end.filter(rank <= col("last_kept")), tile_size
    )
    for side in "ab":
        set_metadata = sets.select(
            col("set_id").alias(f"set_{side}"), struct("*").alias(side)
        )
        candidates = lookup_join(candidates, set_metadata, f"set_{side}", "inner")
    return _add_suffix_overlaps(candidates, pruned).filter(col("shared") >= min_shared)


def _prune_memberships(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Deduplicate, add set ``size`` and member ``degree``, and drop rows that cannot be paired."""
    deduplicated = materialize(memberships.select("set_id", "member").distinct())
    sizes = deduplicated.groupBy("set_id").agg(count("*").alias("size"))
    deduplicated = lookup_join(
        deduplicated, sizes.filter(col("size") >= min_shared), "set_id", "inner"
    )
    degrees = deduplicated.groupBy("member").agg(count("*").alias("degree"))
    return materialize(
        lookup_join(deduplicated, degrees.filter("degree > 1"), "member", "inner")
    )


def _count_prefix_overlaps(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Count the prefix members shared by each pair of sets.

    A member's sets are hashed into tiles of about ``tile_size``. Each pair of tiles has its own
    join key, which spreads the work for a frequent member across many tasks.
    """
    num_tiles = ceil(col("degree") / tile_size)
    tiled = prefixes.select(
        "member",
        "set_id",
        pmod(xxhash64("set_id"), num_tiles).alias("own"),
        explode(sequence(lit(0).cast("long"), num_tiles - 1)).alias("other"),
    )
    join_keys = ["member", "tile_a", "tile_b"]
    # The join fans out, so set an explicit partition count to prevent coalescing by input size.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = tiled.toDF("member", "set_a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right = tiled.toDF("member", "set_b", "tile_b", "tile_a")
    pairs = left.join(right, join_keys).filter("set_a < set_b")
    return pairs.groupBy("set_a", "set_b").agg(count("*").alias("meetings"))


def _add_suffix_overlaps(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add suffix matches to the counts. Only the set whose prefix ends first needs checking."""
    a_prefix_ends_first = col("a.last_kept") <= col("b.last_kept")
    suffix = when(a_prefix_ends_first, col("a.held_back")).otherwise(col("b.held_back"))
    probes = candidates.select(
        "set_a",
        "set_b",
        "meetings",
        col("a.size").alias("size_a"),
        col("b.size").alias("size_b"),
        when(a_prefix_ends_first, col("set_b")).otherwise(col("set_a")).alias("set_id"),
        explode_outer(suffix).alias("member"),
    )
    return (
        lookup_join(probes, memberships, ["set_id", "member"])
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg((F.max("meetings") + count("degree")).alias("shared"))
        .select("set_a", "set_b", "shared", "size_a", "size_b")
    )

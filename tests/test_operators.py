"""Compare the generic operators with brute-force results on skewed data."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyhouse.operators import ordered
from tallyhouse.operators.asof import asof_by_day, asof_by_merge
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import (
    filter_by_bitmap,
    semi_join,
    anti_join,
    build_id_bitmap,
    with_label,
    with_membership_flags,
)
from tallyhouse.operators.overlap import find_overlapping_sets
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranges import MAX_RANGES, id_ranges, in_ranges
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.trailing import trailing_sums
from tallyhouse.scratch import materialize
from tests.builders import EPOCH, utc_time
from tests.compare import assert_rows, physical_plan

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def dice():
    return random.Random(0)


@pytest.fixture
def skewed(dice):
    """Return ``(key, place, value)`` rows, about half of which have the hot key 5."""
    keys = [dice.choice([5, dice.randint(0, 20)]) for _ in range(2000)]
    return [(key, position, dice.randint(-9, 300)) for position, key in enumerate(keys)]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key bigint, place bigint, value bigint")


def test_scan_groups_propagates_values_across_blocks(spark, skewed):
    sparse_col = when(col("value") == 0, col("place"))
    result = ordered.scan_groups(
        make_df(spark, skewed),
        ["key"],
        ["place"],
        so_far=ordered.running_sum(col("value")),
        to_come=ordered.remaining_sum(col("value")),
        before=ordered.previous_non_null(sparse_col),
        after=ordered.next_non_null(sparse_col),
    )
    expected = []
    for _, group in groupby(sorted(skewed), key=lambda row: row[0]):
        rows = list(group)
        values, zero_positions = [row[2] for row in rows], [
            row[1] for row in rows if row[2] == 0
        ]
        for i, row in enumerate(rows):
            prev_zero = max(
                (pos for pos in zero_positions if pos < row[1]), default=None
            )
            next_zero = min(
                (pos for pos in zero_positions if pos > row[1]), default=None
            )
            expected.append(
                (*row, sum(values[: i + 1]), sum(values[i:]), prev_zero, next_zero)
            )
    assert_rows(result, expected)

    block_sizes = spark.read.parquet(*result.inputFiles()).groupBy("_block").count()
    assert max(row["count"] for row in block_sizes.collect()) < len(skewed) / 5


def test_quantiles_are_exact(spark, skewed):
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for key in {row[0] for row in skewed}:
        values = sorted(row[2] for row in skewed if row[0] == key)
        ranks = [math.ceil(q * len(values)) for q in quantiles.values()]
        expected.append((key, *[values[rank - 1] for rank in ranks]))
    assert_rows(
        exact_quantiles(make_df(spark, skewed), ["key"], "value", **quantiles), expected
    )


def test_trailing_sums_span_time_bucket_boundaries(spark, skewed):
    df = make_df(spark, skewed).withColumn(
        "time", expr("timestamp_seconds(place div 3)")
    )
    result = trailing_sums(df, ["key"], "time", seconds=4, total=col("value"))
    expected = [
        (
            key,
            EPOCH + timedelta(seconds=second),
            sum(v for k, p, v in skewed if k == key and second - 4 <= p // 3 <= second),
        )
        for key, second in {(key, position // 3) for key, position, _ in skewed}
    ]
    assert_rows(result, expected)


def test_joins_before_aggregation_split_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    aggregated_df = joined_df.groupBy("key").agg(F.sum(df.id * col("count")))
    assert len(aggregated_df.collect()) == 10_000
    assert "skew=true" in physical_plan(aggregated_df)

    filtered_sum_df = semi_join(df, df, "key").agg(F.sum("id"))
    assert filtered_sum_df.collect() == [(sum(range(100_000)),)]
    assert "skew=true" in physical_plan(filtered_sum_df)


@pytest.mark.parametrize(
    ("size", "step_minutes"), [(14, 360), (9000, 2)], ids=["sparse", "dense"]
)
@pytest.mark.parametrize("asof_join", [asof_by_day, asof_by_merge])
def test_asof_join_matches_latest_entry_of_any_age(
    spark, dice, size, step_minutes, asof_join
):
    def random_time():
        return utc_time("05-01") + timedelta(
            minutes=dice.randrange(0, 20 * 1440 + 1, step_minutes)
        )

    entries = {("a", EPOCH): 0} | {
        (dice.choice("ab"), random_time()): n for n in range(1, size)
    }
    lookups = [(dice.choice("abc"), random_time()) for _ in range(300)] + [
        ("b", utc_time("12-31"))
    ]
    series_df = spark.createDataFrame(
        [(*key, value) for key, value in entries.items()],
        "name string, since timestamp, value int",
    )
    df = spark.createDataFrame(lookups, "name string, time timestamp")
    expected = []
    for name, time in lookups:
        valid_from = max(
            (ts for n, ts in entries if n == name and ts <= time), default=None
        )
        expected.append((name, time, valid_from, entries.get((name, valid_from))))
    joined_df = asof_join(df, col("time"), series_df, "name", "since")
    assert_rows(joined_df, expected)


def test_bitmap_membership_matches_set_semantics(spark, dice):
    ids = [*range(-70, 140), 2**32 - 1, 2**63 - 1, -(2**63)]
    entries = [(n, dice.randint(-1, 1)) for n in dice.choices(ids, k=400)]
    zero_ids, positive_ids = (
        {n for n, flag in entries if flag == target} for target in (0, 1)
    )
    probe_ids = [*ids, *ids, 10**6, None]
    df = spark.createDataFrame([(n,) for n in probe_ids], "id bigint")
    lookup_df = spark.createDataFrame(entries, "id bigint, flag int")
    result = with_membership_flags(
        df, lookup_df, "id", zero=lookup_df.flag == 0, positive=lookup_df.flag > 0
    )
    assert_rows(result, [(n, n in zero_ids, n in positive_ids) for n in probe_ids])
    zeros_df = lookup_df.filter("flag = 0")
    assert_rows(
        semi_join(df, zeros_df, "id"), [(n,) for n in probe_ids if n in zero_ids]
    )
    assert_rows(
        anti_join(df, zeros_df, "id"), [(n,) for n in probe_ids if n not in zero_ids]
    )
    max_flag_by_id = dict(sorted(entries))
    expected_labels = [(n, max_flag_by_id[n]) for n in probe_ids if n in max_flag_by_id]
    assert_rows(with_label(df, lookup_df, "id", "flag"), expected_labels)


def test_id_ranges_cover_all_ids_and_exclude_largest_gaps(spark, dice):
    ids = [-(2**63), 2**63 - 1, None, *dice.sample(range(-5000, 5000), 500)]
    ids += range(10**9, 10**9 + 9)
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    ranges = id_ranges(df, "id")
    assert len(ranges) == MAX_RANGES and (10**9, 10**9 + 8) in ranges
    assert df.filter(in_ranges("id", ranges)).count() == len(ids) - 1
    assert df.filter(in_ranges("id", id_ranges(df.limit(0), "id"))).isEmpty()


def test_bitmap_filter_avoids_shuffle_with_millions_of_ids(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    bitmap_df = materialize(
        build_id_bitmap(spark.range(20_000_000).filter(F.hash("id") % 8 == 0), "id")
    )
    filtered_df = filter_by_bitmap(spark.range(10**9), bitmap_df, "id")
    assert re.findall(r"\w*Exchange", physical_plan(filtered_df)) == [
        "BroadcastExchange"
    ]


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    chain = dice.sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:], strict=False), (7, 7), (8, 9), (9, 8), (8, 9)]
    edges += [(900, leaf) for leaf in range(500, 800)]
    expected = [(node, 100) for node in range(101, 400)] + [(9, 8)]
    expected += [(node, 500) for node in [*range(501, 800), 900]]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_overlaps_are_exact_with_high_frequency_members(spark, dice, min_shared):
    rows = [(dice.randint(0, 40), dice.randint(3, 30)) for _ in range(150)]
    rows += [
        (s, member)
        for member in range(3)
        for s in range(41)
        if dice.random() > member / 4
    ]
    members = defaultdict(set)
    for set_id, member in rows:
        members[set_id].add(member)
    expected = [
        (a, b, shared_count, len(members[a]), len(members[b]))
        for a, b in combinations(sorted(members), 2)
        if (shared_count := len(members[a] & members[b])) >= min_shared
    ]
    df = spark.createDataFrame(rows, "set_id bigint, member bigint")
    assert_rows(find_overlapping_sets(df, min_shared, tile_size=4), expected)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark, skewed):
    def collect_sample(rows, seed):
        df = make_df(spark, rows)
        return stratified_sample(df, ["key"], "place", 7, seed, lots=16).collect()

    sample = collect_sample(skewed, seed=1)
    sizes = Counter(row[0] for row in skewed)
    assert Counter(row.key for row in sample) == {
        k: math.ceil(n / 7) for k, n in sizes.items()
    }
    assert len({row[:3] for row in sample} & set(skewed)) == len(sample)
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(skewed))
    assert (
        set(collect_sample(skewed[::-1], seed=1))
        == set(sample)
        != set(collect_sample(skewed, seed=2))
    )

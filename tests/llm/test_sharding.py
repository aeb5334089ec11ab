"""Test that shards are balanced, keep groups together and have contiguous slot numbers."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.llm.sharding import (
    assign_shards,
    balanced_shards,
    choose_shard,
    assign_groups_to_shards,
    write_shards,
)
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sample_rows


def assert_valid_sharding(assignments, rows):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments], expected
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {c for _, c in contents}
    )
    for shard in {row.shard for row in assignments}:
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_chooses_highest_dot_product_shard_with_capacity():
    residual = np.array([[1.0, 9, 9], [5, 1, 4], [4, 6, 1]])
    assert choose_shard(residual, np.array([1, 1, 1])) == 0
    assert choose_shard(residual, np.array([2, 1, 3])) == 1
    assert choose_shard(residual, np.array([2, 3, 1])) == 2
    assert choose_shard(residual, np.array([6, 9, 1])) == 1


def test_sample_is_balanced_by_bytes_tokens_and_rows(spark, small_export):
    assignments = balanced_shards(spark, small_export).collect()
    assert_valid_sharding(assignments, sample_rows(spark, small_export))
    loads = np.zeros((24, 3))
    for row in assignments:
        loads[row.shard] += row.size, row.n_tokens, 1
    assert (loads.max(axis=0) / loads.mean(axis=0) < [1.01, 1.05, 1.2]).all()
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


@pytest.mark.parametrize("hot_rows, hot_size", [(0, 1), (10_000, 1), (10_000, 400)])
def test_parallel_assignment_balances_shards_despite_skewed_group(
    spark, cluster_plans, hot_rows, hot_size
):
    df = spark.range(30_000).selectExpr(
        f"binary(string(greatest(id, {hot_rows}))) AS group",
        f"if(id <= {hot_rows}, {hot_size}, 1 + bigint(pow(pmod(hash(id), 1000), 3) / 1e6)) AS size",
        "size * (1 + id % 3) AS n_tokens",
    )
    assigned_df = df.join(assign_groups_to_shards(df, 6, groups_per_lane=1000), "group")
    shard_totals = assigned_df.groupBy("shard").agg(
        F.sum("size"), F.sum("n_tokens"), count("*")
    )
    loads = np.array(
        sorted(shard_totals.drop("shard").collect(), key=lambda load: load[2])
    )
    assert loads[:, 2].sum() == 30_000
    if hot_size > 1:
        assert loads[-1, 2] == hot_rows + 1
        loads = loads[:-1]
    imbalance = loads.max(axis=0) / loads.min(axis=0)
    assert imbalance[0] < 1.01 and (
        hot_rows and hot_size == 1 or imbalance.max() < 1.03
    )


def test_edge_cases_are_sharded_and_written(spark, tmp_path, cluster_plans):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(100_000, 1)),
        *[(n, generate_text(20, n % 9)) for n in range(10, 50)],
    ]
    assignments = assign_shards(documents(spark, rows), 4).collect()
    assert_valid_sharding(assignments, rows)
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 4)
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(output_df.select("doc_id", "text"), rows)
    assert_rows(
        output_df.select("doc_id", "shard"),
        [(row.doc_id, row.shard) for row in assignments],
    )


def test_empty_input_has_no_shards(spark):
    assert assign_shards(documents(spark, [])).collect() == []

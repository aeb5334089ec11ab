"""Assign documents to shards, balancing bytes, tokens and rows.

Documents with identical text form a group and go to the same shard. Each group's demand is a vector
of its shares of total bytes, tokens and rows. Greedy vector bin packing assigns it to the shard
whose residual capacity has the highest dot product with that demand, among the shards with enough
byte capacity, so byte balance takes precedence. Large and skewed groups are assigned first, while
there is capacity to offset them, and a few small groups are assigned last to fill the gaps.

The algorithm is sequential, so groups are hash-partitioned into lanes that run in parallel, each
with its own slice of every shard's capacity. The few groups too heavy for a slice are assigned
first, and the remaining capacity is divided among the lanes. Each group is aggregated to a single
row, regardless of its document count.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, Ragged, map_partitions, map_texts
from tallyhouse.llm.byte_bpe import DEFAULT_FILE, load_bpe
from tallyhouse.llm.documents import doc_id, id_key, read_table, text_bytes
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running_sum, scan_groups
from tallyhouse.scratch import materialize

NUM_SHARDS = 24
ID_BYTES = 8
GROUPS_PER_LANE = 2048
MAX_LANES = 1024
FILLERS_PER_SLICE = 4

DIMENSIONS = ("size", "n_tokens", "n_rows")
_HEAVY_LANE = -1


def _group_key() -> Column:
    return unhex(sha2(text_bytes(), 256)).alias("group")


def _measure_documents(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    path = resolve_tokenizer_path(tokenizer_path, DEFAULT_FILE)

    def measure_batch(batch: pa.RecordBatch) -> Columns:
        texts = Ragged.of_binary(batch["text"])
        sizes = {
            "size": texts.lengths + ID_BYTES,
            "n_tokens": load_bpe(path).encode(texts).lengths,
        }
        return {name: batch[name] for name in ("doc_id", "group", "text_crc32")} | sizes

    texts = docs.select(
        doc_id(), _group_key(), crc32(text_bytes()).alias("text_crc32"), text_bytes()
    )
    schema = "doc_id long, group binary, text_crc32 long, size long, n_tokens long"
    doc_stats = map_texts(texts, measure_batch, schema)
    return materialize(doc_stats.withColumn("row", monotonically_increasing_id()))


def choose_shard(residual: np.ndarray, demand: np.ndarray) -> int:
    """Return the best shard for a group, or the one with the most free bytes if none fits it."""
    fits = residual[:, 0] >= demand[0]
    return (
        np.where(fits, residual @ demand, -np.inf) if fits.any() else residual[:, 0]
    ).argmax()


def _assign_lane_shards(
    batches: Iterator[pa.RecordBatch],
    capacities: dict[int, np.ndarray],
    totals: np.ndarray,
) -> Iterator[Columns]:
    residuals = {lane: capacity.copy() for lane, capacity in capacities.items()}
    for batch in batches:
        demands = (
            np.column_stack([batch[name].to_numpy() for name in DIMENSIONS]) / totals
        )
        shard_ids = []
        for lane, demand in zip(batch["lane"].to_numpy().tolist(), demands):
            shard_ids.append(choose_shard(residuals[lane], demand))
            residuals[lane][shard_ids[-1]] -= demand
        yield {name: batch[name] for name in ("group", *DIMENSIONS)} | {
            "shard": shard_ids
        }


def _place(
    groups: DataFrame, capacities: dict[int, np.ndarray], totals: np.ndarray
) -> DataFrame:
    partitioned = groups.repartition(max(1, len(capacities)), "lane")
    return map_partitions(
        partitioned.sortWithinPartitions("lane", desc("priority"), "group"),
        partial(_assign_lane_shards, capacities=capacities, totals=totals),
        "group binary, size long, n_tokens long, n_rows long, shard int",
    )


def _compute_load_shares(
    groups: DataFrame, key: str, totals: np.ndarray
) -> dict[int, np.ndarray]:
    sums = groups.groupBy(key).sum(*DIMENSIONS).collect()
    return {row[0]: np.array(row[1:]) / totals for row in sorted(sums)}


def _allocate_remaining_load(loads: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of the remaining load, water-filling the least loaded first."""
    shard_counts = np.arange(1, len(loads) + 1)[:, None]
    target_load = (
        (remaining + np.sort(loads, axis=0).cumsum(axis=0)) / shard_counts
    ).min(axis=0)
    return np.clip(target_load - loads, 0, None) / np.where(remaining > 0, remaining, 1)


def _assign_lanes(
    groups: DataFrame,
    num_groups: int,
    totals: list[int],
    num_shards: int,
    num_lanes: int,
) -> DataFrame:
    """Add each group's ``lane`` and its ``priority`` within that lane."""
    shares = [col(name) / total for name, total in zip(DIMENSIONS, totals)]
    # Shares sum to 3 across all groups, so at most 6 * num_shards * num_lanes groups are heavy.
    is_heavy = sum(shares) > 1 / (2 * num_shards * num_lanes)
    lane = when(is_heavy, _HEAVY_LANE).otherwise(pmod(xxhash64("group"), num_lanes))
    is_sampled = (
        pmod(xxhash64(lit(0), "group"), num_groups)
        < FILLERS_PER_SLICE * num_shards * num_lanes
    )
    filler_priority = when(is_sampled & (shares[0] < 1 / num_groups), shares[0] - 1)
    priority = filler_priority.otherwise(
        greatest(*shares) - least(*shares) + sum(shares) / 10
    )
    return groups.withColumns({"lane": lane, "priority": priority})


def assign_groups_to_shards(
    doc_stats: DataFrame, num_shards: int, groups_per_lane: int = GROUPS_PER_LANE
) -> DataFrame:
    """Return each group's ``shard``, given a binary ``group``, ``size`` and ``n_tokens`` per row."""
    sums = [F.sum(name).alias(name) for name in DIMENSIONS]
    groups = materialize(
        doc_stats.withColumn("n_rows", lit(1)).groupBy("group").agg(*sums)
    )
    num_groups, *totals = (
        value or 1 for value in groups.agg(count("*"), *sums).first()
    )
    num_lanes = min(MAX_LANES, math.ceil(num_groups / groups_per_lane))
    groups, totals = _assign_lanes(
        groups, num_groups, totals, num_shards, num_lanes
    ), np.array(totals)

    full_capacities = {
        _HEAVY_LANE: np.full((num_shards, len(DIMENSIONS)), 1 / num_shards)
    }
    heavy_assignments = materialize(
        _place(groups.filter(col("lane") == _HEAVY_LANE), full_capacities, totals)
    )
    loads = np.zeros((num_shards, len(DIMENSIONS)))
    for shard, load in _compute_load_shares(heavy_assignments, "shard", totals).items():
        loads[shard] = load

    light_groups = groups.filter(col("lane") != _HEAVY_LANE)
    demands = _compute_load_shares(light_groups, "lane", totals)
    shard_fractions = _allocate_remaining_load(
        loads, sum(demands.values(), np.zeros(len(DIMENSIONS)))
    )
    lane_capacities = {
        lane: shard_fractions * demand for lane, demand in demands.items()
    }
    return materialize(
        heavy_assignments.union(_place(light_groups, lane_capacities, totals)).select(
            "group", "shard"
        )
    )


def assign_shards(
    docs: DataFrame, num_shards: int = NUM_SHARDS, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``n_tokens``, ``shard`` and ``slot`` per row.

    ``size`` is the text's UTF-8 length plus eight bytes for the id. Null and empty texts form one
    group, and duplicate rows get separate slots. A group that exceeds a shard's capacity gets a
    dedicated shard.
    """
    doc_stats = _measure_documents(docs, tokenizer_path)
    assigned = lookup_join(
        doc_stats, assign_groups_to_shards(doc_stats, num_shards), "group", "inner"
    )
    sort_keys = ["group", "doc_id", "row"]
    ranked = scan_groups(assigned, ["shard"], sort_keys, rank=running_sum(lit(1)))
    slot = (col("rank") - 1).alias("slot")
    return ranked.select("doc_id", "size", "text_crc32", "n_tokens", "shard", slot)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int = NUM_SHARDS,
    tokenizer_path: str | None = None,
) -> None:
    """Write ids and texts to a new Parquet directory, partitioned by ``shard``, in slot order."""
    assignments = assign_groups_to_shards(
        _measure_documents(docs, tokenizer_path), num_shards
    )
    assigned = lookup_join(
        docs.select(doc_id(), "text", _group_key()), assignments, "group", "inner"
    )
    ordered = assigned.repartitionByRange("shard", "group", id_key())
    ordered = ordered.sortWithinPartitions("shard", "group", "doc_id")
    ordered.drop("group").write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. ``law`` names the balancing criterion, bytes."""
    return assign_shards(read_table(spark, data_dir)).selectExpr(
        *["doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"],
        *["int(NULL) AS grown_shard", "n_tokens"],
    )

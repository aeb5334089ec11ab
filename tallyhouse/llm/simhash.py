"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Distinct fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount. All
fingerprints in a tile have the same popcount, and tile pairs whose popcounts differ by more than
the radius are pruned. A popcount with many fingerprints is split into several tiles, whose pairs
are distributed across tasks.

Comparing all tile pairs would still be quadratic in corpus size, so fingerprints are bucketed
first. Two fingerprints within the radius match on at least ``k`` of ``radius + k`` disjoint bit
ranges. Each fingerprint is assigned one bucket per combination of ``k`` ranges, keyed on just
enough of their bits to keep buckets small. A larger ``k`` provides more key bits at the cost of
more replication, so it grows with the corpus. Bucketing introduces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import Columns, Ragged, map_partitions, map_texts
from tallyhouse.llm.documents import (
    anti_join_ids,
    doc_id,
    find_ids_with_duplicate_value,
    semi_join_ids,
    read_table,
    row_hash,
    doc_id_sort_keys,
    text_bytes,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42
TILE_SIZE = 1024
BUCKET_SIZE = 32_768

_FINGERPRINT_BITS = 64
_SHINGLES_PER_CHUNK = 2**15
_ROWS_PER_BLOCK = 64
_MAX_BUFFERED_EDGES = 2**20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash (bitwise majority of shingle hashes), or 0 if there are no words."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "row_hash": batch["row_hash"],
            "fingerprint": fingerprints,
        }

    texts = docs.select(doc_id(), row_hash(), text_bytes())
    return map_texts(
        texts, fingerprint_batch, "doc_id long, row_hash long, fingerprint long"
    )


class BucketingPlan(NamedTuple):
    """Bucket key layout: each of ``choices`` lists the offsets of ranges that are ``bits`` wide."""

    choices: list[tuple[int, ...]]
    bits: int

    def shelves(self) -> Iterator[Column]:
        """Yield the bucket id of ``fingerprint`` for each combination of bit ranges."""
        for choice_index, offsets in enumerate(self.choices):
            bucket_id = lit(choice_index).cast("long")
            for offset in offsets:
                value = shiftrightunsigned("fingerprint", offset).bitwiseAND(
                    2**self.bits - 1
                )
                bucket_id = bucket_id * 2**self.bits + value
            yield bucket_id


def plan_buckets(
    num_fingerprints: int,
    radius: int = MAX_HAMMING_DISTANCE,
    shelf_size: int = BUCKET_SIZE,
) -> BucketingPlan:
    """Return the plan that minimizes replication factor times bucket size.

    ``shelf_size`` is the target number of fingerprints per bucket.
    """
    target_bits = math.ceil(math.log2(max(1, num_fingerprints / shelf_size)))
    if not target_bits:
        return BucketingPlan([()], 0)

    def bits_per_range(k: int) -> int:
        return min(_FINGERPRINT_BITS // (radius + k), math.ceil(target_bits / k))

    def estimate_cost(k: int) -> int:
        return math.comb(radius + k, k) * 2 ** max(
            0, target_bits - k * bits_per_range(k)
        )

    k = min(range(1, _FINGERPRINT_BITS - radius + 1), key=estimate_cost)
    offsets = [n * (_FINGERPRINT_BITS // (radius + k)) for n in range(radius + k)]
    return BucketingPlan(list(combinations(offsets, k)), bits_per_range(k))


def _build_tiles(
    fingerprints: DataFrame, radius: int, tile_size: int, shelf_size: int
) -> DataFrame:
    """Collect fingerprints into arrays by ``cell`` (bucket id and popcount) and ``part``."""
    bucket_ids = plan_buckets(fingerprints.count(), radius, shelf_size).shelves()
    cells = [
        bucket_id * 2 * _FINGERPRINT_BITS + bit_count("fingerprint")
        for bucket_id in bucket_ids
    ]
    entries = fingerprints.distinct().select(
        "fingerprint", explode(array(*cells)).alias("cell")
    )
    part_counts = entries.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), col("parts")).alias("part")
    tiles = lookup_join(entries, part_counts, "cell", "inner").groupBy("cell", part)
    return materialize(tiles.agg(collect_list("fingerprint").alias("tile")))


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    other_tiles = tiles.toDF("other_cell", "other_part", "other_tile")
    candidate_cell = explode(sequence("cell", col("cell") + radius)).alias("other_cell")
    pair_keys = tiles.select("cell", "part", candidate_cell).join(
        other_tiles.drop("other_tile"), "other_cell"
    )
    pair_keys = pair_keys.filter("cell < other_cell OR part <= other_part")
    pairs = pair_keys.join(tiles, ["cell", "part"]).join(
        other_tiles, ["other_cell", "other_part"]
    )
    return pairs.select("tile", "other_tile")


def _compare_tiles(
    tile: np.ndarray, other_tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield fingerprint pairs within ``radius``, comparing in blocks that fit the CPU cache."""
    for start in range(0, len(tile), _ROWS_PER_BLOCK):
        block = tile[start : start + _ROWS_PER_BLOCK]
        distances = np.bitwise_count((block[:, None] ^ other_tile).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(other_tile)
            )
            yield np.stack([block[rows], other_tile[columns]])


def _reduce_to_spanning_stars(edges: list[np.ndarray]) -> Columns:
    """Reduce ``edges`` to one star per connected component, with one edge per non-root node."""
    fingerprints, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(fingerprints))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = fingerprints != fingerprints[root]
    return {"fingerprint": fingerprints[is_leaf], "other": fingerprints[root[is_leaf]]}


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for tile, other_tile in zip(
            *(Ragged.of_lists(column).rows() for column in batch.columns)
        ):
            for edges in _compare_tiles(tile, other_tile, radius):
                edge_buffer.append(edges)
                num_buffered += edges.shape[1]
            if num_buffered > _MAX_BUFFERED_EDGES:
                yield _reduce_to_spanning_stars(edge_buffer)
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _reduce_to_spanning_stars(edge_buffer)


def group_fingerprints(
    df: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
    shelf_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``group``, the minimum ``fingerprint`` in each row's connected component."""
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {_FINGERPRINT_BITS - 1}")
    pairs = _build_tile_pairs(
        _build_tiles(df.select("fingerprint"), radius, tile_size, shelf_size), radius
    )
    find_edges = partial(_find_tile_edges, radius=radius)
    # A retried task may produce different spanning stars, so materialize before the shuffle.
    edges = materialize(
        map_partitions(pairs, find_edges, "fingerprint long, other long")
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = lookup_join(df, components, "fingerprint")
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle. Null
    and blank texts have fingerprint zero, which is matched like any other. Rows are matched by
    text, never by a shared id. ``component_id`` is null only if every id in the group is null.
    """
    grouped = group_fingerprints(
        materialize(_compute_fingerprints(docs, shingle_words)), radius
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    grouped = materialize(group_fingerprints(fingerprints, radius))
    candidate_ids = find_ids_with_duplicate_value(grouped, col("group"))
    min_rank = F.min(struct(*doc_id_sort_keys(), "row_hash")).alias("rank")
    canonical_ranks = (
        semi_join_ids(grouped, candidate_ids).groupBy("group").agg(min_rank)
    )
    candidates = semi_join_ids(docs, candidate_ids).select(
        struct(*doc_id_sort_keys(), row_hash()).alias("rank"), struct("*").alias("row")
    )
    deduplicated = lookup_join(
        candidates, canonical_ranks, "rank", "left_semi"
    ).dropDuplicates(["rank"])
    return anti_join_ids(docs, candidate_ids).union(deduplicated.select("row.*"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))

"""Deduplicate documents whose texts are identical after removing all whitespace.

The corpus-wide aggregation uses only ids and 128-bit hashes. Rows that share a hash are then
grouped by content, so hash collisions never merge different texts. Both steps use partial
aggregation before the shuffle, and the joins back can be split across tasks, so a large duplicate
group does not cause skew.

Each group keeps the row with the most code points, breaking ties by smallest id with nulls last.
Null, empty and whitespace-only texts are considered equal. Fully identical rows are treated like
any other duplicates, and exactly one row per group is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.documents import (
    WHITESPACE,
    anti_join_ids,
    doc_id,
    find_ids_with_duplicate_value,
    semi_join_ids,
    read_table,
    doc_id_sort_keys,
    text_or_empty,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

HASH_BYTES = 16


def _normalized_text() -> Column:
    # Remove rare characters first: a replace with no matches does not copy the text.
    return reduce(replace, map(lit, reversed(WHITESPACE)), text_or_empty()).cast(
        "binary"
    )


def _dedup_sort_keys() -> list[Column]:
    return [(-char_length(text_or_empty())).alias("shortness"), *doc_id_sort_keys()]


def _compute_digests(df: DataFrame) -> DataFrame:
    return materialize(
        df.select(doc_id(), sha2(_normalized_text(), 256).alias("text_sha256"))
    )


def _find_candidate_ids(digests_df: DataFrame, hash_bytes: int) -> DataFrame:
    return find_ids_with_duplicate_value(
        digests_df, unhex(substring("text_sha256", 1, 2 * hash_bytes))
    )


def find_exact_duplicates(df: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Candidates are matched on the first ``hash_bytes`` bytes of the digest. This width affects
    performance only, not the result.
    """
    digests_df = _compute_digests(df)
    candidate_ids = _find_candidate_ids(digests_df, hash_bytes)
    unique_df = anti_join_ids(digests_df, candidate_ids).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    rank = struct(
        *_dedup_sort_keys(), monotonically_increasing_id().alias("row")
    ).alias("rank")
    candidates_df = semi_join_ids(df.select("doc_id", "text"), candidate_ids)
    candidates_df = materialize(
        candidates_df.select(_normalized_text().alias("content"), rank)
    )
    groups_df = candidates_df.groupBy("content").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    groups_df = groups_df.withColumn("text_sha256", sha2("content", 256))
    verified_df = lookup_join(candidates_df, groups_df, "content", "inner").selectExpr(
        *["rank.doc_id", "best.doc_id AS keep_id", "group_size"],
        *["rank.row = best.row AS kept", "text_sha256"],
    )
    return unique_df.unionByName(verified_df)


def drop_exact_duplicates(df: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Return the deduplicated documents with all their columns."""
    candidate_ids = _find_candidate_ids(_compute_digests(df), hash_bytes)
    rank = struct(*_dedup_sort_keys(), xxhash64(text_or_empty()))
    candidates_df = semi_join_ids(df, candidate_ids).select(
        _normalized_text().alias("content"),
        rank.alias("rank"),
        struct("*").alias("row"),
    )
    deduplicated_df = candidates_df.groupBy("content").agg(
        min_by("row", "rank").alias("row")
    )
    return anti_join_ids(df, candidate_ids).union(deduplicated_df.select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id of the document kept for it."""
    return find_exact_duplicates(read_table(spark, data_dir))

"""Pack tokenized documents into fixed-capacity sequences with distributed best-fit bin packing.

A piece is a document chunk and a gap is a sequence's free space. Each piece longer than half the
capacity starts a sequence. Every pass then sorts the pending pieces and gaps together by descending
size and assigns each piece to the nearest preceding free gap, which is the tightest fit. Pieces
competing for a gap are resolved in sort order, with the rest taking the next-best gaps. This is
bracket matching: counting gaps as +1 and pieces as -1, a piece's gap is the previous row at the
same depth, which a running sum over sorted ranges finds in parallel.

Only size histograms are collected to the driver. A few passes usually suffice, each on fewer rows.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.batches import Columns, Ragged, map_texts, places
from tallyhouse.llm.byte_bpe import DEFAULT_FILE, load_bpe
from tallyhouse.llm.documents import doc_id, read_table, text_bytes
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tallyhouse.operators.ordered import running_sum, scan_groups
from tallyhouse.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def _chunk_batch(
    batch: pa.RecordBatch, capacity: int, end_id: int, tokenizer_path: str
) -> Columns:
    encoded = load_bpe(tokenizer_path).encode(Ragged.of_binary(batch["text"]))
    ids = np.insert(encoded.values, encoded.bounds[1:], end_id).astype("<u4")
    num_full_pieces, remainder = np.divmod(encoded.lengths, capacity)
    row_index, piece_index = places(num_full_pieces + 1)
    first_length = remainder[row_index] + 1
    length = np.where(piece_index == 0, first_length, capacity)
    return {
        "doc_id": batch["doc_id"].take(row_index),
        "piece": piece_index,
        "start": first_length + piece_index * capacity - length,
        "length": length,
        "ids": Ragged.of_lengths(ids, length).to_binary(),
    }


def chunk_documents(
    docs_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each
    piece. ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and only their first piece may be shorter than
    that. Each input row is chunked independently, regardless of its id.
    """
    path = resolve_tokenizer_path(tokenizer_path, DEFAULT_FILE)
    return map_texts(
        docs_df.select(doc_id(), text_bytes()),
        partial(_chunk_batch, capacity=capacity, end_id=end_id, tokenizer_path=path),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _compute_size_histograms(state_df: DataFrame, capacity: int) -> np.ndarray:
    """Count pending pieces (row 0) and gaps (row 1) by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state_df.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, so allocating them up front wastes none.

    For every size, the pieces at least that long must fit both by total tokens and by count.
    """
    capacity = len(piece_counts) - 1
    sizes, needed = np.arange(capacity + 1), 0
    for size in np.flatnonzero(piece_counts):
        excess_tokens = (piece_counts - gap_counts)[size:] @ sizes[size:]
        excess_pieces = piece_counts[size:].sum() - gap_counts @ (sizes // size)
        needed = max(
            needed,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(needed)


def _run_packing_pass(state_df: DataFrame, max_piece_size: int) -> DataFrame:
    """Run one pass, returning the updated gaps (assigned pieces in ``took``) and pending pieces.

    A gap that fits several pieces of ``max_piece_size`` is split into that many slots.
    """
    num_slots = f"if(is_gap, greatest(1, size div {max_piece_size}), 1)"
    slots_df = state_df.selectExpr(
        "*", f"explode(sequence(1, {num_slots})) AS part"
    ).selectExpr(
        *["id", "part", "NOT is_gap AS is_piece", "0 AS line"],
        f"-if(part = 1, size - ({num_slots} - 1) * {max_piece_size}, {max_piece_size}) AS minus_size",
    )
    sort_keys = ["minus_size", "is_piece", "id", "part"]
    depth_df = scan_groups(
        slots_df, ["line"], sort_keys, depth=running_sum(expr("if(is_piece, -1, 1)"))
    )

    # At a given depth, gaps and pieces alternate, with at most one of each per size.
    depth_window = Window.partitionBy(expr("depth + int(is_piece)")).orderBy(*sort_keys)
    matched_df = depth_df.withColumn(
        "gap", when(col("is_piece"), lag("id").over(depth_window))
    )
    grouped_df = matched_df.groupBy(coalesce("gap", "id").alias("owner")).agg(
        expr("NOT bool_and(is_piece) AS is_gap"),
        expr("abs(sum(if(is_piece, minus_size, -minus_size))) AS size"),
        expr("collect_list(nvl2(gap, struct(id, -minus_size AS size), NULL)) AS took"),
    )
    return grouped_df.withColumnRenamed("owner", "id")


def _assign_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence``. A gap uses its initial long piece's id, or a new id."""
    is_long = f"2 * size > {capacity}"
    assignments = [pieces_df.filter(is_long).selectExpr("id AS sequence", "id", "size")]
    gap_or_piece_size = f"least(size, {capacity} - size) AS size"
    state_df = pieces_df.selectExpr("id", f"{is_long} AS is_gap", gap_or_piece_size)
    allocated = 0
    while True:
        piece_counts, gap_counts = _compute_size_histograms(state_df, capacity)
        sizes = np.flatnonzero(piece_counts).tolist()
        if not sizes:
            break
        needed = min_sequences_needed(piece_counts, gap_counts)
        new_gaps_df = pieces_df.sparkSession.range(-allocated - needed, -allocated)
        new_gaps_df = new_gaps_df.select("id", lit(True), lit(capacity))
        allocated += needed
        pass_df = materialize(
            _run_packing_pass(
                state_df.filter(col("size") >= sizes[0]).union(new_gaps_df), sizes[-1]
            )
        )
        assignments.append(pass_df.selectExpr("id AS sequence", "inline(took)"))
        state_df = pass_df.drop("took")
    return reduce(DataFrame.union, assignments).withColumn(
        "sequence", col("sequence") + allocated
    )


def pack_sequences(
    pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, overwriting any columns with those names.

    A ``length`` outside ``[1, capacity]`` raises an error. Sequence ids are arbitrary.
    """
    length = col("length").cast("long")
    size = when(length.between(1, capacity), length).otherwise(
        raise_error(f"A piece's length must be from 1 to {capacity}")
    )
    row_id = monotonically_increasing_id().alias("id")
    keyed_df = materialize(
        pieces_df.select(row_id, size.alias("size"), struct("*").alias("row"))
    )
    sequence_window = Window.partitionBy("sequence").orderBy(desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - col("size")
    assignments_df = _assign_sequences(keyed_df, capacity).withColumn("offset", offset)
    row = col("row").withField("sequence_id", col("sequence"))
    row = row.withField("offset", col("offset"))
    return keyed_df.join(assignments_df, "id").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's piece ``ids`` and list its ``documents`` with their offsets."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("members", lambda member: member.dropFields("ids")).alias(
                "documents"
            ),
        )
    )


def plan_sequences(
    docs_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign pieces to sequences, replacing ``ids`` by ``ids_crc32`` to avoid shuffling tokens."""
    pieces_df = chunk_documents(docs_df, capacity, tokenizer_path=tokenizer_path)
    return pack_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a sequence of at most 1024 tokens."""
    return plan_sequences(read_table(spark, data_dir))

"""Exact substring deduplication: remove long substrings that occur more than once in the corpus.

Sorting every suffix would shuffle hundreds of times the corpus size. Instead, each window is
assigned to an anchor (see ``anchors``), and only the anchor hashes are counted. The text around a
recurring anchor is shuffled to one task, where a hash-based suffix sort (see ``suffix_sort``) finds
identical windows. Hashes are used only to partition and compare; matches are verified on the bytes.

Skewed anchors are salted into several partitions. Each partition resolves its own duplicates and
forwards its distinct windows to the next pass, which uses longer and therefore rarer anchors. Once
an anchor spans the whole window, each partition forwards just one, so the search converges quickly.

Texts are UTF-8 bytes, with null treated as empty. Matches never cross documents, may overlap, and
are computed on the original input. Every occurrence is removed, including those in duplicate rows.

Window length is measured in bytes or words (see ``units``). Text offsets are always in bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.json_text import with_pushdown_barrier
from tallyhouse.llm.anchors import AnchorSelector, WindowRanges
from tallyhouse.llm.batches import (
    Columns,
    Ragged,
    map_partitions,
    map_texts,
    places,
    find_run_starts,
    split_batch,
)
from tallyhouse.llm.documents import (
    WHITESPACE,
    doc_id,
    id_key,
    let,
    build_packed_ids,
    read_table,
    row_hash,
    text_bytes,
)
from tallyhouse.llm.suffix_sort import hash_bases
from tallyhouse.llm.units import ByteUnits, Unit, WordUnits
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import filter_by_bitmap
from tallyhouse.scratch import materialize

MIN_BYTES = 400
MIN_WORDS = 51
SUFFIXES_PER_PARTITION = 4096
BYTES_PER_PART = 2**23
WINDOWS_PER_CHUNK = 2**18
WORD_WINDOWS_PER_CHUNK = 2**15

_SORT_BATCH_BYTES = 2**20
_CHOICE_REDUCTION_FACTOR = 16

# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"

_ROW_KEY = ["row_hash", "id_key"]
_CHUNK_KEY = [*_ROW_KEY, "start"]
_CHUNK_SCHEMA = "row_hash long, id_key long, start long"


def _replace_bytes(text: Column, old: bytes, new: bytes) -> Column:
    return replace(*[lit(value).cast("string") for value in (text, old, new)]).cast(
        "binary"
    )


def _pad_whitespace(text: Column, padding: int) -> Column:
    """Insert ``padding`` pad bytes after each whitespace character in ``text``."""
    for space in map(str.encode, WHITESPACE if padding else ""):
        text = _replace_bytes(text, space, space + padding * _PAD_BYTE)
    return text


def _pieces(docs: DataFrame, length: int, padding: int) -> DataFrame:
    """Split texts into overlapping, size-bounded chunks. Each window is in exactly one chunk."""

    def split_into_chunks(text: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_text = substring(text, start + 1, WINDOWS_PER_CHUNK + length - 1)
            return struct(start.cast("long").alias("start"), chunk_text.alias("text"))

        last_start = F.length(text) - length
        starts = sequence(lit(0), last_start, lit(WINDOWS_PER_CHUNK))
        return when(last_start >= 0, transform(starts, build_chunk))

    keyed_docs = docs.select(row_hash(), id_key(), text_bytes())
    return keyed_docs.select(
        *_ROW_KEY, inline(let(_pad_whitespace(col("text"), padding), split_into_chunks))
    )


def _split_at_word_boundaries(batch: pa.RecordBatch, length: int) -> Columns:
    texts = Ragged.of_binary(batch["text"])
    words = WordUnits(texts)
    n_windows = np.maximum(words.symbols.lengths - length + 1, 0)
    row, chunk_index = places(-(-n_windows // WORD_WINDOWS_PER_CHUNK))
    word_starts = words.symbols.bounds[row] + chunk_index * WORD_WINDOWS_PER_CHUNK
    word_ends = np.minimum(
        word_starts + WORD_WINDOWS_PER_CHUNK + length - 1, words.symbols.bounds[row + 1]
    )
    starts, ends = words.byte_ranges(word_starts, word_ends)
    return {name: batch[name].take(row) for name in _ROW_KEY} | {
        "start": starts - texts.bounds[row],
        "text": [texts.values[start:end].tobytes() for start, end in zip(starts, ends)],
    }


def _chunk_by_words(docs: DataFrame, length: int) -> DataFrame:
    """Chunk texts like :func:`_pieces`, using word windows. Only long texts need tokenizing."""
    keyed_docs = docs.select(
        row_hash(), id_key(), lit(0).cast("long").alias("start"), text_bytes()
    )
    is_long = F.length("text") > WINDOWS_PER_CHUNK
    split_into_chunks = partial(_split_at_word_boundaries, length=length)
    schema = f"{_CHUNK_SCHEMA}, text binary"
    # Materialize to avoid running a second Python worker in each downstream task.
    long_doc_chunks = materialize(
        map_texts(keyed_docs.filter(is_long), split_into_chunks, schema)
    )
    return keyed_docs.filter(~is_long).unionByName(long_doc_chunks)


def _extract_contexts(
    batch: pa.RecordBatch, anchoring: AnchorSelector, unit: Unit
) -> Columns:
    """Locate contexts: text ranges covered by adjacent windows with the same anchor hash.

    A context usually contains one anchor, or one per period in periodic text.
    """
    texts = Ragged.of_binary(batch["text"])
    units = unit(texts)
    anchors = anchoring.find(units.hashed(anchoring.base))
    run_starts = find_run_starts(anchors.row, anchors.hash)
    offset_in_run = anchors.first - anchors.first[run_starts].repeat(
        np.diff(run_starts, append=len(anchors.row))
    )
    context_starts = find_run_starts(
        anchors.row, anchors.hash, offset_in_run // anchoring.length
    )
    row = anchors.row[context_starts]
    n_suffixes = np.diff(context_starts, append=len(anchors.row))
    last_window = anchors.last[context_starts + n_suffixes - 1]
    starts, ends = units.byte_ranges(
        anchors.first[context_starts], last_window + anchoring.length
    )
    return {name: batch[name].take(row) for name in _CHUNK_KEY} | {
        "anchor": anchors.hash[context_starts],
        "offset": starts - texts.bounds[row],
        "size": ends - starts,
        "suffixes": n_suffixes,
    }


def _find_recurring_contexts(
    chunks: DataFrame, anchoring: AnchorSelector, unit: Unit, part_size: int
) -> DataFrame:
    """Return the contexts whose anchor occurs more than once, along with their text."""
    schema = f"{_CHUNK_SCHEMA}, anchor long, offset int, size int, suffixes int"
    extract_contexts = partial(_extract_contexts, anchoring=anchoring, unit=unit)
    contexts = materialize(map_texts(chunks, extract_contexts, schema))
    n_suffixes = F.sum("suffixes")
    n_partitions = ceil(n_suffixes / part_size)
    if unit is WordUnits:
        # Word length is unbounded, so also split by byte size. Partitions must still average two
        # suffixes for the search to terminate.
        n_partitions_by_size = least(
            ceil(F.sum("size") / BYTES_PER_PART), floor(n_suffixes / 2)
        )
        n_partitions = greatest(n_partitions, n_partitions_by_size)
    anchor_counts = contexts.groupBy("anchor").agg(
        n_suffixes.alias("total"), n_partitions.alias("parts")
    )
    recurring_anchors = anchor_counts.filter("total > 1")
    context = struct("anchor", "offset", "size", "parts")
    candidates = lookup_join(contexts, recurring_anchors, "anchor", "inner").groupBy(
        *_CHUNK_KEY
    )
    candidates = materialize(candidates.agg(collect_set(context).alias("contexts")))

    chunks = filter_by_bitmap(chunks, build_packed_ids(candidates), "id_key")
    # Two copies of a duplicate row are enough to detect the repeat.
    texts = chunks.groupBy(*_CHUNK_KEY).agg(
        F.first("text").alias("text"), count("*").alias("copies")
    )
    explode_expr = """inline(transform(if(copies > 1, concat(contexts, contexts), contexts), c -> struct(
        start + c.offset AS start, c.anchor AS anchor, c.parts > 1 AS is_split,
        pmod(xxhash64(row_hash, start + c.offset), c.parts) AS part,
        substring(text, c.offset + 1, c.size) AS text)))"""
    return texts.join(candidates, _CHUNK_KEY).selectExpr(*_ROW_KEY, explode_expr)


def _find_partition_starts(contexts: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(contexts["anchor"].to_numpy(), contexts["part"].to_numpy())


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted contexts into small batches without splitting an ``(anchor, part)`` group."""
    pending = []
    for batch in batches:
        for sub_batch in split_batch(
            batch, pc.binary_length(batch["text"]), _SORT_BATCH_BYTES
        ):
            contexts = pa.concat_batches([*pending, sub_batch])
            last_start = _find_partition_starts(contexts)[-1]
            pending = [contexts[last_start:]]
            if last_start:
                yield contexts[:last_start]
    yield from pending


def _compute_covered_ranges(
    windows: WindowRanges, row: np.ndarray, length: int, bridge: bool
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end, in units, of each range covered by the windows.

    If ``bridge`` is set, ranges in the same row are merged across gaps.
    """
    row, first, last = (values[windows.first >= 0] for values in (row, *windows))
    gaps = first > np.roll(last, 1) + length
    run_starts = (
        find_run_starts(row) if bridge else find_run_starts(row, np.cumsum(gaps))
    )
    return (
        row[run_starts],
        first[run_starts],
        np.maximum.reduceat(last, run_starts) + length,
    )


def _find_repeats_in_partitions(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorSelector, unit: Unit
) -> Iterator[Columns]:
    """Yield duplicate ranges (null ``text``) and chunks for the next pass (non-null ``text``)."""
    for contexts in _rebatch_by_partition(batches):
        texts = Ragged.of_binary(contexts["text"])
        units = unit(texts)
        anchors = anchoring.find(units.hashed(anchoring.base))
        sizes = np.diff(
            anchors.row.searchsorted(_find_partition_starts(contexts)),
            append=len(anchors.row),
        )
        repeated, distinct = anchoring.match(units.symbols.values, anchors, sizes)
        distinct.first[
            ~contexts["is_split"].to_numpy(zero_copy_only=False)[anchors.row]
        ] = -1
        offset_delta = contexts["start"].to_numpy() - texts.bounds[:-1]
        for windows, for_next_pass in ((repeated, False), (distinct, True)):
            row, starts, ends = _compute_covered_ranges(
                windows, anchors.row, anchoring.length, bridge=for_next_pass
            )
            starts, ends = units.byte_ranges(starts, ends)
            substrings = (
                texts.values[start:end].tobytes() for start, end in zip(starts, ends)
            )
            yield {name: contexts[name].take(row) for name in _ROW_KEY} | {
                "start": starts + offset_delta[row],
                "end": ends + offset_delta[row],
                "text": (
                    list(substrings)
                    if for_next_pass
                    else pa.nulls(len(row), pa.binary())
                ),
            }


def _merge(ranges: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent ranges into maximal ``spans``.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    sorted_bounds = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]
    spans_expr = """zip_with(
        filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
        filter(ends, (stop, i) -> i + 1 = size(ends) OR stop < get(starts, i + 1)),
        (start, stop) -> named_struct('start', start, 'end', stop)) AS spans"""
    return (
        ranges.groupBy(*_ROW_KEY).agg(*sorted_bounds).selectExpr(*_ROW_KEY, spans_expr)
    )


def _find_repeated_spans(
    chunks: DataFrame, length: int, unit: Unit, part_size: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows of ``length`` units, for rows with any."""
    if length < 1 or part_size < 2:
        raise ValueError(
            "A repeat needs at least one byte, and a part at least two suffixes"
        )
    n_choices = length - length // 4
    repeated_ranges = []
    for base in hash_bases():
        anchoring = AnchorSelector(length, n_choices, base)
        contexts = _find_recurring_contexts(chunks, anchoring, unit, part_size)
        partitioned = contexts.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part"
        )
        match_windows = partial(
            _find_repeats_in_partitions, anchoring=anchoring, unit=unit
        )
        schema = f"{_CHUNK_SCHEMA}, end long, text binary"
        pass_results = materialize(map_partitions(partitioned, match_windows, schema))
        repeated_ranges.append(pass_results.filter("text IS NULL"))
        chunks = pass_results.filter("text IS NOT NULL").drop("end")
        if chunks.isEmpty():
            break
        n_choices = max(1, n_choices // _CHOICE_REDUCTION_FACTOR)
    return _merge(reduce(DataFrame.union, repeated_ranges))


def _with_spans(
    docs: DataFrame, row: Column, spans: DataFrame, padding: int = 0
) -> DataFrame:
    """Return each document's ``row``, ``text`` as padded bytes, and the arrays from ``spans``."""
    spans = materialize(spans)
    keyed_docs = docs.select(row_hash(), id_key(), row.alias("row"))
    ids = build_packed_ids(spans)
    matched = lookup_join(filter_by_bitmap(keyed_docs, ids, "id_key"), spans, _ROW_KEY)
    unmatched = filter_by_bitmap(keyed_docs, ids, "id_key", "left_anti")
    rows = matched.unionByName(unmatched, allowMissingColumns=True)
    text = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
    text = with_pushdown_barrier(_pad_whitespace(text, padding)) if padding else text
    span_columns = [
        coalesce(name, array()).alias(name)
        for name in spans.columns
        if name not in _ROW_KEY
    ]
    return rows.select("row", text.alias("text"), *span_columns)


def _text_outside_spans(whole_characters: bool) -> Column:
    """Return ``text`` with the bytes in ``spans`` removed.

    If ``whole_characters`` is set, also remove UTF-8 characters split by a span boundary.
    """

    def remove_spans(text: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            candidates = [offset + step * distance for distance in range(4)]
            is_continuation = [
                substring(text, p + 1, 1).between(b"\x80", b"\xbf") for p in candidates
            ]
            return coalesce(
                *[when(~flag, p) for flag, p in zip(is_continuation, candidates)],
                offset,
            )

        def extract_segment(start: Column, end: Column) -> Column:
            start = align_offset(start, 1)
            end = align_offset(end, -1)
            return substring(text, start + 1, end - start).cast("string")

        starts = array_prepend(col("spans.end").cast("array<int>"), 0)
        ends = array_append(col("spans.start").cast("array<int>"), F.length(text))
        return array_join(zip_with(starts, ends, extract_segment), "")

    return let(col("text"), remove_spans)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_size: int = SUFFIXES_PER_PARTITION,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed half-open ``spans`` and ``kept`` bytes.

    If ``min_words`` is set, also return ``passages``: the byte ranges covered by repeated sequences
    of that many words, regardless of their byte length or the whitespace between words. Passages
    are computed independently of ``spans`` and do not affect ``kept``.
    """
    if min_words is not None and min_words < 2:
        raise ValueError("A passage needs at least two words")
    spans = _find_repeated_spans(
        _pieces(docs, min_bytes, padding=0), min_bytes, ByteUnits, part_size
    )
    if min_words:
        passages = _find_repeated_spans(
            _chunk_by_words(docs, min_words), min_words, WordUnits, part_size
        )
        spans = spans.join(
            passages.withColumnRenamed("spans", "passages"), _ROW_KEY, "full"
        )
    return _with_spans(docs, struct(doc_id(), "text"), spans).select(
        "row.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(whole_characters=False).cast("binary").alias("kept"),
        *(["passages"] if min_words else []),
    )


def drop_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_size: int = SUFFIXES_PER_PARTITION,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving all other columns.

    Repeated passages of ``min_words`` words, often shorter than ``min_bytes``, are also removed. To
    find both in one search, whitespace is padded until ``min_words`` one-letter words fill a
    window. A run of repeated windows is removed if its unpadded text meets either threshold.

    Characters split by a span boundary are removed. Rows whose entire text is removed are dropped.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words")

    def meets_min_length(span: Column) -> Column:
        padded = substring("text", span["start"] + 1, span["end"] - span["start"])
        passage = _replace_bytes(padded, _PAD_BYTE, b"")
        n_words = regexp_count(passage.cast("string"), lit(f"[^{WHITESPACE}]+"))
        return (F.length(passage) >= min_bytes) | (n_words >= min_words)

    padding = max(0, math.ceil((min_bytes - min_words) / (min_words - 1)) - 1)
    spans = _find_repeated_spans(
        _pieces(docs, min_bytes, padding), min_bytes, ByteUnits, part_size
    )
    rows = _with_spans(docs, struct("*"), spans, padding)
    rows = rows.withColumn("spans", F.filter("spans", meets_min_length))
    rows = rows.filter(
        "NOT exists(spans, span -> span.start = 0 AND span.end = length(text))"
    )
    unchanged_text = when(size("spans") == 0, col("row.text"))
    remaining_text = _replace_bytes(
        _text_outside_spans(whole_characters=True), _PAD_BYTE, b""
    )
    text = unchanged_text.otherwise(remaining_text.cast("string"))
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of 400+ bytes, with a digest of the rest.

    Repeated passages of over 50 words, which may be under 400 bytes, are counted separately.
    """
    return find_repeats(read_table(spark, data_dir), min_words=MIN_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (removed, span) -> removed + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, span) -> n + span.end - span.start) AS n_passage_bytes",
        "bigint(size(passages)) AS n_passages",
    )

"""Test sequence packing with a round trip and against sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_sequences,
    packed_sequences,
    plan_sequences,
)
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sample_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_tightly_packed(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.02 * best_fit_decreasing([c.length for c in chunks], capacity) + 1
    )


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def test_sample_is_chunked_and_packed(spark, tokenizer, small_export):
    chunks = packed_sequences(spark, small_export).collect()
    expected = reference_chunks(tokenizer, sample_rows(spark, small_export), 1024)
    assert_rows([c[:5] for c in chunks], [(*c[:4], zlib.crc32(c[4])) for c in expected])
    assert_tightly_packed(chunks, 1024)


def test_edge_cases_round_trip_through_sequences(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(30_000, 1)),
        *[(n, " a" * n) for n in (62, 63, 64, 127, 128)],
    ]
    packed_df = pack_sequences(chunk_documents(documents(spark, rows), 64), 64)
    chunks = packed_df.collect()
    assert_tightly_packed(chunks, 64)
    ids = {row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()}
    actual = [
        (*c[:4], ids[c.sequence_id][4 * c.offset :][: 4 * c.length]) for c in chunks
    ]
    assert_rows(actual, reference_chunks(tokenizer, rows, 64))


@pytest.mark.parametrize("sizes", [range(1, 101), [1], [34]])
def test_bulk_packing_approximates_sequential_best_fit(spark, cluster_plans, sizes):
    lengths = random.Random(1).choices(sizes, k=3000)
    chunks = pack_sequences(
        spark.createDataFrame(enumerate(lengths), "id long, length int"), 100
    ).collect()
    assert_rows([chunk[:2] for chunk in chunks], enumerate(lengths))
    assert_tightly_packed(chunks, 100)


def test_competing_chunks_get_best_and_next_best_fit(spark):
    lengths = spark.createDataFrame(
        [(n,) for n in (55, 60, 70, 80, 30, 29)], "length int"
    )
    sequence_ids = {
        chunk.length: chunk.sequence_id
        for chunk in pack_sequences(lengths, 100).collect()
    }
    assert (sequence_ids[30], sequence_ids[29]) == (sequence_ids[70], sequence_ids[60])


def test_rejects_invalid_lengths_and_accepts_empty_input(spark):
    with pytest.raises(Exception, match="from 1 to 100"):
        pack_sequences(spark.createDataFrame([(101,)], "length int"), 100)
    assert plan_sequences(documents(spark, [])).collect() == []

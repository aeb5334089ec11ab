"""Test n-best segmentation against a reference implementation and with decoding round trips."""

import heapq

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.lattice import find_n_best_segmentations, load_pieces
from tallyhouse.llm.segmentation import (
    DEFAULT_FILE,
    decode,
    encode,
    piece_segmentations,
)
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sample_rows

PARTS = [
    "the",
    "ther",
    "ation",
    "in",
    "a",
    "é",
    " ",
    "  ",
    ".",
    "\n",
    "漢",
    "\U000e0001",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(None, DEFAULT_FILE))


@pytest.fixture(scope="module")
def scores(model):
    normal_piece_ids = range(model.piece_to_id("<0xFF>") + 1, model.get_piece_size())
    piece_scores = {model.id_to_piece(n): model.get_score(n) for n in normal_piece_ids}
    return piece_scores | {None: min(piece_scores.values()) - 10}


def reference_n_best_scores(text, scores, n_best):
    """Compute n-best scores by dynamic programming, without fragments, margins or search."""
    prefix_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        edge_scores = {
            start: scores.get(text[start:end]) for start in range(max(0, end - 16), end)
        }
        edge_scores[end - 1] = scores.get(text[end - 1], scores[None])
        totals = [
            s + score
            for start, score in edge_scores.items()
            if score is not None
            for s in prefix_scores[start]
        ]
        prefix_scores.append(heapq.nlargest(n_best, totals))
    return prefix_scores[-1]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join)),
    st.integers(1, 30),
)
def test_search_yields_n_best_paths_in_order(model, scores, texts, n_best):
    pieces = load_pieces(resolve_tokenizer_path(None, DEFAULT_FILE))
    segmentations = list(
        find_n_best_segmentations(pieces, [text.encode() for text in texts], n_best)
    )
    for text_index, text in enumerate(texts):
        paths = {
            tuple(ids.tolist()): score
            for n, _, score, ids in segmentations
            if n == text_index
        }
        assert list(paths.values()) == reference_n_best_scores(
            model.normalize(text), scores, n_best
        )
        for ids, score in paths.items():
            assert (
                model.decode(list(ids)) == text
                and pieces.scores[list(ids)].sum() == score
            )


def test_sample_matches_reference_scores_and_round_trips(
    spark, model, scores, small_export
):
    texts = dict(sample_rows(spark, small_export))
    rows = piece_segmentations(spark, small_export).toArrow().to_pylist()
    assert {row["doc_id"] for row in rows} == texts.keys()
    for row in rows:
        assert row["round_trips"] and model.decode(row["ids"]) == texts[row["doc_id"]]
    for doc_id in range(20):
        actual = sorted(
            (row["rank"], row["score"]) for row in rows if row["doc_id"] == doc_id
        )
        assert actual == list(
            enumerate(
                reference_n_best_scores(model.normalize(texts[doc_id]), scores, 3), 1
            )
        )


def test_edge_cases_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(100_000, 1)), (2, "a" * 200_000)]
    encoded = encode(documents(spark, rows), n_best=1)
    assert_rows(decode(encoded), [(doc_id, text or "") for doc_id, text in rows])
    assert decode(encode(documents(spark, []))).collect() == []


def test_literal_whitespace_marker_does_not_round_trip(spark):
    assert not encode(documents(spark, [(1, "a▁b")])).first().round_trips


def test_invalid_ids_decode_as_unknown(spark, model):
    hello_ids = model.encode("hello")
    rows = [
        (1, None),
        (2, [1, *hello_ids, 2]),
        (3, [*hello_ids, None, -5, 10**6]),
        (4, [3 + 0xC3]),
    ]
    decoded = decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert_rows(
        decoded,
        [(1, ""), (2, "hello"), (3, model.decode([*hello_ids, 0, 0, 0])), (4, "�")],
    )

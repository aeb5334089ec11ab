"""Compare token IDs and token attribution against the reference tokenizer's IDs and offsets."""

import os
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.llm.batches import Ragged
from tallyhouse.llm.byte_bpe import DEFAULT_FILE, ByteBpe, load_bpe
from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.token_counts import (
    count_tokens,
    fields,
    split_lead_and_paragraphs,
    section_token_counts,
)
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sample_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,!<|1é漢🙂",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
    "\n\n",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
        | st.text()
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, texts):
    column = pa.array([text.encode() for text in texts], pa.binary())
    encoded = load_bpe(resolve_tokenizer_path(None, DEFAULT_FILE)).encode(
        Ragged.of_binary(column)
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded.rows()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def reference_token_attribution(tokenizer, sections, rule):
    ends = list(accumulate(map(len, sections)))
    spans = list(zip([0, *ends], ends))
    counts = [[0, 0, 0.0] for _ in sections]
    for start, end in tokenizer.encode(
        "".join(sections), add_special_tokens=False
    ).offsets:
        overlaps = {
            n: min(end, high) - max(start, low) for n, (low, high) in enumerate(spans)
        }
        overlaps = {n: overlap for n, overlap in overlaps.items() if overlap > 0}
        section_by_rule = {"first": min(overlaps), "last": max(overlaps)}
        counts[section_by_rule.get(rule, max(overlaps, key=overlaps.get))][0] += 1
        for n, overlap in overlaps.items():
            counts[n][1] += len(overlaps) > 1
            counts[n][2] += overlap / (end - start)
    return [(n, *span, *count) for n, (span, count) in enumerate(zip(spans, counts))]


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_tokens_spanning_sections_follow_attribution_rule(spark, tokenizer, rule):
    text = generate_text(300, 1) + " 🙂🙂 漢字"
    splits = [
        ["Hello inter", "n", "", "ational", " world"],
        ["", ""],
        [text[start : start + 7] for start in range(0, len(text), 7)],
    ]
    rows = [(n, [("part", part) for part in parts]) for n, parts in enumerate(splits)]
    schema = "doc_id long, cut array<struct<name: string, text: string>>"
    docs_df = spark.createDataFrame([*rows, (8, []), (9, None)], schema)
    counts_df = count_tokens(docs_df, col("cut"), rule)
    expected = [reference_token_attribution(tokenizer, parts, rule) for parts in splits]
    assert_rows(
        counts_df.drop("name"),
        [(n, *row) for n, doc in enumerate(expected) for row in doc],
    )


def test_fields_are_concatenated_with_separator(spark):
    docs_df = spark.createDataFrame(
        [(1, "Hello", "world")], "doc_id long, title string, text string"
    )
    counts_df = count_tokens(docs_df, fields(" ", title=col("title"), body=col("text")))
    expected = [("title", 6, 1, 1), ("body", 11, 1, 1)]
    assert_rows(counts_df.select("name", "end", "n_tokens", "n_crossing"), expected)


def test_section_counts_sum_to_document_totals(spark, tokenizer, small_export):
    by_doc = section_token_counts(spark, small_export).groupBy("doc_id")
    expected = [
        (n, len(tokenizer.encode(t)), len(t))
        for n, t in sample_rows(spark, small_export)
    ]
    assert_rows(by_doc.agg(F.sum("n_tokens"), F.max("end")), expected)


def test_counts_tokens_in_edge_case_documents(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(100_000, 1)),
        (2, "x" * 100_000),
        (3, " " * 100_000),
    ]
    counts_df = count_tokens(
        documents(spark, rows), split_lead_and_paragraphs(text_or_empty())
    )
    totals_df = counts_df.agg(count_if(col("name") == "lead"), F.sum("n_tokens"))
    assert_rows(
        totals_df,
        [(len(rows), sum(len(tokenizer.encode(text or "")) for _, text in rows))],
    )
    assert (
        count_tokens(
            documents(spark, []), split_lead_and_paragraphs(text_or_empty())
        ).collect()
        == []
    )

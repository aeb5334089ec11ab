"""Test exact deduplication against the SQL spec and hand-computed cases."""

import re

import pytest

from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
)
from tests.compare import assert_matches_spec, assert_rows, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    generate_text,
)

DUPLICATE_ROWS = [
    (5, "a b"),
    (3, "a\tb"),
    (9, "ab"),
    (None, "a\nb"),
    (7, "a b"),
    (8, "A b"),
]


def test_sample_matches_sql_spec_without_python_udfs(spark, small_export):
    result = exact_copies(spark, small_export)
    assert_matches_spec(result, "exact_copies", small_export)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_edge_cases_match_sql_spec_despite_hash_collisions(
    spark, tmp_path, cluster_plans, hash_bytes
):
    long_text = generate_text(200_000, 1)
    rows = [
        *EDGE_CASE_ROWS,
        *DUPLICATE_ROWS,
        (20, long_text),
        (21, long_text + "\n"),
        *[(n, "hot") for n in range(30, 60)],
    ]
    docs = documents(spark, rows)
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_spec(
        find_exact_duplicates(docs, hash_bytes), "exact_copies", str(tmp_path)
    )


def test_dedup_keeps_longest_text_then_smallest_id(spark):
    rows = [*DUPLICATE_ROWS, (1, "x"), (1, "x"), (1, "y"), (2, None), (4, " ")]
    deduplicated = collect_ids_and_texts(drop_exact_duplicates(documents(spark, rows)))
    assert_rows(
        deduplicated,
        [(3, "a\tb"), (7, "a b"), (8, "A b"), (1, "x"), (1, "y"), (4, " ")],
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

"""Test quality rules against the SQL spec, labeled data and hand-written boundary cases."""

import re

from tallyhouse.llm.quality_rules import (
    QualityRule,
    drop_rejected,
    evaluate_quality_rules,
    quality_verdicts,
)
from tests.compare import assert_matches_spec, assert_rows, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    generate_text,
)


def make_words(count, start=0):
    return " ".join(
        "the" if n % 10 == 0 else f"word{n}" for n in range(start, start + count)
    )


def lines(template):
    return "\n".join(
        template.format(make_words(10, start)) for start in range(0, 60, 10)
    )


CASES = {
    make_words(50): [],
    make_words(49): ["length"],
    f"{make_words(15)} {make_words(30, 101)} {make_words(15)}": [],
    f"{make_words(15)} {make_words(29, 101)} {make_words(15)}": ["repeated_words"],
    make_words(50) + "#*$%&": [],
    make_words(50) + "#*$|<>": ["symbols"],
    make_words(50).replace("word", "w" * 12): ["word_length"],
    make_words(50).replace("the", "THE"): [],
    make_words(50).replace("the", "thee"): ["stop_words"],
    make_words(50) + "\nx\n \n \nx\ny\ny": [],
    make_words(50) + "\nx\nx\nx": ["repeated_lines"],
    lines(" - {}"): ["bullet_lines"],
    lines("{}... \r"): ["ellipsis_lines"],
}


def test_sample_matches_sql_spec_in_single_stage(spark, small_export):
    result = quality_verdicts(spark, small_export)
    assert_matches_spec(result, "quality_verdicts", small_export)
    assert not re.search("Python|Pandas|Arrow|Exchange|Generate", physical_plan(result))


def test_edge_cases_match_sql_spec(spark, tmp_path):
    texts = [
        *CASES,
        "a a a",
        "a a a a",
        "a b c x a b c",
        generate_text(100_000, 1),
        "la " * 50_000,
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_spec(
        quality_verdicts(spark, str(tmp_path)), "quality_verdicts", str(tmp_path)
    )


def test_each_rule_handles_boundary_cases(spark):
    docs = documents(spark, [*enumerate(CASES), (None, None)])
    verdicts = evaluate_quality_rules(docs).select("doc_id", "broken_rules")
    assert_rows(verdicts, [*enumerate(CASES.values()), (None, ["length"])])
    passing_rows = [row for row in enumerate(CASES) if not CASES[row[1]]]
    assert_rows(collect_ids_and_texts(drop_rejected(docs)), passing_rows)


def test_supports_custom_rules(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "a b\nc")])
    rules = [QualityRule("terse", "n_words", per="n_lines", least=1.5)]
    assert_rows(
        evaluate_quality_rules(docs, rules).select("doc_id", "kept"),
        [(1, False), (2, True)],
    )
    assert drop_rejected(docs, []).count() == 2
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_verdicts_agree_with_labels(spark, small_export):
    labels = spark.read.parquet(f"{small_export}/labels.parquet")
    labeled_verdicts = (
        quality_verdicts(spark, small_export).join(labels, "doc_id").collect()
    )
    matches = [row.kept == row.quality for row in labeled_verdicts if row.n_words >= 50]
    assert sum(matches) >= 0.98 * len(matches)

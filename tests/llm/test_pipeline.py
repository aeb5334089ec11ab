"""Test each corpus pipeline stage on the output of the previous stage."""

from pyspark.sql.functions import char_length

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def test_each_stage_removes_expected_content(spark, tokenizer, forgetful_cluster):
    clean_text = generate_text(200, 1)
    near_duplicate = generate_text(3000, 2)
    shared_passage = generate_text(100, 3)
    texts = {
        1: clean_text,
        2: clean_text.replace(" ", "### "),
        3: near_duplicate + "\n",
        4: near_duplicate,
        5: near_duplicate + " more",
        6: f"{generate_text(80, 4)}({shared_passage})",
        7: f"[{shared_passage}]{generate_text(80, 5)}",
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *texts.items(), (1, clean_text)])
    docs = materialize(docs.withColumn("n_chars", char_length("text").cast("long")))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [
        [1, 1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 6, 7],
        [1, 3, 6, 7],
    ]

    expected_texts = {
        doc_id: texts[doc_id].replace(shared_passage, "")
        for doc_id in ids_per_stage[-1]
    }
    for row in docs.collect():
        assert (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
    token_counts = dict(
        packing_stage(spark, docs, "").groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in expected_texts.items()
    }


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

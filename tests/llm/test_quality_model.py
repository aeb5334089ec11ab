"""Test the factorization machine against a brute-force pairwise sum and on held-out labels."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm.batches import Ragged
from tallyhouse.llm.factorization import (
    SparseRows,
    initialize_model,
    predict_probabilities,
    train_epoch,
)
from tallyhouse.llm.quality_model import fit, quality_scores, score
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def sparse(features, values):
    lengths = np.full(len(features), features.shape[1])
    return SparseRows(
        *(Ragged.of_lengths(array.ravel(), lengths) for array in (features, values))
    )


@pytest.fixture(scope="module")
def sample_scores(spark, small_export):
    return quality_scores(spark, small_export).collect()


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = rng.normal(0, 0.3, (50, 5))
    features = rng.integers(0, 50, (9, 7))
    values = rng.random((9, 7))
    terms = model[features] * values[..., None]
    logits = [
        t[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(t, 2)) for t in terms
    ]
    expected = 1 / (1 + np.exp(-np.array(logits)))
    assert predict_probabilities(model, sparse(features, values)) == pytest.approx(
        expected
    )


def test_feature_interactions_learn_xor():
    bits = np.random.default_rng(1).integers(0, 2, (4000, 2))
    rows = sparse(bits + [0, 2], np.ones(bits.shape, np.float32))
    labels = bits[:, 0] ^ bits[:, 1]
    model = train_epoch(initialize_model(4, 4), rows, labels, seed=1)
    assert np.abs(predict_probabilities(model, rows) - labels).max() < 0.2


def test_held_out_documents_are_classified(spark, small_export, sample_scores):
    labels = spark.read.parquet(f"{small_export}/labels.parquet")
    label_by_id = dict(labels.select("doc_id", "quality").collect())
    for row in sample_scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in sample_scores
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_scores_ignore_held_out_labels_language_and_source(
    spark, small_export, sample_scores, tmp_path
):
    docs = spark.read.parquet(f"{small_export}/documents.parquet")
    docs.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = spark.read.parquet(f"{small_export}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows(quality_scores(spark, str(tmp_path)), sample_scores)


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(100_000, 1))]
    docs = documents(spark, rows)
    metadata = [lit(None), col("metadata")]
    label_rows = [
        (1001, 0),
        (1004, 1),
        (1004, 0),
        (1, 1),
        (None, 1),
        (0, None),
        (77, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    scored = score(docs, fit(docs, labels, metadata), metadata).collect()
    assert_rows(
        [(row.doc_id, 0 <= row.score <= 1) for row in scored],
        [(doc_id, True) for doc_id, _ in rows],
    )


def test_scores_are_one_half_without_training_data(spark):
    model = fit(
        documents(spark, []), spark.createDataFrame([], "doc_id long, label int")
    )
    assert {
        row.score for row in score(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
    assert score(documents(spark, []), model).collect() == []

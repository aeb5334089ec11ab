"""Train a document quality classifier on a small labelled sample and score the full corpus.

The model is a factorisation machine over hashed words, structural text statistics, metadata and
their pairwise interactions. Training uses iterative parameter mixing: each shard of the examples
updates the model in its own task, and the results are averaged. Scoring is a scan with no shuffle.
The model has a fixed size of under 3 MB.
"""

import math
import string
from collections.abc import Sequence
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    char_length,
    col,
    expr,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, Ragged, map_texts
from tallyhouse.llm.documents import doc_id, read_table, text_bytes
from tallyhouse.llm.factorization import (
    SparseRows,
    initialize_model,
    predict_probabilities,
    train_epoch,
)
from tallyhouse.scratch import materialize

MAX_EXAMPLES = 20_000
RANK = 8
EPOCHS = 5
TRAINING_SHARDS = 6

WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**10
LEVELS = 8

_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (string.ascii_uppercase, string.digits, string.punctuation, ".,")
    ],
    float,
)


def _compute_text_statistics(
    text: bytes, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute text statistics scaled to [0, 1]. The first is a constant bias term."""
    lines = text.splitlines()
    n_words = max(1, len(words))
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    statistics = [
        1,
        math.log1p(len(words)) / 10,
        math.log1p(len(words) / max(1, len(lines))) / 8,
        len(text) / n_words / 16,
        len(counts) / n_words,
        counts.max(initial=0) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
        *np.sqrt(class_counts / max(1, len(text))),
    ]
    return np.minimum(statistics, 1)


# Feature layout: word buckets, metadata buckets, then each statistic's value and its one-hot bins.
_NUM_STATISTICS = len(_compute_text_statistics(b"", np.zeros(0), np.zeros(0)))
_STATISTIC_FEATURE_OFFSETS = (
    WORD_BUCKETS + METADATA_BUCKETS + np.arange(_NUM_STATISTICS) * (1 + LEVELS)
)
NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _NUM_STATISTICS * (1 + LEVELS)


def _extract_features(
    text: bytes, metadata: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = np.fromiter(map(crc32, text.lower().split()), np.uint32) % WORD_BUCKETS
    buckets, counts = np.unique(words, return_counts=True)
    statistics = _compute_text_statistics(text, words, counts)
    bin_indices = (
        _STATISTIC_FEATURE_OFFSETS
        + 1
        + np.minimum(statistics * LEVELS, LEVELS - 1).astype(int)
    )
    indicators = np.ones(len(bin_indices) + len(metadata)) / 2
    indices = [
        buckets,
        _STATISTIC_FEATURE_OFFSETS,
        bin_indices,
        WORD_BUCKETS + metadata,
    ]
    values = [np.sqrt(counts / max(1, len(words))), statistics, indicators]
    return np.concatenate(indices).astype(np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _featurize(batch: pa.RecordBatch) -> SparseRows:
    metadata = Ragged.of_lists(batch["metadata"]).rows()
    indices, values = zip(*map(_extract_features, batch["text"].to_pylist(), metadata))
    lengths = np.array([len(row) for row in indices])
    return SparseRows(
        *(Ragged.of_lengths(np.concatenate(v), lengths) for v in (indices, values))
    )


def _select_model_inputs(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    hashes = [
        xxhash64(lit(i), value.cast("string")) for i, value in enumerate(metadata)
    ]
    buckets = F.array(*[pmod(value, METADATA_BUCKETS) for value in hashes]).cast(
        "array<int>"
    )
    return docs.select(doc_id(), text_bytes(), buckets.alias("metadata"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[Column], max_examples: int
) -> DataFrame:
    def featurize(batch: pa.RecordBatch) -> Columns:
        indices, values = (array.to_binary() for array in _featurize(batch))
        passthrough = {name: batch[name] for name in ("doc_id", "label")}
        return passthrough | {"features": indices, "values": values}

    doc_labels = labels.select(doc_id(), col("label").cast("double")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    doc_labels = doc_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sample = materialize(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    labelled = _select_model_inputs(docs, metadata).join(broadcast(sample), "doc_id")
    schema = "doc_id long, label double, features binary, values binary"
    grouped = map_texts(labelled, featurize, schema).groupBy("doc_id", "label")
    deduplicated = grouped.agg(F.min(struct("features", "values")).alias("row"))
    return materialize(deduplicated.select("doc_id", "label", "row.*"))


def _train_shard(examples: pa.Table, model: Broadcast, seed: int) -> pa.Table:
    examples = examples.sort_by("doc_id")
    rows = SparseRows(
        Ragged.of_binary(examples["features"].combine_chunks(), np.int32),
        Ragged.of_binary(examples["values"].combine_chunks(), np.float32),
    )
    updated_model = train_epoch(model.value, rows, examples["label"].to_numpy(), seed)
    return pa.table({"examples": [len(examples)], "model": [updated_model.tobytes()]})


def _train_and_average_shards(
    examples: DataFrame, model: np.ndarray, seed: int
) -> np.ndarray:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    shards = examples.withColumn("shard", pmod(F.hash("doc_id"), TRAINING_SHARDS))
    shard_results = shards.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(shard, broadcast_model, seed),
        "examples long, model binary",
    )
    shard_sizes, models = zip(*sorted(shard_results.collect()))
    models = [
        np.frombuffer(buffer, np.float32).reshape(model.shape) for buffer in models
    ]
    return np.average(models, axis=0, weights=shard_sizes).astype(np.float32)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = MAX_EXAMPLES,
) -> np.ndarray:
    """Train a model on at most ``max_examples`` documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; rows with nulls are ignored. For duplicate
    ids, labels are averaged and only one text is used. ``metadata`` lists categorical feature
    columns, with null treated as its own category. With no training examples, every score is 0.5.
    """
    examples = _build_training_examples(docs, labels, metadata, max_examples)
    model = initialize_model(NUM_FEATURES, RANK)
    if examples.isEmpty():
        return np.zeros_like(model)
    for epoch in range(EPOCHS):
        model = _train_and_average_shards(examples, model, epoch)
    return model


def _score(batch: pa.RecordBatch, model: Broadcast) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "score": predict_probabilities(model.value, _featurize(batch)),
    }


def score(
    docs: DataFrame, model: np.ndarray, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row. Null text is treated as empty."""
    score_batch = partial(_score, model=docs.sparkSession.sparkContext.broadcast(model))
    return map_texts(
        _select_model_inputs(docs, metadata), score_batch, "doc_id long, score double"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, excluding a third of the ids (``held_out``) from training.

    The only metadata feature is a length bucket, recomputed from the text so that identical texts
    get the same score. Language and source are excluded to avoid scoring either as a group.
    """
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    metadata = [floor(log2(char_length("text")))]
    model = fit(docs, labels.selectExpr("doc_id", "quality AS label"), metadata)
    return score(docs, model, metadata).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )

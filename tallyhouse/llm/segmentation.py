"""Encode documents as their N-best SentencePiece segmentations, and decode token ids to text.

Training on multiple segmentations of a text makes a model robust to different subword splits.
Encoding and decoding are each a scan with no shuffle. The SentencePiece model must have byte
fallback enabled; see ``lattice`` for how paths are scored and searched.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.llm.batches import (
    Columns,
    Ragged,
    map_partitions,
    map_texts,
    split_batch,
)
from tallyhouse.llm.documents import doc_id, read_table, text_bytes
from tallyhouse.llm.lattice import find_n_best_segmentations, load_pieces
from tallyhouse.llm.vocabulary import resolve_tokenizer_path

DEFAULT_FILE = "piece_bpe_32k.model"
N_BEST = 3

_IDS_PER_BATCH = 2**20


def _encode(batch: pa.RecordBatch, n_best: int, model_path: str) -> Columns:
    pieces = load_pieces(model_path)
    texts = batch["text"].to_pylist()
    rows, ranks, scores, paths = zip(*find_n_best_segmentations(pieces, texts, n_best))
    ids = Ragged.of_lengths(
        np.concatenate(paths), np.array([len(path) for path in paths])
    )
    return {
        "doc_id": batch["doc_id"].take(list(rows)),
        "rank": ranks,
        "score": scores,
        "n_pieces": ids.lengths,
        "ids": pa.ListArray.from_arrays(ids.bounds.astype(np.int32), ids.values),
        "round_trips": [
            text == texts[row] for row, text in zip(rows, pieces.decode(ids))
        ],
    }


def encode(
    docs: DataFrame, n_best: int = N_BEST, model_path: str | None = None
) -> DataFrame:
    """Encode each document independently, returning one row per segmentation.

    The columns are ``doc_id``, ``rank``, ``score``, ``n_pieces``, ``ids`` and ``round_trips``.
    A text with fewer than ``n_best`` segmentations returns all of them; null or empty text returns
    one with no ids. Ties are broken deterministically. ``round_trips`` indicates whether the ids
    decode to the original text, and is false only if the model's normalisation changed it.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for")
    return map_texts(
        docs.select(doc_id(), text_bytes()),
        partial(
            _encode,
            n_best=n_best,
            model_path=resolve_tokenizer_path(model_path, DEFAULT_FILE),
        ),
        "doc_id long, rank int, score double, n_pieces long, ids array<int>, round_trips boolean",
    )


def _decode(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[Columns]:
    for batch in batches:
        for sub_batch in split_batch(
            batch, batch["ids"].value_lengths(), _IDS_PER_BATCH
        ):
            texts = load_pieces(model_path).decode(Ragged.of_lists(sub_batch["ids"]))
            texts = [text.decode(errors="replace") for text in texts]
            yield {"doc_id": sub_batch["doc_id"], "text": texts}


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null ``ids`` array decodes to an empty string. Null or invalid ids decode to the unknown
    piece, control ids are skipped, and invalid UTF-8 becomes the replacement character.
    """
    ids = expr("transform(coalesce(ids, array()), id -> coalesce(id, -1)) AS ids")
    decode_batches = partial(
        _decode, model_path=resolve_tokenizer_path(model_path, DEFAULT_FILE)
    )
    return map_partitions(
        encoded.select(doc_id(), ids), decode_batches, "doc_id long, text string"
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best segmentations of every document, each with a round-trip check."""
    return encode(read_table(spark, data_dir))

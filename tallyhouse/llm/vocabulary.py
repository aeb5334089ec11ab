"""Shared tokenizer helpers for resolving file paths and splitting texts into reusable fragments."""

import os

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import Ragged


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` or ``$TOKENIZER_DIR/<default_name>``. It must exist on every executor."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def split_into_fragments(
    texts: Ragged, start_mask: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Split texts before each byte flagged in ``start_mask`` and dictionary-encode the fragments.

    Returns the distinct fragments and each text's indices into them. If no token can cross a
    fragment boundary, a tokenizer only needs to encode the distinct fragments.
    """
    is_boundary = np.append(start_mask, True)
    is_boundary[texts.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    fragments = Ragged(texts.values, bounds).to_binary().dictionary_encode()
    indices = Ragged(
        fragments.indices.to_numpy(), np.searchsorted(bounds, texts.bounds)
    )
    return fragments.dictionary, indices

"""Byte-level and word-level views of a batch of texts, used to measure repeated spans."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import Ragged
from tallyhouse.llm.documents import WHITESPACE

_WORD_BYTE_MASK = bytes(byte not in WHITESPACE.encode() for byte in range(256))


class ByteUnits:
    """Byte-level view in which each byte value serves as both symbol and hash."""

    def __init__(self, texts: Ragged):
        self.symbols = texts

    def hashed(self, seed: int) -> Ragged:
        return self.symbols

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class WordUnits:
    """Word-level view. ``symbols`` holds batch-local word ids, dictionary-encoded by exact bytes."""

    def __init__(self, texts: Ragged):
        in_word = np.frombuffer(texts.values.tobytes().translate(_WORD_BYTE_MASK), bool)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.bounds] = True
        self._starts = np.flatnonzero(in_word & is_boundary[:-1])
        self._ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        words = Ragged.of_lengths(texts.values[in_word], self._ends - self._starts)
        self._words = words.to_binary().dictionary_encode()
        word_ids = self._words.indices.to_numpy().view(np.uint32)
        self.symbols = Ragged(word_ids, self._starts.searchsorted(texts.bounds))

    def hashed(self, seed: int) -> Ragged:
        """Return word hashes, which unlike word ids are stable across batches."""
        distinct_words = self._words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, distinct_words, repeat(seed)), np.uint64
        )
        return Ragged(hashes[self.symbols.values], self.symbols.bounds)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty, half-open word ranges to byte ranges within the batch."""
        return self._starts[starts], self._ends[ends - 1]


Unit = type[ByteUnits | WordUnits]

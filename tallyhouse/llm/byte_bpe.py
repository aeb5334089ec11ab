"""Encode batches of texts with a byte-level BPE model in the ``tokenizers`` file format.

Token ids match ``Tokenizer.encode(text, add_special_tokens=False)``. Encoding is several times
faster because texts are split where the pre-tokenizer regex is guaranteed to split, and each worker
caches the token ids of the resulting fragments.
"""

import string
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import Ragged
from tallyhouse.llm.documents import WHITESPACE
from tallyhouse.llm.vocabulary import split_into_fragments

DEFAULT_FILE = "byte_bpe_50k.json"
FRAGMENT_CACHE_SIZE = 600_000
MAX_CACHED_FRAGMENT_BYTES = 32

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Byte-level vocabularies map bytes with no visible Latin-1 character to U+0100 and above.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    b: 256 + n for n, b in enumerate(_NON_PRINTABLE_BYTES)
}


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class ByteBpe:
    """A caching byte-level BPE encoder. ``token_bytes`` maps each id to its length in bytes."""

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder()
        if (
            not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
            or any(
                t.lstrip or t.rstrip or set(t.content) & set(WHITESPACE)
                for t in added.values()
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        specials = {
            token_id: token.content.encode() for token_id, token in added.items()
        }
        ids = range(tokenizer.get_vocab_size())
        self.token_bytes = np.array(
            [len(specials.get(i) or tokenizer.id_to_token(i)) for i in ids]
        )
        ambiguous = (
            bytes(range(0x21))
            + _MULTIBYTE_SPACE_LEAD_BYTES
            + bytes(s[0] for s in specials.values())
        )
        self._is_solid = ~_byte_mask(ambiguous)
        self._is_space = _byte_mask(WHITESPACE.encode())
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        punctuation = string.punctuation.encode().translate(
            None, b"".join(specials.values())
        )
        self._is_mark = _byte_mask(punctuation)
        self._merge = tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

    def _sure_cuts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of guaranteed pre-tokenizer boundaries.

        These fall before the last whitespace character of a run, after that character unless it
        is a space, and between a letter and following punctuation.
        """
        data = texts.values
        is_content = np.append(self._is_solid.take(data), False)
        is_content[texts.bounds] = False
        is_boundary = self._is_space.take(data) & is_content[1:]
        is_boundary[1:] |= is_boundary[:-1] & (data[:-1] != 0x20)
        is_boundary[1:] |= self._is_letter.take(data[:-1]) & self._is_mark.take(
            data[1:]
        )
        return is_boundary

    def _learn(self, fragment: bytes) -> bytes:
        text = fragment.decode(errors="replace")
        if text.removeprefix(" ").isalpha() and max(fragment) < 0xE0:
            # Skip pre-tokenization: the regex would not split a single word.
            byte_level_text = fragment.decode("latin-1").translate(_BYTE_TO_UNICODE)
            ids = [token.id for token in self._merge(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(fragment) <= MAX_CACHED_FRAGMENT_BYTES:
            self._known[fragment] = packed
        return packed

    def encode(self, texts: Ragged) -> Ragged:
        """Encode the UTF-8 bytes of each text as token ids."""
        if len(self._known) > FRAGMENT_CACHE_SIZE:
            # Keep the oldest cache entries, since frequent fragments tend to be seen first.
            self._known = dict(islice(self._known.items(), FRAGMENT_CACHE_SIZE // 2))
        fragments, indices = split_into_fragments(texts, self._sure_cuts(texts))
        get_cached = self._known.get
        packed = [
            get_cached(f) or self._learn(f)
            for f in fragments.to_numpy(zero_copy_only=False)
        ]
        ids = Ragged.of_binary(
            pa.array(packed, pa.large_binary()).take(indices.values), np.uint32
        )
        return Ragged(ids.values, ids.bounds[indices.bounds])


@lru_cache(maxsize=1)
def load_bpe(path: str) -> ByteBpe:
    """Load the encoder, cached per process so that tasks on the same worker share it."""
    return ByteBpe(path)

"""Build the SentencePiece segmentation lattice of a text and find its n-best paths.

A path's score is the sum of its piece scores as stored in the model: log probabilities in a unigram
model, negated merge ranks in a BPE model. Out-of-vocabulary characters use byte fallback and score
ten below the lowest piece score.

Every path passes through the node between two bytes that are never adjacent in a piece, so a text
splits into independent fragments. The forward Viterbi pass is vectorized over a batch's distinct
fragments. Its scores are an exact heuristic for the backward A* search, which therefore yields
paths in score order without exploring dead ends.
"""

from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import Ragged
from tallyhouse.llm.vocabulary import is_utf8_start_byte, split_into_fragments

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10

_MIN_FRAGMENTS_TO_VECTORIZE = 8


class PieceVocabulary:
    """A model's pieces as arrays indexed by id, with ``SPACE_MARK`` replaced by a plain space."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self.unknown in self._byte_ids:
            raise ValueError(f"{path} has no byte fallback")
        normal_ids, surfaces = {}, []
        for piece in range(self.size):
            if model.is_byte(piece):
                surfaces.append(bytes.fromhex(model.id_to_piece(piece)[3:5]))
            elif (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                surfaces.append(model.decode([piece]).encode())
            else:
                surfaces.append(
                    model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
                )
                normal_ids[surfaces[-1]] = piece
        self._surfaces = Ragged.of_binary(pa.array(surfaces))
        self._adds_space = self.normalize(b"a").startswith(b" ")

        # Append a sentinel id that represents "no piece".
        self.lengths = np.append(self._surfaces.lengths, 1)
        self.scores = np.array([*map(model.get_score, range(self.size)), -np.inf])
        penalty = self.scores[:-1].min() - UNKNOWN_PENALTY
        self.scores[self._byte_ids] = penalty * is_utf8_start_byte(np.arange(256))
        self._link_suffixes(normal_ids)
        self._build_trie(normal_ids)

    def _link_suffixes(self, normal_ids: dict[bytes, int]) -> None:
        """Precompute incoming edges: the longest piece ending at a node and its suffix pieces."""
        suffix_ids = [[piece] for piece in range(self.size)]
        for surface, piece in normal_ids.items():
            suffixes = (surface[start:] for start in range(len(surface)))
            suffix_ids[piece] = [
                normal_ids[suffix] for suffix in suffixes if suffix in normal_ids
            ]
        self.suffix_counts = np.array([len(ids) for ids in suffix_ids])
        width = self.suffix_counts.max()
        self.suffixes = np.array(
            [ids + [self.size] * (width - len(ids)) for ids in suffix_ids]
        )
        edges = list(zip(range(self.size), self.lengths.tolist(), self.scores.tolist()))
        self.edges = [[edges[piece] for piece in ids] for ids in suffix_ids]

    def _build_trie(self, normal_ids: dict[bytes, int]) -> None:
        """Build a trie of reversed pieces, where the ``n``-th transition leads to node ``n``."""
        transitions, piece_at = {}, {}
        self._joined = np.zeros((256, 256), bool)
        for surface, piece in normal_ids.items():
            node = 0
            for byte in reversed(surface):
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_at[node] = piece
            self._joined[list(surface[:-1]), list(surface[1:])] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_at.get(node, -1) for node in range(len(transitions) + 1)]
        )

    def normalize(self, text: bytes) -> bytes:
        normalized = self._model.normalize(text.decode(errors="replace"))
        return normalized.replace(SPACE_MARK, " ").encode()

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of bytes guaranteed to start a piece in every segmentation."""
        pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return is_utf8_start_byte(data) & ~self._joined.take(pairs)

    def longest_endings(self, fragments: Ragged) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, within that byte's fragment."""
        data = fragments.values
        longest = self._byte_ids.take(data)
        is_fragment_start = np.zeros(len(data), bool)
        is_fragment_start[fragments.bounds[:-1]] = True
        ends = positions = np.arange(len(data))
        nodes = np.zeros_like(ends)
        while len(ends):
            nodes = self._steps.get_indexer(nodes * 256 + data[positions]) + 1
            pieces = self._piece_at[nodes]
            longest[ends] = np.where(pieces < 0, longest[ends], pieces)
            active = np.flatnonzero((nodes > 0) & ~is_fragment_start[positions])
            ends = ends[active]
            nodes = nodes[active]
            positions = positions[active] - 1
        return longest

    def decode(self, ids: Ragged) -> list[bytes]:
        """Decode each row of ids to text. Out-of-range ids decode as the unknown piece."""
        is_valid = (ids.values >= 0) & (ids.values < self.size)
        surfaces = self._surfaces.take(np.where(is_valid, ids.values, self.unknown))
        texts = Ragged(surfaces.values, surfaces.bounds[ids.bounds]).rows()
        return [text.tobytes().removeprefix(b" " * self._adds_space) for text in texts]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceVocabulary:
    """Load the vocabulary, cached per process so that tasks on the same worker share it."""
    return PieceVocabulary(path)


class Lattice:
    """Segmentation lattices for a batch of fragments. A node is indexed by the byte before it."""

    def __init__(self, vocab: PieceVocabulary, fragments: Ragged):
        self._pieces = vocab
        self._bounds = fragments.bounds
        self._longest = vocab.longest_endings(fragments)
        self._forward = np.zeros(len(fragments.values))
        last_ids, margins = self._viterbi(fragments)
        self.scores = self._forward[self._bounds[1:] - 1]
        self.margins = margins[self._bounds[1:] - 1]
        self.best_paths = self._trace_back(last_ids)

    def _viterbi(self, fragments: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece id of each node's best path and its margin over the second best."""
        vocab, forward = self._pieces, self._forward
        last_ids = np.zeros(len(forward), np.int32)
        margins = np.zeros(len(forward))
        starts = fragments.bounds[:-1]
        lengths = fragments.lengths
        for offset in range(lengths.max(initial=0)):
            starts = starts[lengths > offset]
            lengths = lengths[lengths > offset]
            if len(starts) < _MIN_FRAGMENTS_TO_VECTORIZE:
                for start, end in zip(starts.tolist(), (starts + lengths).tolist()):
                    self._finish(slice(start, end), offset, last_ids, margins)
                break
            nodes = starts + offset
            columns = np.arange(len(starts))
            longest = self._longest[nodes]
            edges = vocab.suffixes[
                longest, : vocab.suffix_counts[longest].max()
            ].T.copy()
            sources = nodes - vocab.lengths.take(edges)
            totals = forward.take(sources) * (sources >= starts) + vocab.scores.take(
                edges
            )
            best = totals.argmax(axis=0), columns
            forward[nodes], last_ids[nodes] = totals[best], edges[best]
            totals[best] = -np.inf
            source_margins = np.where(
                sources[best] >= starts, margins[sources[best]], np.inf
            )
            margins[nodes] = np.minimum(
                source_margins, forward[nodes] - totals.max(axis=0)
            )
        return last_ids, margins

    def _finish(
        self, span: slice, offset: int, last_ids: np.ndarray, margins: np.ndarray
    ) -> None:
        """Finish the Viterbi pass for one long fragment with a scalar loop from ``offset``."""
        forward = [0.0, *self._forward[span][:offset].tolist()]
        span_margins = [np.inf, *margins[span][:offset].tolist()]
        ids = []
        for longest in self._longest[span][offset:].tolist():
            edges = self._pieces.edges[longest]
            totals = sorted(
                [(forward[-size] + score, size, piece) for piece, size, score in edges]
            )
            best, size, piece = totals.pop()
            span_margins.append(
                min(span_margins[-size], best - totals[-1][0] if totals else np.inf)
            )
            forward.append(best)
            ids.append(piece)
        self._forward[span], margins[span], last_ids[span][offset:] = (
            forward[1:],
            span_margins[1:],
            ids,
        )

    def _trace_back(self, last_ids: np.ndarray) -> Ragged:
        on_path = np.zeros(len(last_ids), bool)
        starts = self._bounds[:-1]
        nodes = self._bounds[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._pieces.lengths[last_ids[nodes]]
            starts, nodes = starts[nodes >= starts], nodes[nodes >= starts]
        nodes = np.flatnonzero(on_path)
        return Ragged(last_ids[nodes], np.searchsorted(nodes, self._bounds))

    def search(
        self, chain: list[int], n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the cost and per-fragment ids of the n-best paths through a chain of fragments.

        Uses backward A* search. A hypothesis costs the best path's score minus its own score minus
        the forward score of its current node. Ties go to the one closest to the start of the text.
        Every hypothesis completes to a path of exactly that cost, so the priority queue is pruned
        to the number of paths still needed.
        """
        forward = [0.0]
        longest = [-1]
        chain_positions = [-1]
        for position, fragment in enumerate(chain):
            start, end = self._bounds[fragment : fragment + 2].tolist()
            forward += (self._forward[start:end] + forward[-1]).tolist()
            longest += self._longest[start:end].tolist()
            chain_positions += [position] * (end - start)
        queue = [(0.0, len(forward) - 1, 0, None)]
        tiebreaker = count(1)
        while queue:
            cost, node, _, path = queue.pop(0)
            if node:
                for piece, length, score in self._pieces.edges[longest[node]]:
                    edge_cost = forward[node] - forward[node - length] - score
                    next_path = (piece, chain_positions[node], path)
                    insort(
                        queue,
                        (cost + edge_cost, node - length, next(tiebreaker), next_path),
                    )
            else:
                ids = [[] for _ in chain]
                while path:
                    piece, position, path = path
                    ids[position].append(piece)
                yield cost, ids
                n_best -= 1
            del queue[n_best:]


def find_n_best_segmentations(
    vocab: PieceVocabulary, texts: list[bytes], n_best: int
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Yield the text index, 1-based rank, score and piece ids of each text's n-best paths.

    Only the ``n_best - 1`` fragments with the smallest margins need to be searched: leaving the
    best path anywhere else costs at least as much as taking any of their second-best paths.
    """
    normalized = Ragged.of_binary(
        pa.array(map(vocab.normalize, texts), pa.large_binary())
    )
    fragments, chains = split_into_fragments(
        normalized, vocab.sure_cuts(normalized.values)
    )
    lattice = Lattice(vocab, Ragged.of_binary(fragments))
    best_paths = lattice.best_paths.take(chains.values)
    for index, (start, chain) in enumerate(zip(chains.bounds, chains.rows())):
        candidates = np.sort(
            np.argsort(lattice.margins[chain], kind="stable")[: n_best - 1]
        )
        bounds = best_paths.bounds[start : start + len(chain) + 1]
        fixed_ranges = zip([0, *(candidates + 1)], [*candidates, len(chain)])
        fixed = [
            best_paths.values[bounds[first] : bounds[last]]
            for first, last in fixed_ranges
        ]
        score = lattice.scores[chain].sum()
        paths = lattice.search(chain[candidates].tolist(), n_best)
        for rank, (cost, ids) in enumerate(paths, 1):
            parts = [part for pair in zip(fixed, ids) for part in pair]
            yield index, rank, score - cost, np.concatenate(
                [*parts, fixed[-1]], dtype=np.int32
            )

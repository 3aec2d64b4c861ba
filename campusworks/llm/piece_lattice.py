"""Segment words into SentencePiece pieces with a vectorized Viterbi search.

Words of equal length form a matrix and are processed together, one character position at a time. The hashes of
all substrings ending at that position are looked up in the sorted piece keys, and a row-wise argmax stores the
best last piece as a backpointer.

For a unigram model the best path is the encoding. A BPE model is defined by its merges instead, so its
highest-scoring path can differ from its encoding. However, a piece sequence is a BPE encoding if and only if each
adjacent pair is the BPE encoding of its own characters. With only those transitions allowed, the lattice has
a single path, and the same search finds it.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from campusworks.llm.arrays import mix64, counts_to_offsets, ranges, row_sums

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS, _INDEX_BITS = 20, 18
# Longer words are searched in overlapping windows. The stride is a multiple of most short repeat periods.
_LONG_WORD = 1000
_STRIDE = 240
_OVERLAP = 32
_WINDOWS_AT_ONCE = 256
# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Lattice:
    """Viterbi search over scored pieces. Piece indices refer to ``pieces``; ``unknown`` is one past the last."""

    def __init__(self, scores: Mapping[str, float], merging: bool) -> None:
        histories = (
            {piece: _merge_history(piece, scores) for piece in scores}
            if merging
            else {}
        )
        reachable = [
            piece for piece in scores if not merging or histories[piece][-1][0] == piece
        ]
        lengths = np.array([*map(len, reachable)])
        code_points = to_code_points("".join(reachable))
        self._powers = _RADIX ** np.arange(lengths.max() + 1, dtype=np.uint64)
        chars_remaining = np.repeat(lengths, lengths) - 1 - ranges(0, lengths)
        keys = row_sums(
            mix64(code_points + 1) * self._powers[chars_remaining],
            counts_to_offsets(lengths),
        )

        order = np.argsort(keys)
        self.pieces = [reachable[index] for index in order]
        self.unknown = len(reachable)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._lengths = np.append(lengths[order], 1)
        bucket_min_keys = np.arange(1 << _INDEX_BITS, dtype=np.uint64) << np.uint64(
            64 - _INDEX_BITS
        )
        self._index = np.searchsorted(self._keys, bucket_min_keys).astype(np.int32)
        self._scores = np.array([*(scores[piece] for piece in self.pieces), -np.inf])
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._inner_pairs = np.zeros(1 << _TABLE_BITS, bool)
        self._inner_pairs[
            _hash_character_pairs(code_points)[chars_remaining[:-1] > 0]
        ] = True
        self._merges = (
            _BpeMerges(self.pieces, [histories[piece] for piece in self.pieces])
            if merging
            else None
        )

    def cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a word-boundary mask over adjacent character pairs, true where no piece can span the pair."""
        return ~self._inner_pairs[_hash_character_pairs(code_points)]

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return the piece ending at each position, or -1, for a code point matrix with one word per row."""
        if self._merges and words.shape[1] > _LONG_WORD:
            return np.stack([self._spliced_path(word) for word in words])
        return self._search(words)

    def _spliced_path(self, word: np.ndarray) -> np.ndarray:
        """Search overlapping windows of one word in batches, and splice their paths at a shared piece.

        Every adjacent pair then comes from one of the two BPE paths, so the result is exact. If two
        windows share no piece, the search restarts from the end of an earlier piece.
        """
        path = np.empty(len(word), np.int32)
        path_end = 0
        overlap = _OVERLAP
        while path_end < len(word):
            batch_start = max(path_end - overlap, 0)
            while batch_start and path[batch_start - 1] < 0:
                batch_start -= 1
            width = min(path_end + _STRIDE, len(word)) - batch_start
            overlap = 2 * overlap
            starts = range(batch_start, len(word) - width + 1, _STRIDE)[
                :_WINDOWS_AT_ONCE
            ]
            for start, window_path in zip(
                starts, self._search(word[np.add.outer(starts, np.arange(width))])
            ):
                matches = np.flatnonzero(
                    (path[start:path_end] == window_path[: path_end - start])
                    & (path[start:path_end] >= 0)
                )
                if start and not len(matches):
                    break
                splice_offset = matches[0] if start else 0
                path_end = start + width
                overlap = _OVERLAP
                path[start + splice_offset : path_end] = window_path[splice_offset:]
        return path

    def _search(self, words: np.ndarray) -> np.ndarray:
        n_words, length = words.shape
        rows = np.arange(n_words)
        hashes = np.zeros((n_words, length + 1), np.uint64)
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), self.unknown, np.int32)
        for end in range(1, length + 1):
            hashes[:, end] = hashes[:, end - 1] * _RADIX + mix64(words[:, end - 1] + 1)
            starts = slice(max(end - len(self._powers) + 1, 0), end)
            candidates = self._find(
                hashes[:, end, None]
                - hashes[:, starts] * self._powers[end - starts.start : 0 : -1]
            )
            edge_scores = self._scores[candidates]
            edge_scores[candidates[:, -1] == self.unknown, -1] = self._unknown_score
            if self._merges:
                is_known_pair = (candidates != self.unknown) & (
                    backpointers[:, starts] != self.unknown
                )
                allowed = self._merges.stay_apart(
                    backpointers[:, starts][is_known_pair],
                    candidates[is_known_pair],
                    self,
                )
                edge_scores[is_known_pair] = np.where(allowed, 0, -np.inf)
            path_scores = best_scores[:, starts] + edge_scores
            best_edges = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_edges],
                candidates[rows, best_edges],
            )

        paths = np.full((n_words, length), -1, np.int32)
        ends = np.full(n_words, length)
        while len(rows):
            paths[rows, ends - 1] = last_pieces = backpointers[rows, ends]
            ends = ends - self._lengths[last_pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return paths

    def joined_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the score of each concatenated pair of pieces, or ``-inf`` if it is not in the vocabulary."""
        return self._scores[
            self._find(
                self._keys[left] * self._powers[self._lengths[right]]
                + self._keys[right]
            )
        ]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the piece for each key. An index on the leading bits resolves most keys without a binary search."""
        positions = self._index.take(
            (keys >> np.uint64(64 - _INDEX_BITS)).view(np.int64)
        ).astype(np.int64)
        needs_search = self._keys.take(positions) < keys
        positions[needs_search] = np.searchsorted(self._keys, keys[needs_search])
        return np.where(self._keys.take(positions) == keys, positions, self.unknown)


class _BpeMerges:
    """Merge histories of a BPE model's pieces, used to check which pieces can be adjacent."""

    def __init__(
        self, pieces: list[str], histories: list[list[tuple[str, str, float]]]
    ) -> None:
        piece_to_index = {piece: index for index, piece in enumerate(pieces)}
        shape = len(histories), max(map(len, histories))
        if not all(
            character in piece_to_index for character in set("".join(piece_to_index))
        ):
            raise ValueError(
                "Every character of a BPE model's pieces must be a piece itself."
            )
        self._next_score = np.zeros(shape, np.float32)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        stage_mask = np.arange(shape[1]) < np.array([*map(len, histories)])[:, None]
        first_symbols, last_symbols, next_scores = zip(
            *(stage for history in histories for stage in history)
        )
        self._first[stage_mask], self._last[stage_mask] = [
            *map(piece_to_index.get, first_symbols)
        ], [*map(piece_to_index.get, last_symbols)]
        self._next_score[stage_mask] = next_scores
        self._remembered: np.ndarray | None = None

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, lattice: Lattice
    ) -> np.ndarray:
        """Check whether BPE encodes each pair's characters as those two pieces. Results go in a fixed-size cache."""
        if self._remembered is None:
            self._remembered = np.full(1 << _TABLE_BITS, -1)
        pairs = left.astype(np.int64) << 31 | right
        slots = mix64(pairs) >> np.uint64(64 - _TABLE_BITS)
        entries = self._remembered[slots]
        if (cache_misses := np.flatnonzero(entries >> 1 != pairs)).size:
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            entries[cache_misses] = (
                new_pairs << 1
                | self._replay(new_pairs >> 31, new_pairs & 0x7FFFFFFF, lattice)
            )[inverse]
            self._remembered[slots[cache_misses]] = entries[cache_misses]
        return entries & 1 == 1

    def _replay(
        self, left: np.ndarray, right: np.ndarray, lattice: Lattice
    ) -> np.ndarray:
        """Replay both pieces' merges, best score first, and check that no cross-boundary merge takes priority."""
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_stage = np.zeros(len(left), np.int64)
        right_stage = np.zeros(len(left), np.int64)
        while len(active):
            left_index = (left[active], left_stage[active])
            right_index = (right[active], right_stage[active])
            left_score = self._next_score[left_index]
            right_score = self._next_score[right_index]
            boundary_score = lattice.joined_scores(
                self._last[left_index], self._first[right_index]
            )
            # Break score ties in favor of the leftmost merge.
            is_separate[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_stage[active] += left_score >= right_score
            right_stage[active] += left_score < right_score
            active = active[
                is_separate[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_separate


def _merge_history(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return the first symbol, last symbol and next merge score at each stage of merging a piece's characters."""
    symbols, history = list(piece), []
    while True:
        merge_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
        best_score = max(merge_scores, default=-np.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return history
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _hash_character_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each adjacent character pair to a table slot. Collisions only make some words longer."""
    slots = code_points[:-1] * np.uint32(0x85EBCA6B)
    slots += code_points[1:]
    slots *= np.uint32(0x9E3779B1)
    slots >>= 32 - _TABLE_BITS
    return slots

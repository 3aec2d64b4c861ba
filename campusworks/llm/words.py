"""Vectorized word tokenization and hashing on UTF-8 bytes."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campusworks.llm.arrays import (
    mix64,
    counts_to_offsets,
    ranges,
    row_sums,
    to_bytes,
    to_list_array,
    to_struct_array,
)

# Zero-based, half-open spans of a text, as word offsets and as character offsets into the original text.
SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_RADIX = 0x9E3779B97F4A7C15
_INVERSE_RADIX = pow(_RADIX, -1, 1 << 64)


def byte_class(pattern: str) -> np.ndarray:
    """Build a lookup table of which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)]
    )


NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
# ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NON_SPACE = byte_class(NON_SPACE_PATTERN)
ALPHANUMERIC = byte_class(ALPHANUMERIC_PATTERN)


class Words:
    """A tokenized text column, where words are maximal runs of ``word_bytes``. A null text has no words.

    ``data`` holds the concatenated texts, each followed by a space, and ``text_offsets`` marks their boundaries.
    Word i is ``data[starts[i]:ends[i]]``, and ``offsets`` and ``counts`` give each text's range of words.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False
    ) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded = pc.binary_join_element_wise(texts, empty, space)
        # Lowercase only this newly allocated array: Arrow lowercases the wrong bytes of a slice that has been cast.
        padded = pc.ascii_lower(padded) if lower else padded
        self.text_offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, self.text_offsets[-1]
        )
        boundaries = np.flatnonzero(np.diff(word_bytes.take(self.data), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words as indices and distinct byte strings. Unlike hashing, this has no collisions."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = to_bytes(self.data, boundaries)
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``width`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``windows``, but a shorter text with any words yields one shingle. Returns starts, widths and counts."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            ranges(self.offsets[:-1], counts),
            np.repeat(np.minimum(self.counts, width), counts),
            counts,
        )

    def run_hashes(
        self, first_words: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram, which depends only on its words and their order."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[first_words + widths] - prefix_sums[first_words])
            * inverse_powers[first_words]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self.starts), base, np.uint64).cumprod()
            for base in (_RADIX, _INVERSE_RADIX)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), (self.hashes * powers).cumsum()]),
            inverse_powers,
        )

    def spans(self, first_words: np.ndarray, end_words: np.ndarray) -> pa.Array:
        """Convert sorted word ranges to a ``SPANS_TYPE`` column with one row per text."""
        text_indices = self.text_of(first_words)
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_char_offsets(self.text_offsets[text_indices])
        spans = to_struct_array(
            first_word=first_words - self.offsets[text_indices],
            end_word=end_words - self.offsets[text_indices],
            start=to_char_offsets(self.starts[first_words]) - text_starts,
            end=to_char_offsets(self.ends[end_words - 1]) - text_starts,
        )
        return to_list_array(spans, np.searchsorted(first_words, self.offsets))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight-byte blocks vectorized across all ranges."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * np.uint64(_RADIX)
    )

    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_tail_blocks)
    byte_offsets = 8 * ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[range_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - byte_offsets, 8)]
    )
    hashes[long_ranges] = mix64(
        hashes[long_ranges]
        + row_sums(
            mix64(tail_blocks + mix64(byte_offsets)), counts_to_offsets(n_tail_blocks)
        )
    )
    return hashes

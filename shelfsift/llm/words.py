"""Whitespace tokenization of text batches, and 64-bit fingerprints of words and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from shelfsift.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
)

# Odd multipliers from SplitMix64, which give good bit mixing.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class TokenizedTexts:
    """A column of texts split into words on ASCII whitespace. Null texts have no words.

    Attributes:
        data: Concatenated UTF-8 bytes of the texts.
        text_offsets: Start offset of each text in ``data``.
        starts, ends: Start and end offsets of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_binary_column(texts)
        self._in_word = ~is_space(self.data)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._in_word[1:] != self._in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.BinaryArray:
        """Return the words as a binary array."""
        return build_binary_column(
            lengths_to_offsets(self.ends - self.starts), self.data[self._in_word]
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.spellings().dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    mixed = first * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, merge=combined
) -> np.ndarray:
    """Reduce each sliding window with ``merge`` by repeated doubling. By default, this hashes each window.

    The last step may merge overlapping windows, which is valid for hashes and minima but not for sums.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values

"""Vectorised 64-bit hashing of words and word shingles, computed directly on Arrow array buffers."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_ASCII_FOLD_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * 6).encode(),
)
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Hashes(NamedTuple):
    """Concatenated hashes for a batch of texts. The hashes of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of the text at `text_index`."""
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in `values` to the indices of their source texts."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def hash_whitespace_tokens(texts: pa.Array) -> Hashes:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each token."""
    return _hash_words(texts, _ASCII_FOLD_TABLE)


def hash_normalised_words(texts: pa.Array) -> Hashes:
    """Hash lowercased alphanumeric words, treating each Chinese or Japanese character as a separate word."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    segmented = pc.replace_substring_regex(
        normalised, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return _hash_words(segmented, _PUNCTUATION_TO_SPACE_TABLE)


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash each text's shingles of `width` words, in order. Texts with fewer words produce no shingles."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return Hashes(
        rolling_hashes(words.values, width)[starts],
        np.concatenate([[0], np.cumsum(counts)]),
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of `width` input hashes."""
    n_windows = max(len(values) - width + 1, 0)
    combined = values[:n_windows].copy()
    for offset in range(1, width):
        combined *= _STEP
        combined += values[offset : offset + n_windows]
    return _mix_bits(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _hash_words(texts: pa.Array, translation_table: bytes) -> Hashes:
    """Apply `translation_table`, split on spaces and hash each word in 8-byte chunks."""
    padded = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
    data = (
        padded.buffers()[2].to_pybytes()[: offsets[-1]].translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    chunk_counts = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    chunk_offsets = np.repeat(starts - 8 * first_chunks, chunk_counts) + np.arange(
        0, 8 * chunk_counts.sum(), 8
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = (
        uint64_view[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunks = _mix_bits(chunks + remaining_bytes.astype(np.uint64) * _STEP)
    return Hashes(
        np.add.reduceat(chunks, first_chunks), np.searchsorted(starts, offsets)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values

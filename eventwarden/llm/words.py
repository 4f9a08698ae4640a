"""Vectorised tokenisation and word hashing, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventwarden.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    expand_group_indices,
    mix64,
    salt_hashes,
)

NEWLINE = ord("\n")

# Mask of the bit in each byte that distinguishes case, for ASCII and UTF-8-encoded Latin-1.
CASE_BITS = 0x2020202020202020


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold texts so that a text and its uppercase form compare equal."""
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    word_mask = (
        ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general and E3 80 for CJK punctuation.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data | 1) == 0xE3)
    punct = punct[data[punct + 1] == 0x80]
    word_mask[np.concatenate((symbols, symbols + 1, punct, punct + 1, punct + 2))] = (
        False
    )
    return word_mask


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignored_bits: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range.

    ``data`` must have eight bytes of padding after the last range.
    """
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            salt_hashes(
                (chunks[pos] | np.uint64(ignored_bits)) << excess_bits, remaining
            )
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span, chunk = expand_group_indices(extra_chunks)
    pos = starts[long_spans][span] + 8 * (chunk + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(pos, ends[long_spans][span] - pos),
        counts_to_offsets(extra_chunks)[:-1],
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive word hashes."""
    ngram_count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(ngram_count, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + ngram_count]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges in one concatenated buffer.

    Each text is newline-terminated. Text ``i`` spans bytes ``byte_bounds[i]:byte_bounds[i + 1]``
    and words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, split_at_punctuation: bool = False) -> Words:
        """Tokenise non-null texts on ASCII whitespace and, optionally, on punctuation."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        byte_bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.full(byte_bounds[-1] + 8, ord(" "), np.uint8)
        data[:-8] = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, byte_bounds[-1]
        )
        word_mask = (
            _is_alphanumeric(data) if split_at_punctuation else _is_non_whitespace(data)
        )
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word n-gram within one text."""
        ngram_hashes = hash_ngrams(hashes, width)
        text_ids = self.owners()
        ngram_starts = np.flatnonzero(
            text_ids[: len(ngram_hashes)] == text_ids[width - 1 :]
        )
        return ngram_starts, ngram_hashes[ngram_starts]

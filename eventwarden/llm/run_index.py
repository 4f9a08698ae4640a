"""An exact-match word n-gram index for verbatim quotations that cosine similarity misses."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from eventwarden.llm.arrays import counts_to_offsets
from eventwarden.llm.latent_index import Passages
from eventwarden.llm.words import hash_ngrams


@dataclass(frozen=True)
class NgramIndex:
    """An inverted index from hashed n-grams of ``width`` words to text ids.

    The ids of the texts containing ``keys[i]`` are ``numbers[bounds[i] : bounds[i + 1]]``.
    """

    width: int
    keys: pd.Index
    bounds: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: Mapping[int, Sequence[int]], width: int) -> NgramIndex:
        """Build the index from a mapping of text id to word hashes."""
        ngrams = [
            np.unique(hash_ngrams(np.array(text, np.uint64), width))
            for text in texts.values()
        ]
        text_ids = np.repeat(list(texts), [len(text_ngrams) for text_ngrams in ngrams])
        hashes = np.concatenate(ngrams)
        keys, counts = np.unique(hashes, return_counts=True)
        return cls(
            width,
            pd.Index(keys),
            counts_to_offsets(counts),
            text_ids[np.argsort(hashes)],
        )

    @property
    def own_bytes(self) -> int:
        """The size of the index in bytes."""
        return self.keys.nbytes + self.bounds.nbytes + self.numbers.nbytes

    def search(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield ``(passage, text_id)`` for each n-gram match, in passage order.

        A match is assigned to the passage in which the n-gram starts.
        """
        ngram_starts, hashes = passages.words.windows(passages.hashes, self.width)
        entries = self.keys.get_indexer(hashes)
        matches = np.flatnonzero(entries >= 0)
        passage_ids = passages.holding(ngram_starts[matches])
        for passage, entry in zip(
            passage_ids.tolist(), entries[matches].tolist(), strict=True
        ):
            for text_id in self.numbers[
                self.bounds[entry] : self.bounds[entry + 1]
            ].tolist():
                yield passage, text_id

"""Tag names, addresses and secrets by building a token graph and decoding its labels into spans."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from eventwarden.llm.arrays import salt_hashes
from eventwarden.llm.entity_examples import Example
from eventwarden.llm.skip_chain import BeliefPropagation, TokenGraph, Weights, fit
from eventwarden.llm.spans import Span
from eventwarden.llm.words import CASE_BITS, NEWLINE, Words, hash_spans

MAX_LEXICON = 1000
MIN_LEXICON_COUNT = 5

SHAPES = 7
NO_TOKEN, LOWER, CAPITALISED, UPPER, NUMBER, MIXED, LONG_MIXED = range(SHAPES)
LONG_TOKEN = 16
LENGTH_CLASSES = np.searchsorted([3, 5, 12], np.arange(LONG_TOKEN + 1), "right")

# Known token separators. All other characters share one additional category.
GAP_CHARACTERS = " \n.,:=\"'-_"
GAPS = len(GAP_CHARACTERS) + 1
SPACE, LINE_BREAK = 0, 1
GAP_KINDS = np.array([GAP_CHARACTERS.find(chr(byte)) % GAPS for byte in range(256)])

# Lookup table for one- and two-byte UTF-8 code points (Latin, Greek, Cyrillic and others).
IS_UPPER = np.array([chr(code_point).isupper() for code_point in range(0x800)])


def _is_upper_at(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    code_points = data[offsets].astype(np.int32)
    multibyte = np.flatnonzero(code_points >= 0x80)
    two_byte_values = (code_points[multibyte] & 0x1F) << 6 | data[
        offsets[multibyte] + 1
    ] & 0x3F
    code_points[multibyte] = np.where(
        code_points[multibyte] >> 5 == 0b110, two_byte_values, 0
    )
    return IS_UPPER[code_points]


def _word_shapes(words: Words) -> np.ndarray:
    data = words.data
    starts = words.starts
    lengths = words.ends - words.starts
    shapes = np.full(len(starts), LOWER)
    capitalised = np.flatnonzero(_is_upper_at(data, starts))
    second_char_offsets = starts[capitalised] + 1 + (data[starts[capitalised]] >= 0x80)
    shapes[capitalised] = np.where(
        _is_upper_at(data, second_char_offsets), UPPER, CAPITALISED
    )
    digit_tokens = (
        np.searchsorted(starts, np.flatnonzero(data - ord("0") < 10), "right") - 1
    )
    numeric, digit_counts = np.unique(digit_tokens, return_counts=True)
    mixed_shapes = np.where(lengths[numeric] < LONG_TOKEN, MIXED, LONG_MIXED)
    shapes[numeric] = np.where(digit_counts == lengths[numeric], NUMBER, mixed_shapes)
    return shapes


def _classify_gaps(words: Words) -> np.ndarray:
    """Classify the separator after each token.

    A line break just before the next token takes precedence. Otherwise the first separator
    character is used, skipping one leading space if more separator characters follow.
    """
    skip_space = words.data[words.ends] == ord(" ")
    skip_space[:-1] &= words.starts[1:] > words.ends[:-1] + 1
    kinds = GAP_KINDS[words.data[words.ends + skip_space]]
    kinds[:-1][words.data[words.starts[1:] - 1] == NEWLINE] = LINE_BREAK
    return kinds


def _token_hashes(words: Words, shapes: np.ndarray) -> np.ndarray:
    """Hash tokens case-insensitively, truncating long alphanumeric tokens to four bytes."""
    ends = np.where(shapes == LONG_MIXED, words.starts + 4, words.ends)
    return hash_spans(words.data, words.starts, ends, CASE_BITS)


def _build_token_graph(words: Words, lexicon: pd.Index) -> tuple[TokenGraph, int]:
    """Return the token graph for a batch of texts and the size of its feature space.

    Out-of-vocabulary words share one id, so the tagger learns contexts rather than specific names.
    Candidate entity tokens are linked as mentions if they differ only in case or a trailing "s".
    """
    non_empty = words.counts() > 0
    first_tokens = words.bounds[:-1][non_empty]
    last_tokens = words.bounds[1:][non_empty] - 1

    def lag(values: np.ndarray, default: int = 0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = default
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = 0
        return shifted

    shape = _word_shapes(words)
    next_gap = _classify_gaps(words)
    lengths = words.ends - words.starts
    hashes = _token_hashes(words, shape)
    word = lexicon.get_indexer(hashes) + 1
    vocab_size = len(lexicon) + 1
    is_repeated = (hashes == lag(hashes)) | (hashes == lead(hashes))
    prev_word = lag(word)
    prev_shape = lag(shape)
    prev_gap = lag(next_gap, LINE_BREAK)
    # More distant context words are only informative within the same phrase.
    joined_to_prev = prev_gap == SPACE
    joined_to_next = next_gap == SPACE
    next_word = lead(word) * joined_to_next
    next_shape = lead(shape)
    second_prev_word = lag(2 * prev_word + joined_to_prev) * joined_to_prev
    templates = (
        (
            (LENGTH_CLASSES[lengths.clip(max=LONG_TOKEN)], LENGTH_CLASSES[-1] + 1),
            (is_repeated, 2),
        ),
        ((word, vocab_size),),
        ((prev_word, vocab_size), (prev_gap, GAPS)),
        ((next_word, vocab_size),),
        ((second_prev_word, 2 * vocab_size), (prev_shape, SHAPES)),
        ((lead(next_word) * joined_to_next, vocab_size), (next_shape, SHAPES)),
        ((prev_shape, SHAPES), (prev_gap, GAPS)),
        ((next_shape, SHAPES), (next_gap, GAPS)),
    )
    features = np.empty((len(templates), len(word)), np.intp)
    feature_count = 0
    for row, template in zip(features, templates, strict=True):
        code = 0
        for values, cardinality in template:
            code = code * cardinality + values
        row[:] = feature_count + code * SHAPES + shape
        feature_count += SHAPES * math.prod(cardinality for _, cardinality in template)

    mentions = np.flatnonzero(
        (shape != LOWER) & (shape != NUMBER) & (lengths > 2) & (word == 0)
    )
    ends = words.ends[mentions]
    stem_ends = ends - (words.data[ends - 1] | 0x20 == ord("s"))
    keys = hash_spans(words.data, words.starts[mentions], stem_ends, CASE_BITS)
    graph = TokenGraph(
        features, first_tokens, mentions, salt_hashes(keys, words.owners()[mentions])
    )
    return graph, feature_count


@dataclass(frozen=True)
class EntityTagger:
    """A fitted skip-chain model. ``MAX_LEXICON`` limits its size to a few megabytes."""

    kinds: tuple[str, ...]
    lexicon: pd.Index
    weights: Weights

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> EntityTagger:
        """Fit the tagger on annotated texts, inferring the entity kinds from their spans."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("the examples mark no entity")
        words = Words.of(
            pa.array([text for text, _ in examples]), split_at_punctuation=True
        )
        hashes, counts = np.unique(
            _token_hashes(words, _word_shapes(words)), return_counts=True
        )
        most_frequent = np.argsort(-counts, kind="stable")[:MAX_LEXICON]
        lexicon = pd.Index(
            hashes[most_frequent[counts[most_frequent] >= MIN_LEXICON_COUNT]]
        )

        labels = np.zeros(len(words.starts), int)
        for text_start, (text, spans) in zip(
            words.byte_bounds[:-1], examples, strict=True
        ):
            for kind, *char_offsets in spans:
                byte_offsets = [
                    text_start + len(text[:offset].encode()) for offset in char_offsets
                ]
                labels[slice(*np.searchsorted(words.starts, byte_offsets))] = (
                    kinds.index(kind) + 1
                )
        graph, feature_count = _build_token_graph(words, lexicon)
        return cls(kinds, lexicon, fit(graph, labels, len(kinds) + 1, feature_count))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return entity spans per text, merging adjacent tokens on a line that share a label."""
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        words = Words.of(texts, split_at_punctuation=True)
        graph, _ = _build_token_graph(words, self.lexicon)
        marginals = BeliefPropagation(graph, self.weights).marginals()
        tokens = np.flatnonzero(marginals[0] < 0.5)
        if not len(tokens):
            return spans_by_text

        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_idx = np.searchsorted(words.bounds, tokens, "right") - 1
        byte_offsets = np.stack(
            (words.byte_bounds[text_idx], words.starts[tokens], words.ends[tokens])
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        labels = marginals[1:, tokens].argmax(axis=0)
        lines = np.searchsorted(
            np.flatnonzero(words.data == NEWLINE), words.starts[tokens]
        )
        is_span_end = (
            (np.diff(tokens) > 1) | (np.diff(labels) != 0) | (np.diff(lines) != 0)
        )
        last_indices = np.append(np.flatnonzero(is_span_end), len(tokens) - 1)
        for first, last in zip(
            np.append(0, last_indices[:-1] + 1), last_indices, strict=True
        ):
            start = int(starts[first] - text_starts[first])
            end = int(ends[last] - text_starts[first])
            spans_by_text[text_idx[first]].append(
                Span(self.kinds[labels[first]], start, end)
            )
        return spans_by_text

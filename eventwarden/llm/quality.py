"""Document quality filtering with two fixed rules and a decision list learned from labels."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import distinct, find_runs, salt_hashes, make_text_udf
from eventwarden.llm.corpus import bounded_sample, select_id_and_text, join_ids
from eventwarden.llm.decision_list import Rule, first_matching_rule, learn_rules
from eventwarden.llm.words import NEWLINE, Words, hash_spans

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
UNUSUAL_PUNCTUATION = SYMBOLS + "!^~{}\\"

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_FIELDS = (
    "mean_word_length",
    "symbols_per_word",
    "odd_marks_per_word",
    "stops_per_word",
    "upper_case_share",
    "digit_share",
    "short_word_share",
    "distinct_word_share",
    "repeat_word_share",
    "dup_line_share",
    "words_per_line",
)


def _count_characters(words: Words, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    positions = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(positions, words.byte_bounds))


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(words.data == NEWLINE)
    starts = np.concatenate(([0], ends + 1))[:-1]
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(words.byte_bounds, starts, "right") - 1
    unique_indices, _ = distinct(
        salt_hashes(hash_spans(words.data, starts, ends), text_ids)
    )
    n = len(words.counts())
    return np.bincount(text_ids, minlength=n), np.bincount(
        text_ids[unique_indices], minlength=n
    )


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    ngram_starts, ngram_hashes = words.windows(hashes, REPEAT_WINDOW)
    keys = salt_hashes(ngram_hashes, words.owners()[ngram_starts])
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_starts = ngram_starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes = words.hashes()
    text_ids = words.owners()
    lengths = words.ends - words.starts

    def count_words(selected: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[selected], minlength=len(texts))

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
    n_chars = np.bincount(text_ids, lengths, len(texts)).astype(np.int64)
    n_chars -= np.diff(np.searchsorted(continuation_bytes, words.byte_bounds))
    n_words = words.counts()
    n_symbols = _count_characters(words, SYMBOLS)
    n_lines, n_distinct_lines = _count_lines(words)
    n_repeat_words = count_words(_in_repeated_window(words, hashes))
    metrics = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "mean_word_length": ratio(n_chars, n_words),
        "symbols_per_word": ratio(n_symbols, n_words),
        "odd_marks_per_word": ratio(
            _count_characters(words, UNUSUAL_PUNCTUATION), n_words
        ),
        "stops_per_word": ratio(_count_characters(words, ".,;"), n_words),
        "upper_case_share": ratio(
            _count_characters(words, string.ascii_uppercase), n_chars
        ),
        "digit_share": ratio(_count_characters(words, string.digits), n_chars),
        "short_word_share": ratio(count_words(lengths <= 3), n_words),
        "distinct_word_share": ratio(
            count_words(distinct(salt_hashes(hashes, text_ids))[0]), n_words
        ),
        "repeat_word_share": ratio(n_repeat_words, n_words),
        "dup_line_share": ratio(n_lines - n_distinct_lines, n_lines),
        "words_per_line": ratio(n_words, n_lines),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in COUNT_FIELDS + RATIO_FIELDS],
        COUNT_FIELDS + RATIO_FIELDS,
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` and ``RATIO_FIELDS`` computed over the full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any repeated 8-gram, including its first occurrence.
    All fields are 0 for null or empty text.
    """
    fields = [f"{name} long" for name in COUNT_FIELDS] + [
        f"{name} double" for name in RATIO_FIELDS
    ]
    return make_text_udf(_compute_statistics, ", ".join(fields))(text)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> list[Rule]:
    """Learn ratio rules that predict ``quality`` 0 from at most ``max_examples`` documents.

    Null labels and labels with no matching document are ignored; conflicts resolve to the minimum.
    Texts under ``MIN_WORDS`` words are excluded because their ratios are noisy. The result is
    empty unless both classes are present.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_bad")).dropna()
    )
    sample = bounded_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    examples = (
        join_ids(select_id_and_text(docs), sample, "inner")
        .select("doc_id", "is_bad", text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "is_bad")
        .agg(F.min("statistics").alias("statistics"))
        .select(F.xxhash64("doc_id").alias("lot"), "is_bad", "statistics.*")
        .where(F.col("n_words") >= MIN_WORDS)
    )
    training_data = examples.toArrow().sort_by("lot").to_pandas()
    return learn_rules(
        training_data[list(RATIO_FIELDS)], training_data["is_bad"].to_numpy(bool)
    )


def _verdict_columns(statistics: Column, rules: Sequence[Rule]) -> dict[str, Column]:
    too_repetitive = (
        100 * statistics.n_repeat_words > MAX_REPEAT_PERCENT * statistics.n_words
    )
    base_failed = (statistics.n_words < MIN_WORDS) | too_repetitive
    rule = first_matching_rule(rules, statistics)
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, ``COUNT_FIELDS``, ``base_failed``, ``kept`` and ``rule`` per input row.

    The fixed rules reject texts with fewer than 20 words (including null or empty texts) or with
    over 30% of their words in repeated n-grams. ``rule`` is the first learned rule that rejects
    the text. Null and duplicate ids are evaluated normally, and other columns are ignored.
    """
    statistics = F.col("statistics")
    with_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    counts = {name: statistics[name] for name in COUNT_FIELDS}
    return with_stats.withColumns(counts | _verdict_columns(statistics, rules)).drop(
        "statistics"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to rows that pass ``evaluate_quality``, preserving all columns without a shuffle."""
    with_stats = docs.select(
        F.struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return with_stats.where(
        _verdict_columns(F.col("statistics"), rules)["kept"]
    ).select("row.*")

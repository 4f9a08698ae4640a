"""Detect benchmark contamination in documents, including paraphrased items."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import merge
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventwarden.llm.arrays import Batches, map_batches, slice_by_bytes
from eventwarden.llm.corpus import select_id_and_text, exclude_ids
from eventwarden.llm.latent_index import (
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    compute_idf,
    sample_passages,
    hashes_to_terms,
)
from eventwarden.llm.run_index import NgramIndex
from eventwarden.operators.keyed import union_by_name
from eventwarden.sources.scratch import materialize
from eventwarden.sources.tables import empty_table

TRAILING_WORDS = 3

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "kind": pa.string(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "coverage": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak classification.

    A ``copy`` contains a ``copy_lcs`` fraction of an item's words in order. A ``paraphrase`` needs
    only ``paraphrase_lcs``, but must also contain the answer. Both need an IDF-weighted word
    coverage of ``min_coverage``, which stop words alone cannot reach. An ``excerpt`` contains
    ``excerpt_words`` consecutive words. Each benchmark block of about ``block_bytes`` gets its own
    latent space, fitted on the block plus one passage from each of up to ``fit_documents``
    documents. Blocks share a corpus scan until their indexes reach ``pass_bytes``, which bounds
    the broadcast size.

    A question shorter than ``min_item_words`` words leaks only as an exact ``copy``: the full
    question, then at most ``answer_gap`` words such as "the answer is", then the full answer.
    """

    rank: int = 192
    min_cosine: float = 0.33
    copy_lcs: float = 0.7
    paraphrase_lcs: float = 0.3
    min_coverage: float = 0.6
    excerpt_words: int = 13
    min_item_words: int = 8
    fit_documents: int = 5000
    block_bytes: int = 256 << 10
    pass_bytes: int = 96 << 20
    answer_gap: int = 4


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _word_ngrams(words: Sequence[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(length)), strict=False))


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item stored as word hashes, with an IDF weight per word."""

    item_id: int | None
    words: list[int]
    answer: tuple[int, ...]
    weights: dict[int, float]

    def passages(self) -> Iterator[np.ndarray]:
        """Split the item's terms into evenly sized chunks, each padded to the passage length."""
        terms = hashes_to_terms(np.array(self.words, np.uint64))
        for chunk in np.array_split(terms, -(-len(terms) // PASSAGE_WORDS)):
            yield np.pad(chunk, (0, PASSAGE_WORDS - len(chunk)))

    def reach(self, settings: LeakSettings) -> int:
        """Return the number of words on either side of a hit that can be part of the leak."""
        if len(self.words) < settings.min_item_words:
            return len(self.words) + settings.answer_gap + len(self.answer)
        return len(self.words)

    def _is_answered_in(self, window: list[int], max_gap: int) -> bool:
        question_len = len(self.words)
        answer_len = len(self.answer)
        return any(
            self.answer
            in _word_ngrams(window[end : end + max_gap + answer_len], answer_len)
            for end in range(question_len, len(window))
            if window[end - question_len : end] == self.words
        )

    def examine(self, window: list[int], settings: LeakSettings) -> dict | None:
        """Return the leak kind and match metrics for a document window, or None if no leak."""
        if len(self.words) < settings.min_item_words:
            if not self._is_answered_in(window, settings.answer_gap):
                return None
            return {
                "kind": "copy",
                "lcs_share": 1.0,
                "coverage": 1.0,
                "has_answer": True,
            }
        shared_words = self.weights.keys() & window
        coverage = sum(self.weights[word] for word in shared_words) / sum(
            self.weights.values()
        )
        is_covered = coverage >= settings.min_coverage
        lcs_len = longest_common_subsequence(self.words, window)
        if not is_covered and lcs_len < settings.excerpt_words:
            return None
        lcs_share = lcs_len / len(self.words)
        has_answer = self.answer in _word_ngrams(window, len(self.answer))
        if is_covered and lcs_share >= settings.copy_lcs:
            kind = "copy"
        elif is_covered and lcs_share >= settings.paraphrase_lcs and has_answer:
            kind = "paraphrase"
        elif _word_ngrams(self.words, settings.excerpt_words) & _word_ngrams(
            window, settings.excerpt_words
        ):
            kind = "excerpt"
        else:
            return None
        return {
            "kind": kind,
            "lcs_share": lcs_share,
            "coverage": coverage,
            "has_answer": has_answer,
        }


def _word_hashes_per_text(texts: Sequence[str]) -> list[np.ndarray]:
    passages = Passages.of(pa.array(texts, pa.string()))
    return [
        passages.hashes[start:end] for start, end in pairwise(passages.words.bounds)
    ]


def _iter_item_blocks(
    benchmark: DataFrame,
    idf: np.ndarray,
    answer_column: str | None,
    settings: LeakSettings,
) -> Iterator[list[BenchmarkItem]]:
    answer = F.col(answer_column).cast("string") if answer_column else F.lit("")
    items_df = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.alias("answer")
    )
    items_df = items_df.fillna("").distinct().orderBy("item_id", "text", "answer")
    block, size_bytes = [], 0
    for row in items_df.toLocalIterator():
        hashes, answer_hashes = _word_hashes_per_text([row.text, row.answer])
        if len(hashes) < (1 if len(answer_hashes) else max(settings.min_item_words, 1)):
            continue
        words = hashes.tolist()
        weights = dict(zip(words, idf[hashes_to_terms(hashes)].tolist(), strict=True))
        expected_answer = tuple(answer_hashes.tolist() or words[-TRAILING_WORDS:])
        block.append(BenchmarkItem(row.item_id, words, expected_answer, weights))
        size_bytes += len(row.text.encode())
        if size_bytes >= settings.block_bytes:
            yield block
            block, size_bytes = [], 0
    if block:
        yield block


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of items with its latent index, passage-to-item mapping and n-gram indexes."""

    items: list[BenchmarkItem]
    index: LatentIndex
    item_numbers: tuple[int, ...]
    runs: list[NgramIndex]

    @classmethod
    def fit(
        cls,
        items: list[BenchmarkItem],
        background: DataFrame,
        idf: np.ndarray,
        settings: LeakSettings,
    ) -> BenchmarkBlock:
        """Index the items. An item shorter than an excerpt is indexed as a single n-gram."""
        queries = [
            (item_idx, row)
            for item_idx, item in enumerate(items)
            for row in item.passages()
        ]
        item_numbers, rows = zip(*queries, strict=True)
        index = LatentIndex.fit(np.stack(rows), background, idf, settings.rank)
        by_width = defaultdict(dict)
        for item_idx, item in enumerate(items):
            by_width[min(len(item.words), settings.excerpt_words)][
                item_idx
            ] = item.words
        ngram_indexes = [
            NgramIndex.of(texts, width) for width, texts in by_width.items()
        ]
        return cls(items, index, item_numbers, ngram_indexes)

    @property
    def own_bytes(self) -> int:
        """Size of the indexes in bytes, excluding the IDF array."""
        return self.index.own_bytes + sum(
            ngram_index.own_bytes for ngram_index in self.runs
        )

    def _hits(self, passages: Passages, min_cosine: float) -> Iterator[tuple]:
        """Return (passage, item, cosine) hits in passage order; cosine is None for n-gram hits."""
        matches = self.index.search(passages, min_cosine)
        latent_hits = (
            (passage, self.item_numbers[query], cosine)
            for passage, query, cosine in matches
        )
        exact_hits = merge(*(ngram_index.search(passages) for ngram_index in self.runs))
        return merge(
            latent_hits, ((*hit, None) for hit in exact_hits), key=itemgetter(0)
        )

    def _cosine(self, passages: Passages, passage: int, item_idx: int) -> float:
        bounds = bisect_left(self.item_numbers, item_idx), bisect_right(
            self.item_numbers, item_idx
        )
        return self.index.cosine(passages, passage, slice(*bounds))

    def leaks_in(
        self, passages: Passages, doc_ids: pa.Array, settings: LeakSettings
    ) -> list[dict]:
        """Return the leak with the highest LCS share for each matching (document, item) pair."""
        best_leaks, scanned_to = {}, {}
        for passage, item_idx, cosine in self._hits(passages, settings.min_cosine):
            doc_idx = int(passages.owners[passage])
            pair = doc_idx, item_idx
            best_share = best_leaks[pair]["lcs_share"] if pair in best_leaks else 0
            item = self.items[item_idx]
            start = passages.first_words[passage]
            if best_share == 1 or start <= scanned_to.get(pair, -1):
                continue
            words = passages.hashes[
                slice(*passages.words.bounds[doc_idx : doc_idx + 2])
            ]
            # Extend the window to cover nearby hits, avoiding quadratic work on long items.
            radius = item.reach(settings)
            scanned_to[pair] = start + radius // 4
            window = words[
                max(start - radius, 0) : scanned_to[pair] + PASSAGE_WORDS + radius
            ]
            evidence = item.examine(window.tolist(), settings)
            if evidence and evidence["lcs_share"] > best_share:
                if cosine is None:
                    cosine = self._cosine(passages, passage, item_idx)
                ids = {"doc_id": doc_ids[doc_idx].as_py(), "item_id": item.item_id}
                best_leaks[pair] = {**ids, **evidence, "cosine": min(cosine, 1.0)}
        return list(best_leaks.values())


def _batch_blocks(
    blocks: Iterable[BenchmarkBlock], max_bytes: int
) -> Iterator[list[BenchmarkBlock]]:
    batch, size_bytes = [], 0
    for block in blocks:
        batch.append(block)
        if (size_bytes := size_bytes + block.own_bytes) >= max_bytes:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _search_blocks(
    texts: DataFrame, blocks: list[BenchmarkBlock], settings: LeakSettings
) -> DataFrame:
    # A plain broadcast pickles classes by reference, and executors may be unable to import them.
    broadcast_blocks = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(blocks)
    )

    def search(batches: Batches) -> Batches:
        local_blocks = cloudpickle.loads(broadcast_blocks.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                passages, doc_ids = (
                    Passages.of(batch["text"][chunk]),
                    batch["doc_id"][chunk],
                )
                matches = (
                    block.leaks_in(passages, doc_ids, settings)
                    for block in local_blocks
                )
                yield pa.RecordBatch.from_pylist(
                    list(chain.from_iterable(matches)), LEAK_SCHEMA
                )

    leaks = materialize(map_batches(texts, search, from_arrow_schema(LEAK_SCHEMA)))
    broadcast_blocks.destroy()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    answer_column: str | None = None,
) -> DataFrame:
    """Return one ``LEAK_SCHEMA`` row per document and item (``item_id``, ``text``) it contains.

    Every document passage is projected into the latent space and compared with the item passages.
    Each item's n-grams of length ``excerpt_words`` (or the whole item, if shorter) are also matched
    exactly, so finding verbatim leaks does not depend on cosine similarity. The text around each
    hit is verified word by word, ignoring case and punctuation. If an item has no answer, its
    trailing words are used instead, as in a completion task.

    Null and empty texts never match. Items shorter than ``min_item_words`` words are matched
    together with their answer; without one they are too ambiguous and are skipped, as are items
    with no words. Items are deduplicated. Each document row is searched independently, including
    rows with null or duplicate ids. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    idf = compute_idf(texts)
    background = sample_passages(texts, settings.fit_documents)
    item_blocks = _iter_item_blocks(benchmark, idf, answer_column, settings)
    blocks = (
        BenchmarkBlock.fit(items, background, idf, settings) for items in item_blocks
    )
    leak_dfs = [
        _search_blocks(texts, batch, settings)
        for batch in _batch_blocks(blocks, settings.pass_bytes)
    ]
    return union_by_name(
        leak_dfs or [empty_table(docs.sparkSession, from_arrow_schema(LEAK_SCHEMA))]
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and leaked ``item_ids`` per document row, joined by id."""
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    by_document = leaks.groupBy("doc_id").agg(
        item_ids, F.max("lcs_share").alias("lcs_share")
    )
    flagged = docs.select("doc_id").join(by_document, "doc_id", "left")
    return flagged.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("lcs_share", F.lit(0.0)).alias("lcs_share"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose id appears in ``leaks``, keeping all columns and rows with null ids."""
    return exclude_ids(docs, leaks)

"""Latent semantic indexing (LSI) over TF-IDF vectors, for matching corpus passages to queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import (
    Batches,
    counts_to_offsets,
    expand_group_indices,
    map_batches,
    find_runs,
    slice_by_bytes,
)
from eventwarden.llm.corpus import bounded_sample
from eventwarden.llm.words import Words, fold_case
from eventwarden.sources.scratch import materialize

# A passage is a sliding window of two adjacent cells, so consecutive passages overlap by half.
CELL_WORDS = 16
PASSAGE_WORDS = 2 * CELL_WORDS

# Number of hash buckets for words, which bounds the broadcast size. Term 0 is used for padding.
TERMS = 1 << 20

OVERSAMPLING = 16
VALUES_PER_PART = 1 << 14
VALUES_PER_PRODUCT = 1 << 22
TASKS_PER_BRANCH = 1024


@dataclass(frozen=True)
class Passages:
    """Texts split into cells of term ids. Passage ``i`` is cell ``first_cells[i]`` and the next."""

    words: Words
    hashes: np.ndarray
    cells: np.ndarray
    first_cells: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split texts into passages covering all words. A text with no words gets one empty passage."""
        words = Words.of(fold_case(texts), split_at_punctuation=True)
        hashes = words.hashes()
        cell_counts = np.maximum(-(-words.counts() // CELL_WORDS), 2)
        cell_offsets = counts_to_offsets(cell_counts)
        cells = np.zeros(cell_offsets[-1] * CELL_WORDS, np.int32)
        shifts = np.repeat(
            cell_offsets[:-1] * CELL_WORDS - words.bounds[:-1], words.counts()
        )
        cells[np.arange(len(hashes)) + shifts] = hashes_to_terms(hashes)
        text_indices, positions = expand_group_indices(cell_counts - 1)
        first_cells = cell_offsets[text_indices] + positions
        first_words = positions * CELL_WORDS
        return cls(
            words,
            hashes,
            cells.reshape(-1, CELL_WORDS),
            first_cells,
            text_indices,
            first_words,
        )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack(
            (self.cells[self.first_cells], self.cells[self.first_cells + 1])
        )

    def holding(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the last passage containing each word. Word indices run across all texts."""
        text_indices = np.searchsorted(self.words.bounds, word_indices, "right") - 1
        start, end = np.searchsorted(self.owners, (text_indices, text_indices + 1))
        return np.minimum(
            start + (word_indices - self.words.bounds[text_indices]) // CELL_WORDS,
            end - 1,
        )


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return np.maximum(hashes & (TERMS - 1), 1).astype(np.int32)


def _term_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row term frequencies in sparse COO format: row indices, term ids and counts."""
    sorted_terms = np.sort(rows, axis=1)
    is_run_start = np.ones(rows.shape, bool)
    is_run_start[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    starts = np.flatnonzero(is_run_start)
    return (
        starts // PASSAGE_WORDS,
        sorted_terms.ravel()[starts],
        np.diff(starts, append=rows.size),
    )


def tf_idf_norms(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's TF-IDF vector, plus an epsilon so it is never 0."""
    row, term, count = _term_counts(rows)
    return (
        np.sqrt(np.bincount(row, (count * idf[term]) ** 2, len(rows))).astype(
            np.float32
        )
        + 1e-9
    )


def _tree_sum(
    df: DataFrame, size: int, add_batch: Callable[[pa.RecordBatch, np.ndarray], None]
) -> np.ndarray:
    """Accumulate each task's batches into an array, then tree-aggregate the arrays in chunks."""
    num_parts = -(-size // VALUES_PER_PART)

    def accumulate(batches: Batches) -> Batches:
        total = np.zeros((num_parts, VALUES_PER_PART))
        for batch in batches:
            add_batch(batch, total.ravel()[:size])
        for part in np.flatnonzero(total.any(axis=1)):
            yield pa.record_batch(
                {"part": [part], "values": [total[part].astype("f4").tobytes()]}
            )

    def merge(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(x.as_py(), "f4").astype("f8") for x in partials["values"]
        )
        return pa.table(
            {"part": partials["part"][:1], "values": [total.astype("f4").tobytes()]}
        )

    schema = "part long, values binary"
    sums_df = map_batches(df, accumulate, schema)
    sums_df = sums_df.withColumn(
        "branch", F.floor(F.spark_partition_id() / TASKS_PER_BRANCH)
    )
    sums_df = sums_df.groupBy("part", "branch").applyInArrow(merge, schema)
    total = np.zeros((num_parts, VALUES_PER_PART), np.float32)
    for part, values in sums_df.groupBy("part").applyInArrow(merge, schema).collect():
        total[part] = np.frombuffer(values, "f4")
    return total.ravel()[:size]


def compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages of all texts."""

    def add_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for chunk in slice_by_bytes(batch["text"]):
            rows = Passages.of(batch["text"][chunk]).terms()
            np.add.at(total, _term_counts(rows)[1], 1.0)
            total[TERMS] += len(rows)

    counts = _tree_sum(texts_df.select("text"), TERMS + 1, add_batch)
    idf = 1 + np.log((1 + counts[TERMS]) / (1 + counts[:TERMS]))
    idf[0] = 0
    return idf


def sample_passages(texts_df: DataFrame, max_docs: int) -> DataFrame:
    """Sample up to ``max_docs`` documents and return the ``terms`` of each one's middle passage."""

    def extract_middle_passages(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                passages = Passages.of(batch["text"][chunk])
                starts, lengths = find_runs(passages.owners)
                rows = passages.terms()[starts + lengths // 2]
                yield pa.record_batch({"terms": [row.tobytes() for row in rows]})

    sample_ids_df = F.broadcast(bounded_sample(texts_df.select("doc_id"), max_docs))
    passages_df = map_batches(
        texts_df.join(sample_ids_df, "doc_id", "left_semi"),
        extract_middle_passages,
        "terms binary",
    )
    return materialize(passages_df.distinct().orderBy("terms").limit(max_docs))


def right_singular_vectors(
    passages_df: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_iters: int = 1,
) -> np.ndarray:
    """Compute the top right singular vectors by randomised SVD (Halko, Martinsson and Tropp, 2011).

    The matrix ``A`` has one row per row of ``passages_df``: the unit TF-IDF vector of its ``terms``
    times its ``weight``, restricted to the vocabulary columns. ``A`` stays distributed: executors
    compute products of the form ``A'A B``, and the driver holds only vocabulary-by-rank matrices.
    """
    sc = passages_df.sparkSession.sparkContext
    idf_broadcast = sc.broadcast(idf)

    def multiply_by_gramian(basis: np.ndarray) -> np.ndarray:
        basis_broadcast = sc.broadcast((vocabulary, basis.astype(np.float32)))

        def add_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
            (columns, right), weights = basis_broadcast.value, idf_broadcast.value
            index = pd.Index(columns)
            product = total.reshape(right.shape)
            step = max(VALUES_PER_PRODUCT // len(columns), 1)
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                rows = np.frombuffer(b"".join(chunk["terms"].to_pylist()), np.int32)
                rows = rows.reshape(-1, PASSAGE_WORDS)
                scales = chunk["weight"].to_numpy() / tf_idf_norms(rows, weights)
                row, term, count = _term_counts(rows)
                matrix = np.zeros((len(rows), len(columns) + 1), np.float32)
                matrix[row, index.get_indexer(term)] = (
                    count * weights[term] * scales[row]
                )
                product += matrix[:, :-1].T @ (matrix[:, :-1] @ right)

        return _tree_sum(passages_df, basis.size, add_batch).reshape(basis.shape)

    width = min(rank + OVERSAMPLING, len(vocabulary))
    basis = np.random.default_rng(0).standard_normal(
        (len(vocabulary), width), np.float32
    )
    for _ in range(power_iters + 1):
        basis = np.linalg.qr(multiply_by_gramian(basis)).Q
    _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gramian(basis))
    return basis @ eigenvectors[:, ::-1][:, :rank]


@dataclass(frozen=True)
class LatentIndex:
    """Latent vectors of the query passages, plus the projection used to embed any passage.

    Only query terms get a vector, since no other term contributes to a dot product with a query.
    All terms count towards a passage's norm, so sharing one rare word with a query is not a match.
    """

    idf: np.ndarray
    vector_rows: np.ndarray
    term_vectors: np.ndarray
    probes: np.ndarray

    @classmethod
    def fit(
        cls, queries: np.ndarray, background_df: DataFrame, idf: np.ndarray, rank: int
    ) -> LatentIndex:
        """Fit an SVD on query and corpus passages, capping total corpus weight at the queries'."""
        vocabulary = np.setdiff1d(queries, [0])
        query_table = pa.Table.from_pylist(
            [{"terms": row.tobytes(), "weight": 1.0} for row in queries]
        )
        weight = min(1.0, (len(queries) / max(background_df.count(), 1)) ** 0.5)
        passages_df = background_df.withColumn("weight", F.lit(weight))
        passages_df = passages_df.union(
            background_df.sparkSession.createDataFrame(query_table)
        )
        components = right_singular_vectors(passages_df, vocabulary, idf, rank)

        vector_rows = np.zeros(TERMS, np.int32)
        vector_rows[vocabulary] = np.arange(len(vocabulary)) + 1
        term_vectors = np.pad(components * idf[vocabulary, None], ((1, 0), (0, 0)))
        latent = (
            _fold_in(vector_rows[queries], term_vectors)
            / tf_idf_norms(queries, idf)[:, None]
        )
        squared_norms = np.maximum((latent**2).sum(axis=1), 1e-12)
        return cls(idf, vector_rows, term_vectors, latent.T / squared_norms)

    @property
    def own_bytes(self) -> int:
        """The index size in bytes, excluding the IDF, which all indexes of a corpus share."""
        return self.vector_rows.nbytes + self.term_vectors.nbytes + self.probes.nbytes

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, query, cosine)`` for pairs with similarity of at least ``min_cosine``.

        Scores are rescaled to compensate for the part of each query lost to SVD truncation, so an
        exact copy always scores 1. A low rank produces more candidates but does not reduce recall.
        """
        norms = tf_idf_norms(passages.terms(), self.idf)
        step = min(max(VALUES_PER_PRODUCT // self.probes.shape[1], 1), 512)
        for start in range(0, len(norms), step):
            first_cells = passages.first_cells[start : start + step]
            rows = self.vector_rows[
                passages.cells[first_cells[0] : first_cells[-1] + 2]
            ]
            cell_vectors = _fold_in(rows, self.term_vectors)
            latent = (cell_vectors[:-1] + cell_vectors[1:])[
                first_cells - first_cells[0]
            ]
            cosines = (latent / norms[start : start + step, None]) @ self.probes
            for flat_index in np.flatnonzero(cosines >= min_cosine).tolist():
                passage_index, query_index = divmod(flat_index, cosines.shape[1])
                yield start + passage_index, query_index, cosines.item(flat_index)

    def cosine(
        self, passages: Passages, passage_index: int, query_slice: slice
    ) -> float:
        """Return a passage's highest cosine similarity to the given queries, with no threshold."""
        first_cell = passages.first_cells[passage_index]
        terms = passages.cells[first_cell : first_cell + 2].ravel()
        latent = self.term_vectors[self.vector_rows[terms]].sum(axis=0)
        norm = tf_idf_norms(terms[None], self.idf)[0]
        return float((latent @ self.probes[:, query_slice]).max() / norm)


def _fold_in(rows: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    latent = np.zeros((len(rows), term_vectors.shape[1]), np.float32)
    for column in rows.T:
        latent += term_vectors.take(column, axis=0)
    return latent

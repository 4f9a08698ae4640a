"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The vocabulary and both n-gram tables are computed without sampling and remain distributed.
Documents are processed in blocks, and each block deduplicates its words and n-grams before the
shuffle, so frequent words do not cause data skew. The message that sends a block's partial counts
to a table shard also serves as its request for the global totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import (
    Batches,
    as_text,
    counts_to_offsets,
    expand_group_indices,
    map_batches,
    mix64,
    pack,
    rebatch,
    salt_hashes,
    slice_by_bytes,
    unpack_integers,
)
from eventwarden.llm.count_exchange import (
    MESSAGE_SCHEMA,
    decode_messages,
    exchange_totals,
    encode_message,
)
from eventwarden.llm.words import Words, fold_case
from eventwarden.sources.scratch import materialize

# Token ids are bit-packed into n-gram keys. Ids are nonzero so keys of different orders differ.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

# N-grams that need more bits are hashed to this width and flagged with the next higher bit.
KEY_BITS = 62


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target; all
    other words map to one unknown token. Each order is smoothed towards the next lower order with
    a Dirichlet prior of ``prior_weight``, and the lowest towards the uniform distribution.
    ``block_bytes`` and ``fan_out`` only control how the work is partitioned.
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 2000.0
    block_bytes: int = 8 << 20
    fan_out: int = 512

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("order must be at least 1")
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text."""
    hashes, counts = [], []
    for chunk in slice_by_bytes(texts):
        words = Words.of(fold_case(texts[chunk]))
        hashes.append(words.hashes().view(np.int64))
        counts.append(words.counts())
    return np.concatenate(hashes), np.concatenate(counts)


def _assign_token_ids(words: DataFrame) -> DataFrame:
    """Assign each ``word`` a consecutive ``id`` in row order, without a single-partition stage."""
    position_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    indexed = materialize(words.withColumns(position_cols))
    partitions = sorted(
        indexed.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    offsets = np.zeros(partitions[-1].part + 1 if partitions else 1, np.int64)
    next_id = FIRST_WORD
    for partition_id, first_row, row_count in partitions:
        offsets[partition_id] = next_id - first_row
        next_id += row_count
    return indexed.select(
        "word", (F.col("row") + F.lit(offsets)[F.col("part")]).alias("id")
    )


def _build_vocabulary(target: DataFrame, settings: NgramSettings) -> DataFrame:
    """Map each vocabulary ``word`` to an ``id``. Frequent words get small ids to pack better."""

    def count_words(batches: Batches) -> Batches:
        for batch in rebatch(batches, settings.block_bytes):
            hashes, _ = _hash_words(batch["text"])
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )

    partial_counts = map_batches(
        target.select("text"), count_words, "word long, n long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    frequent_words = totals.where(F.col("n") >= settings.min_count).orderBy(
        F.desc("n"), "word"
    )
    return _assign_token_ids(frequent_words.select("word"))


def _build_local_blocks(texts: DataFrame, settings: NgramSettings) -> DataFrame:
    """Group documents into numbered blocks, each dictionary-encoded against its own ``words``."""

    def encode_blocks(batches: Batches) -> Batches:
        for batch in rebatch(batches, settings.block_bytes):
            hashes, counts = _hash_words(batch["text"])
            local_ids, words = pd.factorize(hashes)
            block = {
                "doc_ids": pa.ListArray.from_arrays([0, len(counts)], batch["doc_id"]),
                "in_target": [pack(batch["in_target"].to_numpy(False))],
                "lengths": [pack(counts + 1)],
                "tokens": [
                    pack(np.insert(local_ids + FIRST_WORD, counts.cumsum(), BOUNDARY))
                ],
                "words": pa.ListArray.from_arrays([0, len(words)], words),
            }
            yield pa.record_batch(block)

    schema = "doc_ids array<long>, in_target binary, lengths binary, tokens binary"
    blocks = map_batches(texts, encode_blocks, f"{schema}, words array<long>")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _build_token_blocks(
    texts: DataFrame, vocabulary: DataFrame, settings: NgramSettings
) -> DataFrame:
    """Encode documents as boundary-terminated global token ids, grouped into numbered blocks."""

    def remap_token_ids(block: pa.Table, block_vocab: pa.Table) -> pa.Table:
        tokens = unpack_integers(block["tokens"][0].as_py())
        ids = np.full(tokens.max() + 1, UNKNOWN)
        ids[BOUNDARY] = BOUNDARY
        ids[block_vocab["place"].to_numpy() + FIRST_WORD] = block_vocab["id"].to_numpy()
        return block.set_column(
            block.column_names.index("tokens"), "tokens", [[pack(ids[tokens])]]
        )

    local_blocks = _build_local_blocks(texts, settings)
    words = F.posexplode("words").alias("place", "word")
    block_words = local_blocks.select(F.col("block").alias("asker"), words)
    # The hint prevents broadcasting the vocabulary, regardless of its size on disk.
    matched_words = block_words.join(vocabulary.hint("merge"), "word").drop("word")
    blocks = local_blocks.drop("words")
    by_block = blocks.groupBy("block").cogroup(matched_words.groupBy("asker"))
    return materialize(by_block.applyInArrow(remap_token_ids, blocks.schema))


def _unpack_block(block: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        unpack_integers(block[name][0].as_py())
        for name in ("tokens", "lengths", "in_target")
    )


def _ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, vocab_size: int, settings: NgramSettings
) -> Iterator[np.ndarray]:
    """For each order, yield the keys of the boundary-padded n-grams ending at each token."""
    keys, (_, positions), id_bits = (
        tokens,
        expand_group_indices(lengths),
        vocab_size.bit_length(),
    )
    yield keys
    for lag in range(1, settings.order):
        lagged_tokens = np.where(positions < lag, BOUNDARY, np.roll(tokens, lag))
        if (lag + 1) * id_bits <= KEY_BITS:
            keys = keys | lagged_tokens << (lag * id_bits)
        else:
            hashes = mix64(salt_hashes(mix64(keys.view(np.uint64)), lagged_tokens))
            keys = (hashes >> (64 - KEY_BITS)).view(np.int64) | 1 << KEY_BITS
        yield keys


def _count_block_ngrams(
    blocks: DataFrame, vocab_size: int, settings: NgramSettings
) -> DataFrame:
    """Build one message of n-gram counts per block. Key 0 holds the total token counts."""

    def count_block(block: pa.RecordBatch) -> dict:
        tokens, lengths, in_target = _unpack_block(block)
        is_target = np.repeat(in_target.astype(bool), lengths)
        tables = [np.array([[0], [is_target.sum()], [len(tokens)]])]
        for ngrams in _ngram_keys(tokens, lengths, vocab_size, settings):
            keys, counts = np.unique(ngrams, return_counts=True)
            target_keys, target_counts = np.unique(
                ngrams[is_target], return_counts=True
            )
            tables.append(np.stack((keys, np.zeros_like(keys), counts)))
            tables[-1][1, np.searchsorted(keys, target_keys)] = target_counts
        return encode_message(
            1, block["block"][0].as_py(), np.concatenate(tables, axis=1)
        )

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.RecordBatch.from_pylist([count_block(batch.slice(row, 1))])

    return map_batches(blocks.drop("doc_ids"), count_ngrams, MESSAGE_SCHEMA)


def _score_block(
    block: pa.Table, totals: pa.Table, vocab_size: int, settings: NgramSettings
) -> pa.Table:
    tokens, lengths, in_target = _unpack_block(block)
    doc_starts = counts_to_offsets(lengths)[:-1]
    keys, target_counts, background_counts = decode_messages(totals)
    index = pd.Index(keys)
    indexers = [
        index.get_indexer(ngrams)
        for ngrams in _ngram_keys(tokens, lengths, vocab_size, settings)
    ]

    def compute_cross_entropy(
        counts: np.ndarray, held_out: np.ndarray | int
    ) -> np.ndarray:
        prob = 1 / vocab_size
        context_counts = counts[index.get_loc(0)]
        prior = settings.prior_weight
        for indexer in indexers:
            ngram_counts = counts[indexer]
            prob = (ngram_counts - held_out + prior * prob) / (
                context_counts - held_out + prior
            )
            context_counts = np.roll(ngram_counts, 1)
            context_counts[doc_starts] = counts[index.get_loc(BOUNDARY)]
        return np.add.reduceat(-np.log2(prob), doc_starts) / lengths

    target_entropy = compute_cross_entropy(target_counts, np.repeat(in_target, lengths))
    background_entropy = compute_cross_entropy(background_counts, 1)
    scores = {
        "doc_id": block["doc_ids"][0].values,
        "n_tokens": lengths,
        "target_entropy": target_entropy,
        "background_entropy": background_entropy,
        "score": target_entropy - background_entropy,
    }
    return pa.table(scores)


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Score each document by its target-model cross-entropy minus its full-corpus cross-entropy.

    Returns, per input row, ``doc_id``, ``n_tokens``, ``target_entropy`` and ``background_entropy``
    in bits per token, and their difference as ``score``. Lower scores are closer to the target.
    Tokens are lowercased, whitespace-delimited words plus one trailing boundary token. Scoring
    uses leave-one-out counts, so neither model is rewarded for memorising the predicted token.

    A null or empty text has only the boundary token, and a null ``in_target`` is treated as false.
    Without target documents, the vocabulary is empty and the target model is uniform. Every row is
    counted and scored, including rows with null or duplicate ids. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        as_text("text").alias("text"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    vocabulary = _build_vocabulary(texts.where("in_target"), settings)
    vocab_size = vocabulary.count() + FIRST_WORD - BOUNDARY
    blocks = _build_token_blocks(texts, vocabulary, settings)
    counts = _count_block_ngrams(blocks, vocab_size, settings)
    totals = exchange_totals(counts, blocks.count(), settings.fan_out)

    def score(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _score_block(block, block_totals, vocab_size, settings)

    score_fields = "target_entropy double, background_entropy double, score double"
    by_block = blocks.groupBy("block").cogroup(totals.groupBy("sender"))
    return by_block.applyInArrow(score, f"doc_id long, n_tokens long, {score_fields}")

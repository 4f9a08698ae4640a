"""Bloom filter that rules out rows with no match in a table of any size, without a shuffle.

Only the remaining candidate rows need to be shuffled for an exact match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.logic import holds
from eventwarden.sizing import repartition_by_row_count
from eventwarden.sources.scratch import materialize

BITS_PER_KEY = 12
BLOCK_WORDS = 32

# Caps the broadcast at about 50 MB. Beyond 34 million keys, the false positive rate increases.
MAX_BLOCKS = 200_000


def _bloom_position(key: str, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block, and mask for its four bits."""
    key_hash = F.xxhash64(key)

    def hash_bucket(shift: int, num_buckets: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % num_buckets).cast("int")

    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, hash_bucket(shift, 64))
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return hash_bucket(32, num_blocks), hash_bucket(24, BLOCK_WORDS), mask


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over one column, stored as a table of blocks of 64-bit words."""

    key: str
    blocks: int
    table: DataFrame

    @classmethod
    def of(cls, listed: DataFrame, key: str) -> BloomFilter:
        """Build a filter from the keys in ``listed``. Keys may repeat, and null counts as a key."""
        keys = materialize(listed.select(key))
        key_count = keys.count()
        num_blocks = min(key_count * BITS_PER_KEY // (64 * BLOCK_WORDS) + 1, MAX_BLOCKS)
        block, word, mask = _bloom_position(key, num_blocks)
        by_block = repartition_by_row_count(
            keys.withColumn("_block", block), key_count, "_block"
        )
        positions = by_block.withColumns({"_word": word, "_mask": mask})
        words = (
            F.bit_or(F.when(F.col("_word") == n, F.col("_mask")))
            for n in range(BLOCK_WORDS)
        )
        table = positions.groupBy("_block").agg(F.array(*words).alias("_words"))
        return cls(key, num_blocks, materialize(table))

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_candidate``: whether the row's key may be in the filter. Never null."""
        block, word, mask = _bloom_position(self.key, self.blocks)
        joined = df.join(F.broadcast(self.table), block == F.col("_block"), "left")
        is_candidate = holds(F.col("_words")[word].bitwiseAND(mask) == mask)
        return joined.select(*df.columns, is_candidate.alias("is_candidate"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        flagged = self.flag(df)
        is_candidate = F.col("is_candidate")
        candidates = flagged.filter(is_candidate)
        unmatched = flagged.filter(~is_candidate)
        return candidates.select(*df.columns), unmatched.select(*df.columns)

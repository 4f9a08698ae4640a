"""Helpers to read, filter and sample corpus tables while avoiding shuffles of document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.llm.arrays import as_text
from eventwarden.sources.filesystem import join_path

MAX_BROADCAST_IDS = 2_000_000
SAMPLING_RANGE = 1 << 48


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the source directory."""
    return spark.read.parquet(join_path(source, f"{name}.parquet"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), as_text("text").alias("text"))


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents on ``doc_id`` to a table of a few fixed-width columns.

    Counts ``ids`` and broadcasts it if it is small enough; otherwise both sides are shuffled.
    """
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``, preserving the schema."""
    wrapped_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return join_ids(wrapped_docs, ids.select("doc_id"), "left_anti").select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows by ``doc_id`` hash, independent of partitioning."""
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_RANGE))
    fraction = min(1.0, (2 * max_rows + 20) / max(df.count(), 1))
    return (
        df.filter(sample_key < int(fraction * SAMPLING_RANGE))
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )

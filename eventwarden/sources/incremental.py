"""Tables updated incrementally by daily merges or streaming micro-batches.

Each batch writes a new, immutable directory that becomes visible only after the write commits. An
interrupted job therefore leaves the last committed state, and replaying a committed batch is a
no-op. Readers can pass ``partitions``, as values of the first partition column, to prune all other
partitions without listing their files.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.sources.filesystem import is_complete, join_path, list_partition_values
from eventwarden.sources.scratch import materialize
from eventwarden.sources.sinks import StagedWrite, rebalance_partitions
from eventwarden.sources.tables import empty_table

Partitions = Collection[int] | None


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table with one ``batch=N`` directory per batch."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def batches(self, through: int | None = None) -> list[int]:
        """Return sorted batch IDs, up to the last committed batch at or before ``through``."""
        listed_ids = map(int, list_partition_values(self.spark, self.path, "batch"))
        batch_ids = sorted(
            batch_id
            for batch_id in listed_ids
            if through is None or batch_id <= through
        )
        # Batches are written in order, so only the latest need their commit markers checked.
        while batch_ids and not is_complete(self.spark, self._folder(batch_ids[-1])):
            batch_ids.pop()
        return batch_ids

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not is_complete(self.spark, self._folder(batch_id)):
            staged = StagedWrite(
                rebalance_partitions(df, *self.partition_by),
                self.path,
                self.partition_by,
            )
            staged.publish_as(f"batch={batch_id}")

    def partitions(self, batch_id: int) -> set[int]:
        """Return a committed batch's partition values, parsed from its directory names."""
        values = list_partition_values(
            self.spark, self._folder(batch_id), self.partition_by[0]
        )
        return set(map(int, values))

    def read(
        self, batch_ids: Sequence[int], partitions: Partitions = None
    ) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        empty_df = empty_table(self.spark, f"{self.schema}, batch bigint")
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        if partitions is not None:
            partition_column = self.partition_by[0]
            paths = [
                join_path(batch_path, f"{partition_column}={value}")
                for batch_path in paths
                for value in list_partition_values(
                    self.spark, batch_path, partition_column
                )
                if int(value) in partitions
            ]
        if not paths:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*empty_df.columns)

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"batch={batch_id}")


class BatchLog:
    """An append-only table of batches with consecutive IDs starting at 0.

    Every ``fan_in`` batches are compacted into one directory in the next tier, recursively. This
    keeps directories opened per read and rewrites per row logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        fan_in: int = 16,
    ) -> None:
        self._root = BatchPartitionedTable(spark, path, schema, partition_by)
        self._fan_in = fan_in

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, then run any compactions it triggers."""
        self._tier(1).append(df, batch_id)
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            ids_to_compact = [
                batch_id - span * offset for offset in range(self._fan_in)
            ]
            compacted_df = self._tier(span).read(ids_to_compact).drop("batch")
            span *= self._fan_in
            self._tier(span).append(compacted_df, batch_id)

    def read(
        self, through: int | None = None, partitions: Partitions = None
    ) -> DataFrame:
        """Read all batches, or those up to and including batch ``through``."""
        spans = {
            1,
            *map(int, list_partition_values(self._root.spark, self._root.path, "span")),
        }
        tier_dfs, last_read_id = [], -1
        for tier in map(self._tier, sorted(spans, reverse=True)):
            unread_ids = [
                batch_id
                for batch_id in tier.batches(through)
                if batch_id > last_read_id
            ]
            last_read_id = max(unread_ids, default=last_read_id)
            tier_dfs.append(tier.read(unread_ids, partitions))
        return reduce(DataFrame.union, tier_dfs).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._tier(1).read([batch_id]).drop("batch")

    def partitions(self, batch_id: int) -> set[int]:
        """Return the partition values present in a committed batch."""
        return self._tier(1).partitions(batch_id)

    def _tier(self, span: int) -> BatchPartitionedTable:
        """Return the tier with ``span`` batches per directory, each named for its last batch ID."""
        return replace(self._root, path=join_path(self._root.path, f"span={span}"))


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only changed rows, so its cost scales with batch size rather than table size.
    A full snapshot is written every ``snapshot_every`` batches to keep reads fast. Directories
    older than the last two snapshots are no longer read and can be archived.
    A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 20,
    ) -> None:
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._snapshots = BatchPartitionedTable(
            spark, join_path(path, "snapshots"), schema, partition_by
        )
        self._changes = BatchPartitionedTable(
            spark, join_path(path, "changes"), schema, partition_by
        )

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self._snapshots.batches() + self._changes.batches(), default=-1) + 1

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df`` as batch ``batch_id``. It must have at most one row per key."""
        snapshot_ids, change_ids = self._layers()
        if any(committed_id >= batch_id for committed_id in snapshot_ids + change_ids):
            return
        (self._changes if snapshot_ids else self._snapshots).append(
            updates_df, batch_id
        )
        if snapshot_ids and len(change_ids) + 1 >= self._snapshot_every:
            self._snapshots.append(self.read(), batch_id)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(existing rows with matching keys, incoming_df)`` as the next batch."""
        incoming_df = materialize(incoming_df)
        existing_df = self.read(
            only=lambda df: df.join(incoming_df, self.keys, "left_semi")
        )
        self.upsert(merge_fn(existing_df, incoming_df), self.next_batch())

    def read(
        self,
        through: int | None = None,
        partitions: Partitions = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally as of batch ``through``.

        ``only`` filters row versions before deduplication, so excluded keys are never aggregated.
        It must filter on columns that are immutable for a given key.
        """
        snapshot_ids, change_ids = self._layers(through)
        versions = self._snapshots.read(snapshot_ids, partitions)
        versions = versions.union(self._changes.read(change_ids, partitions))
        columns = versions.drop("batch").columns
        if only:
            versions = only(versions)
        if change_ids:
            latest_row = F.max_by(F.struct(*columns), "batch").alias("newest")
            return versions.groupBy(*self.keys).agg(latest_row).select("newest.*")
        return versions.select(*columns)

    def _layers(self, through: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self._snapshots.batches(through)[-1:]
        change_ids = self._changes.batches(through)
        return snapshot_ids, [
            batch_id
            for batch_id in change_ids
            if snapshot_ids and batch_id > snapshot_ids[0]
        ]

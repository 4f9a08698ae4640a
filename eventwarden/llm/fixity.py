"""Fixity checks for web archive replicas, using Merkle trees keyed by record offset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.logic import explode_structs, first_match, make_struct
from eventwarden.operators.keyed import lookup
from eventwarden.sources.scratch import materialize

NODE_KEYS = ("archive", "position")


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica and archive, stored by level from the leaf records up.

    A record's ``position`` is its offset. A parent's position is its child's position divided by
    the level's entry in ``fan_ins``, so a node covers the same byte range in every replica and
    has at most that many children. The last level contains the roots.
    """

    levels: list[DataFrame]
    fan_ins: list[int]

    @classmethod
    def of(
        cls, records_df: DataFrame, range_bytes: int = 1 << 16, fan_in: int = 32
    ) -> MerkleForest:
        """Build the trees from hashed records. Duplicate rows do not affect the digests."""
        if range_bytes < 1 or fan_in < 2:
            raise ValueError("a range needs a byte and a node two children")
        levels = [materialize(records_df.withColumnRenamed("offset", "position"))]
        fan_ins = [range_bytes]
        max_position = (levels[0].agg(F.max("position")).first()[0] or 0) // range_bytes
        while max_position:
            fan_ins.append(fan_in)
            max_position //= fan_in

        children = F.sort_array(F.collect_set(F.struct("position", "digest")))
        digest = F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
        for width in fan_ins:
            parent = F.expr(f"position div {width}").alias("parent")
            nodes_df = levels[-1].groupBy("replica", "archive", parent).agg(digest)
            levels.append(materialize(nodes_df.withColumnRenamed("parent", "position")))
        return cls(levels, fan_ins)

    def roots(self) -> DataFrame:
        """Return the ``root`` hash per ``replica`` and ``archive``, to store as its checksum."""
        return self.levels[-1].select(
            "replica", "archive", F.lower(F.hex("digest")).alias("root")
        )

    def suspect_records(self, replicas: Sequence[str]) -> DataFrame:
        """Traverse top-down and return the records under nodes that differ between replicas."""
        levels = [
            level_df.filter(F.col("replica").isin(*replicas))
            for level_df in self.levels
        ]
        all_match = (F.count("*") == len(replicas)) & (
            F.min("digest") == F.max("digest")
        )
        nodes_df = levels.pop()
        for child_level_df, width in zip(
            reversed(levels), reversed(self.fan_ins), strict=True
        ):
            compared_df = nodes_df.groupBy(*NODE_KEYS).agg(all_match.alias("agreed"))
            mismatched_df = (
                compared_df.filter(~F.col("agreed"))
                .select(*NODE_KEYS)
                .toDF("archive", "parent")
            )
            children_df = child_level_df.withColumn(
                "parent", F.expr(f"position div {width}")
            )
            nodes_df = lookup(
                children_df, mismatched_df, ["archive", "parent"], "left_semi"
            ).drop("parent")
        return nodes_df


def _find_mismatches(candidates_df: DataFrame, replicas: list[str]) -> DataFrame:
    """Find offsets where a replica's ``held`` record differs from ``majority`` or has no quorum."""
    copy = F.struct("replica", "digest", "length", "record_id")
    copies = F.col("copies")

    def count_copies(digest: Column) -> Column:
        return F.size(F.filter(copies, lambda other: other.digest == digest))

    majority = F.get(
        F.filter(copies, lambda x: 2 * count_copies(x.digest) > len(replicas)), 0
    )
    absent_from_majority = 2 * F.size(F.array_distinct(copies.replica)) < len(replicas)
    actual = F.explode_outer(F.filter(copies, lambda x: x.replica == F.col("replica")))
    return (
        candidates_df.groupBy(*NODE_KEYS)
        .agg(F.collect_set(copy).alias("copies"))
        .withColumn("majority", majority)
        .withColumn("is_disputed", F.col("majority").isNull() & ~absent_from_majority)
        .withColumn("replica", F.explode(F.lit(replicas)))
        .withColumn("held", actual)
        .filter(
            F.col("is_disputed")
            | ~F.col("held.digest").eqNullSafe(F.col("majority.digest"))
        )
        .drop("copies")
    )


def _flag_moved_records(mismatches_df: DataFrame) -> DataFrame:
    """Add ``held_moved`` and ``majority_moved``, true when only a record's offset has changed.

    A record counts as moved if, within a replica's archive, it appears at an unexpected offset
    exactly as many times as it is missing from an expected one.
    """
    join_keys = ["replica", "archive", "digest"]
    signs = {"held": 1, "majority": -1}
    entries = (
        make_struct(digest=F.col(side).digest, sign=sign)
        for side, sign in signs.items()
    )
    moved_df = (
        mismatches_df.select("replica", "archive", explode_structs(entries))
        .dropna(subset="digest")
        .groupBy(*join_keys)
        .agg((F.sum("sign") == 0).alias("moved"))
        .filter("moved")
    )
    for side in signs:
        flagged_df = lookup(
            mismatches_df.withColumn("digest", F.col(side).digest), moved_df, join_keys
        )
        mismatches_df = flagged_df.drop("digest").withColumnRenamed(
            "moved", f"{side}_moved"
        )
    return mismatches_df


def _build_finding(
    finding_type: Column | str, actual: Column, expected: Column
) -> Column:
    return make_struct(
        length=F.coalesce(expected["length"], actual["length"]),
        record_id=F.coalesce(expected.record_id, actual.record_id),
        finding=finding_type,
        found=F.lower(F.hex(actual.digest)),
        expected=F.lower(F.hex(expected.digest)),
    )


def locate_corruption(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return one row for each record where a replica differs from the majority.

    Columns: ``replica``, ``archive``, ``offset``, ``length``, ``record_id``, ``finding``, and the
    ``found`` and ``expected`` digests. A record is ``altered``, ``missing`` or ``unexpected``.
    If no version has a majority (e.g. with two replicas), every replica is ``disputed``. A
    missing archive yields one ``missing`` row per record. Inserted or deleted bytes shift all
    later records in the archive; these are intact and are reported as ``displaced`` at their
    expected offset. Healthy or empty replicas produce no rows, and unlisted replicas are ignored.
    """
    replicas = sorted(set(replicas))
    mismatches_df = materialize(
        _find_mismatches(forest.suspect_records(replicas), replicas)
    )
    actual = F.when(F.col("held_moved").isNull() | F.col("is_disputed"), F.col("held"))
    expected = F.when(F.col("majority_moved").isNull(), F.col("majority"))
    corruption_type = first_match(
        {
            "disputed": F.col("is_disputed"),
            "missing": actual.isNull() & expected.isNotNull(),
            "unexpected": actual.isNotNull() & expected.isNull(),
            "altered": actual.digest != expected.digest,
        }
    )
    displaced = F.when(F.col("majority_moved"), "displaced")
    majority = F.col("majority")
    findings = explode_structs(
        [
            _build_finding(corruption_type, actual, expected),
            _build_finding(displaced, majority, majority),
        ]
    )
    return (
        _flag_moved_records(mismatches_df)
        .select("replica", "archive", F.col("position").alias("offset"), findings)
        .dropna(subset="finding")
    )

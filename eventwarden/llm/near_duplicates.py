"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import (
    Batches,
    counts_to_offsets,
    map_batches,
    make_text_udf,
)
from eventwarden.llm.bagminhash import (
    Bags,
    band_keys,
    parity_bitmaps,
    compute_signatures,
    weighted_jaccard,
)
from eventwarden.llm.corpus import select_id_and_text, join_ids, exclude_ids
from eventwarden.operators.identity import connected_components
from eventwarden.operators.keyed import first_per_key, lookup
from eventwarden.sources.scratch import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is 5e-6 at a similarity of
    exactly 0.8, and 6e-9 at 0.85. ``block_size`` only controls the size of each unit of work.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_slots: int = 6
    block_size: int = 512


def _buckets(text: str, similarity: SimilaritySettings) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(texts, similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_slots)
        offsets = np.arange(len(texts) + 1) * similarity.bands
        return pa.ListArray.from_arrays(
            offsets, band_keys(signatures, similarity.bands).ravel()
        )

    return make_text_udf(compute, "array<long>")(text)


def _shingle_sketch(text: str, similarity: SimilaritySettings) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(texts, similarity.shingle_words)
        fields = [bags.sizes(), pa.array(parity_bitmaps(bags), pa.binary())]
        return pa.StructArray.from_arrays(fields, ["size", "bitmap"])

    return make_text_udf(compute, "size long, bitmap binary")(text)


def _shingle_bag(text: str, similarity: SimilaritySettings) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        bags = Bags.of_shingles(texts, similarity.shingle_words)
        order = np.argsort(bags.owners)
        counts = np.bincount(bags.owners, minlength=bags.count)
        fields = [bags.elements.view(np.int64)[order], bags.weights[order]]
        entries = pa.StructArray.from_arrays(fields, ["shingle", "weight"])
        shingles = pa.ListArray.from_arrays(counts_to_offsets(counts), entries)
        return pa.StructArray.from_arrays(
            [bags.sizes(), shingles], ["size", "shingles"]
        )

    entry_type = "struct<shingle: long, weight: long>"
    return make_text_udf(compute, f"size long, shingles array<{entry_type}>")(text)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the (``doc_id``, ``other``) pairs whose exact weighted Jaccard meets the threshold."""

    def compute(*sides: pa.Array) -> pa.Array:
        left, right = (
            Bags.of_shingles(side, similarity.shingle_words) for side in sides
        )
        return pa.array(weighted_jaccard(left, right))

    with_left_text = lookup(pairs, texts, ["doc_id"], "inner")
    with_both_texts = lookup(
        with_left_text, texts.toDF("other", "other_text"), ["other"], "inner"
    )
    jaccard = make_text_udf(compute, "double")("text", "other_text")
    return with_both_texts.filter(jaccard >= similarity.threshold).select(
        *pairs.columns
    )


def _assign_bucket_anchors(unique_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's ``anchor``.

    The anchor is the member with the most bucket collisions across all bands. In a group of edited
    copies, this picks a central document that is similar to most of the others.
    """
    entries = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("mates")).filter("mates > 1")
    )
    members = materialize(lookup(entries, bucket_sizes, ["bucket"], "inner"))
    ranked = (
        members.groupBy("doc_id")
        .agg((-F.sum("mates")).alias("rank"), F.collect_list("bucket").alias("buckets"))
        .select(
            F.explode("buckets").alias("bucket"),
            F.struct("rank", "doc_id").alias("anchor"),
        )
    )
    anchors = ranked.groupBy("bucket").agg(F.min("anchor").alias("anchor"))
    return lookup(members, anchors, ["bucket"], "inner")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple groups.

    Anchors are excluded because they have already been compared. ``is_main`` is true for members
    of the anchor's group.
    """
    is_anchor = F.col("doc_id") == F.col("anchor.doc_id")
    group = F.col("group")
    buckets = members.groupBy("bucket").agg(
        F.max(F.when(is_anchor, group)).alias("main_group"),
        (F.min(group) != F.max(group)).alias("is_mixed"),
    )
    unresolved = lookup(
        members.filter(~is_anchor), buckets.filter("is_mixed"), ["bucket"], "inner"
    )
    is_main = (group == F.col("main_group")).alias("is_main")
    return unresolved.select("bucket", "mates", "doc_id", "group", is_main)


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the members that could still match another group, using a linear-time upper bound.

    A text's overlap with another group is limited to its shingles that occur outside its own group.
    If these are too few to match even the smallest text in the bucket, it can safely be pruned.
    This eliminates the large buckets caused by a common passage or heavily edited copies.
    """
    member_texts = lookup(
        members.select("doc_id", "group").distinct(), texts, ["doc_id"], "inner"
    )
    bags = member_texts.select(
        "doc_id", "group", _shingle_bag("text", similarity).alias("bag")
    )
    shingles = materialize(bags).select(
        "doc_id", "group", "bag.size", F.inline("bag.shingles")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_shared")
    )
    shared_weights = (
        lookup(shingles, shingle_flags.filter("is_shared"), ["shingle"], "inner")
        .groupBy("doc_id", "size")
        .agg(F.sum("weight").alias("shared"))
    )
    with_sizes = materialize(lookup(members, shared_weights, ["doc_id"], "inner"))
    min_sizes = with_sizes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    min_union = F.col("size") + F.greatest("smallest", "shared") - F.col("shared")
    can_match = F.col("shared") / min_union >= similarity.threshold
    return (
        lookup(with_sizes, min_sizes, ["bucket"], "inner")
        .filter(can_match)
        .select(*members.columns)
    )


def _tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Split each unresolved bucket into tiles, each a pair of blocks of bounded size.

    Members outside the anchor's group go into the first blocks. Every tile includes one of those
    blocks, so the anchor's group, however large, is never compared with itself.
    """
    is_main = F.col("is_main")
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count_if(is_main) / similarity.block_size).alias("main_blocks"),
        F.ceil(F.count_if(~is_main) / similarity.block_size).alias("stray_blocks"),
    )
    unresolved = lookup(
        members, block_counts.filter("stray_blocks > 0"), ["bucket"], "inner"
    )
    sketches = texts.select(
        "doc_id", _shingle_sketch("text", similarity).alias("outline")
    )

    n_unmatched = F.col("stray_blocks")
    n_main = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_main, n_unmatched + F.pmod(doc_hash, n_main)).otherwise(
        F.pmod(doc_hash, n_unmatched)
    )
    last_partner = F.when(is_main, n_unmatched).otherwise(n_unmatched + n_main) - 1
    member = F.struct("doc_id", "group", "block", "outline.size", "outline.bitmap")
    return (
        lookup(unresolved, sketches, ["doc_id"], "inner")
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), last_partner))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .repartition("bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .agg(F.collect_list(member).alias("members"))
        .select((F.col("low") == F.col("high")).alias("is_diagonal"), "members")
    )


def _candidate_pairs_in_tile(tile: dict, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield the cross-group pairs that pass the size and bitmap filters."""
    members = sorted(tile["members"], key=lambda member: member["size"])
    ids, groups, blocks, sizes = (
        np.array([member[field] for member in members])
        for field in ("doc_id", "group", "block", "size")
    )
    bitmaps = [np.frombuffer(member["bitmap"], np.uint64) for member in members]
    min_similarity = threshold - 1e-9
    window_ends = np.searchsorted(sizes, sizes / min_similarity, "right")
    width, base, folded = 0, 0, None
    for i in range(len(members) - 1):
        others = np.arange(i + 1, window_ends[i])
        in_tile = (blocks[others] != blocks[i]) | tile["is_diagonal"]
        others = others[in_tile & (groups[others] != groups[i])]
        if not len(others):
            continue
        if len(bitmaps[i]) != width:
            width, base = len(bitmaps[i]), i
            folded = np.array(
                [np.bitwise_xor.reduce(b.reshape(-1, width)) for b in bitmaps[i:]]
            )
        hamming_distances = np.bitwise_count(folded[others - base] ^ bitmaps[i]).sum(
            axis=1
        )
        max_distances = (
            (sizes[others] + sizes[i]) * (1 - min_similarity) / (1 + min_similarity)
        )
        for other_id in ids[others[hamming_distances <= max_distances]]:
            yield max(ids[i], other_id), min(ids[i], other_id)


def _find_candidate_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    def search(batches: Batches) -> Batches:
        for batch in batches:
            for tile in batch.to_struct_array():
                if pairs := list(_candidate_pairs_in_tile(tile.as_py(), threshold)):
                    yield pa.record_batch(list(np.array(pairs).T), ["doc_id", "other"])

    return map_batches(tiles, search, "doc_id long, other long").distinct()


def _find_duplicate_components(
    unique_docs: DataFrame, all_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each matched document as a ``node`` with the ``leader`` of its connected component.

    The result is equivalent to verifying every pair that shares a bucket.
    """
    members = materialize(_assign_bucket_anchors(unique_docs))
    member_ids = materialize(members.select("doc_id").distinct())
    texts = materialize(join_ids(all_texts, member_ids, "left_semi").distinct())

    anchor_pairs = members.select("doc_id", F.col("anchor.doc_id").alias("other"))
    anchor_edges = _verify_pairs(
        anchor_pairs.filter("doc_id != other").distinct(), texts, similarity
    )
    groups = materialize(connected_components(anchor_edges.toDF("one", "other")))

    with_groups = lookup(
        members.filter("mates > 2"), groups.toDF("doc_id", "group"), ["doc_id"]
    )
    unresolved = materialize(
        _find_unresolved_members(
            with_groups.withColumn("group", F.coalesce("group", "doc_id"))
        )
    )
    is_large = F.col("mates") > similarity.block_size
    if not unresolved.filter(is_large).isEmpty():
        filtered = materialize(
            _filter_by_overlap_bound(unresolved.filter(is_large), texts, similarity)
        )
        unresolved = unresolved.filter(~is_large).union(filtered)
    candidates = _find_candidate_pairs(
        _tiles(unresolved, texts, similarity), similarity.threshold
    )
    cross_group_edges = materialize(_verify_pairs(candidates, texts, similarity))
    if cross_group_edges.isEmpty():
        return groups
    return materialize(
        connected_components(groups.union(cross_group_edges).toDF("one", "other"))
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each document.

    A class is a connected component of the similarity graph, identified by its lowest id; its other
    documents are duplicates. Identical texts are deduplicated first. The rest are bucketed by bands
    of their BagMinHash signatures and verified against one anchor per bucket, which resolves a
    group of copies in linear time. Bucket members left in different groups are then pruned with
    bounds that never discard a true match, ending with a pairwise filter per tile, and the remaining
    pairs are verified. Neither bucket sizes nor candidate lists are capped.

    Null text is treated as empty, and texts without words are duplicates of each other. A text
    shorter than one shingle matches only texts with the same words. Rows with a null id are
    dropped, duplicate rows are preserved, different texts sharing an id may merge their classes,
    and other columns are ignored.
    """
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    buckets = _buckets("text", similarity).alias("buckets")
    hashed = materialize(texts.select("doc_id", digest, buckets))
    unique_docs = materialize(first_per_key(hashed, ["digest"], ["doc_id"]))

    components = _find_duplicate_components(unique_docs, texts, similarity)
    min_ids = components.groupBy("leader").agg(F.min("node").alias("lowest"))
    labels = lookup(components, min_ids, ["leader"], "inner")

    nodes = unique_docs.select("digest", F.col("doc_id").alias("node"))
    joined = lookup(lookup(hashed.drop("buckets"), nodes, ["digest"]), labels, ["node"])
    class_id = F.coalesce("lowest", "node")
    is_duplicate = class_id != F.col("doc_id")
    return joined.select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the lowest id in each class, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    by_id = near_duplicate_classes(docs, similarity).groupBy("doc_id")
    id_stats = by_id.agg(
        F.bool_and("is_duplicate").alias("goes"), F.count("*").alias("copies")
    )
    affected_ids = materialize(id_stats.filter("goes OR copies > 1"))
    deduplicated = exclude_ids(docs, affected_ids)
    repeated_ids = affected_ids.filter("NOT goes").select("doc_id")
    if not repeated_ids.isEmpty():
        rows_by_id = join_ids(docs, repeated_ids, "left_semi").groupBy("doc_id")
        first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
        deduplicated = deduplicated.union(rows_by_id.agg(first_row).select("row.*"))
    return deduplicated

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventwarden.llm import near_duplicates
from eventwarden.llm.bagminhash import (
    Bags,
    parity_bitmaps,
    compute_signatures,
    weighted_jaccard,
)
from eventwarden.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.comparing import row_multiset, collect_by_key
from tests.llm.corpora import (
    documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(zip(*(words[offset:] for offset in range(5)))) or Counter(
        [tuple(words)]
    )


def overlap(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts: list[str]) -> dict:
    bags, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and overlap(bags[i], bags[j]) >= 0.8:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def bags_from_weights(*weights: list[int]) -> Bags:
    matrix = np.array(weights)
    bag_indices, elements = np.nonzero(matrix)
    return Bags(
        len(matrix),
        bag_indices,
        elements.astype(np.uint64),
        matrix[bag_indices, elements],
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 0], [0, 1, 1]),
        ([3], [7]),
        ([999, 1, 5], [800, 90, 6]),
        ([1] * 900, [2, 1, 0] * 300),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    num_hashes = 4000
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    left, right = compute_signatures(bags_from_weights(one, other), num_hashes)
    standard_error = np.sqrt(expected * (1 - expected) / num_hashes)
    assert abs((left == right).mean() - expected) < 4 * standard_error


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "one",
        random_text(Random(1), 40),
        "la " * 900,
        random_text(Random(2), 5000),
    ]
    batch_signatures = compute_signatures(Bags.of_shingles(pa.array(texts), 5), 240)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(Bags.of_shingles(pa.array([text]), 5), 240) == signature
        ).all()


def test_weighted_jaccard_is_exact_and_bitmap_distance_is_a_lower_bound():
    rng = Random(3)
    originals = [random_text(rng, 30) * rng.randint(1, 9) for _ in range(100)]
    variants = [
        replace_random_words(rng, text, rng.randint(0, 9)) for text in originals
    ]
    variants = [text + " ka" * rng.randint(0, 50) for text in variants]
    left_bags, right_bags = (
        Bags.of_shingles(pa.array(texts), 5) for texts in (originals, variants)
    )
    pairs = [
        (shingles(original), shingles(variant))
        for original, variant in zip(originals, variants)
    ]
    assert weighted_jaccard(left_bags, right_bags).tolist() == [
        overlap(*pair) for pair in pairs
    ]
    for (left, right), *bitmaps in zip(
        pairs, parity_bitmaps(left_bags), parity_bitmaps(right_bags)
    ):
        rows = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(
            -1, min(map(len, bitmaps))
        )
        hamming_distance = np.bitwise_count(np.bitwise_xor.reduce(rows)).sum()
        assert hamming_distance <= (left | right).total() - (left & right).total()


@pytest.mark.parametrize(
    ("block_size", "one_bucket"), [(512, False), (4, False), (16, True)]
)
def test_clusters_match_brute_force(spark, monkeypatch, block_size, one_bucket):
    if one_bucket:
        # One bucket has a single anchor, so the tiled pairwise comparison must find most edges.
        monkeypatch.setattr(near_duplicates, "_buckets", lambda *_: F.array(F.lit(0)))
    rng = Random(4)
    original = random_text(rng, 200)
    passage = random_text(rng, 60)
    copies = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(90)]
    edited_copies = [replace_random_words(rng, text, 2) for text in copies[:40]]
    edit_chain = [random_text(rng, 150)]
    while len(edit_chain) < 25:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    shared_passage_texts = [f"{random_text(rng, 40)} {passage}" for _ in range(30)]
    repeated_passage_texts = [f"{passage} " * repeats for repeats in (2, 9, 10)]
    texts_at_threshold = ["a b c d e f g h", "a b c d e f g h i", "A  B\nc d e f g h"]
    texts = (
        copies
        + edited_copies
        + edit_chain
        + shared_passage_texts
        + repeated_passage_texts
    )
    texts += texts_at_threshold
    rng.shuffle(texts)
    docs_df = documents_df(spark, enumerate(texts))
    clusters_df = near_duplicate_classes(
        docs_df, SimilaritySettings(block_size=block_size)
    )
    assert collect_by_key(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        texts
    )


def test_prunes_candidates_despite_shared_passages_heavy_edits_and_edit_chains(
    spark, monkeypatch
):
    rng, tiled_doc_counts = Random(5), []
    passage = random_text(rng, 100)
    original = random_text(rng, 150)
    texts = [f"{random_text(rng, 25)} {passage}" for _ in range(1500)]
    texts += [replace_random_words(rng, original, 8) for _ in range(750)]
    edit_chain = [original]
    while len(edit_chain) < 8:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts += [replace_random_words(rng, rng.choice(edit_chain), 1) for _ in range(1500)]

    def tiles_spy(members_df, *args, original_tiles=near_duplicates._tiles):
        tiled_doc_counts.append(
            len(row_multiset(members_df.filter("mates > 64 AND NOT is_main"), "doc_id"))
        )
        return original_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    clusters_df = near_duplicate_classes(
        documents_df(spark, enumerate(texts)), SimilaritySettings(block_size=64)
    )
    assert row_multiset(clusters_df.filter("is_duplicate"), "class_id") == {
        (2250,): 1499
    }
    assert tiled_doc_counts[0] < 20


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_clashing_columns(documents_df(spark, edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (1, 4, None, 5, 6, -7)
    }


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents_df(spark, [])).isEmpty()

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from eventwarden.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tests.comparing import row_multiset, column, collect_by_key
from tests.llm.corpora import (
    documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def reference_entropies(
    texts: list[str], target_ids: range, settings: NgramSettings
) -> list[tuple]:
    target_word_counts = Counter(
        word for doc_id in target_ids for word in texts[doc_id].lower().split()
    )
    vocabulary = {
        word
        for word, count in target_word_counts.items()
        if count >= settings.min_count
    }

    def extract_ngrams(text: str) -> list[list[tuple]]:
        words = [word if word in vocabulary else "?" for word in text.lower().split()]
        padded = ["|"] * settings.order + words + ["|"]
        ends = range(settings.order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n - 1 : end]) for n in range(settings.order)]
            for end in ends
        ]

    def compute_entropies(train_ids: range) -> list[float]:
        train_ngrams = [
            ngram
            for doc_id in train_ids
            for ngrams in extract_ngrams(texts[doc_id])
            for ngram in ngrams
        ]
        ngram_counts = Counter(train_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
        entropies = []
        for doc_id, text in enumerate(texts):
            in_train_set = doc_id in train_ids
            prior_weight = settings.prior_weight
            losses = []
            for ngrams in extract_ngrams(text):
                probability = 1 / (len(vocabulary) + 2)
                for ngram in ngrams:
                    probability = (
                        ngram_counts[ngram] - in_train_set + prior_weight * probability
                    )
                    probability /= (
                        context_counts[ngram[:-1]] - in_train_set + prior_weight
                    )
                losses.append(-math.log2(probability))
            entropies.append(sum(losses) / len(losses))
        return entropies

    return list(
        zip(compute_entropies(target_ids), compute_entropies(range(len(texts))))
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 10**6, 99), (2, 10**6, 99), (2, 900, 3), (3, 900, 99)],
)
def test_entropies_match_reference_implementation(spark, order, block_bytes, fan_out):
    rng = Random(order)
    texts = [random_text(rng, rng.randrange(60)).title() for _ in range(90)] + [
        "",
        "ka " * 300,
    ]
    settings = NgramSettings(
        order=order, prior_weight=5, block_bytes=block_bytes, fan_out=fan_out
    )
    docs_df = documents_df(spark, enumerate(texts))
    scores_df = cross_entropy_difference(docs_df, F.col("doc_id") < 30, settings)
    actual = collect_by_key(
        scores_df, "doc_id", "target_entropy", "background_entropy", "score"
    )
    for doc_id, (target, background) in enumerate(
        reference_entropies(texts, range(30), settings)
    ):
        assert actual[doc_id] == pytest.approx(
            (target, background, target - background)
        )


@pytest.mark.parametrize("order", [2, 4], ids=["exact keys", "hashed keys"])
def test_large_vocabulary_keeps_all_words_meeting_min_count(spark, configure, order):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(order)
    words = [f"w{i}" for i in range(70_000)] * 2 + ["once"]
    rng.shuffle(words)
    texts = [" ".join(words[start::50]) for start in range(50)]
    texts += [f"{text[:900]} once {random_text(rng, 50)}" for text in texts[:10]]
    settings = NgramSettings(order=order, prior_weight=5, block_bytes=100_000)
    docs_df = documents_df(spark, enumerate(texts))
    scores_df = cross_entropy_difference(docs_df, F.col("doc_id") < 50, settings)
    actual = collect_by_key(scores_df, "doc_id", "target_entropy", "background_entropy")
    for doc_id, expected in enumerate(reference_entropies(texts, range(50), settings)):
        assert actual[doc_id] == pytest.approx(expected, rel=1e-9)


def test_held_out_target_documents_score_lowest_by_word_order_alone(spark):
    rng = Random(1)
    texts = [random_text(rng, 80) for _ in range(600)]
    texts[:150] = [" ".join(sorted(text.split())) for text in texts[:150]]
    docs_df = documents_df(spark, enumerate(texts))
    scores_df = cross_entropy_difference(
        docs_df, F.col("doc_id") < 100, NgramSettings(prior_weight=100)
    )
    lowest_score_ids = column(
        scores_df.filter("doc_id >= 100").orderBy("score").limit(50), "doc_id"
    )
    assert sum(doc_id < 150 for doc_id in lowest_score_ids) >= 48


@pytest.mark.parametrize("target", ["doc_id > 3", "false"])
def test_edge_case_rows_get_finite_scores(spark, target):
    docs_df = with_clashing_columns(documents_df(spark, edge_case_rows()))
    scores_df = cross_entropy_difference(docs_df, F.expr(target))
    expected = Counter(
        (doc_id, len((text or "").split()) + 1) for doc_id, text in edge_case_rows()
    )
    assert (
        row_multiset(scores_df.filter(F.abs("score") < 100), "doc_id", "n_tokens")
        == expected
    )


def test_empty_input_returns_no_scores(spark):
    assert cross_entropy_difference(documents_df(spark, []), F.lit(True)).isEmpty()

import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from eventwarden.llm.corpus import read_table
from eventwarden.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from eventwarden.llm.quality import (
    COUNT_FIELDS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.comparing import row_multiset, column, collect_by_key
from tests.llm.corpora import (
    documents_df,
    executed_plan,
    edge_case_rows,
    table,
    with_clashing_columns,
)


def counted_by_hand(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "é#", "<𝔘>\x0b", "\xa0", "\x1f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    counts = collect_by_key(
        evaluate_quality(documents_df(spark, enumerate(texts)), []),
        "doc_id",
        *COUNT_FIELDS
    )
    assert counts == dict(enumerate(map(counted_by_hand, texts)))


def test_fixed_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_words: int) -> str:
        return " ".join(map(str, [*range(n_repeated), *range(n_words - n_repeated)]))

    texts = [make_text(0, 19), make_text(0, 20), make_text(15, 100), make_text(15, 99)]
    result = evaluate_quality(documents_df(spark, enumerate(texts)), [])
    assert column(result.orderBy("doc_id"), "kept") == [False, True, True, False]


def test_recovers_decision_list_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((9000, 4)), columns=list("wxyz"))
    true_labels = (
        (features.x > 0.6) & (features.y <= 0.3) | (features.z > 0.9)
    ).to_numpy()
    rules = learn_rules(
        features[:6000], (true_labels ^ (rng.random(9000) < 0.05))[:6000]
    )
    predictions = np.any([rule.holds(features[6000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[6000:]).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 5


def test_single_class_labels_produce_no_rules():
    features = pd.DataFrame({"x": np.arange(30.0)})
    assert learn_rules(features, np.ones(30, bool)) == []
    assert learn_rules(features, np.zeros(30, bool)) == []


def test_reports_first_matching_rule(spark):
    rules = [Rule((Condition("id", True, threshold),)) for threshold in (1.5, 0.5)]
    result = spark.range(3).select(
        first_matching_rule(rules, F.struct("id")).alias("rule")
    )
    assert column(result, "rule") == [None, "id > 0.5", "id > 1.5"]


def test_learned_rules_classify_held_out_documents(spark, samples):
    docs, labels = (
        read_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"), max_examples=1000)
    result = evaluate_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = row_multiset(result.where("n_words >= 20"), "quality", "kept")
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]


def test_filters_edge_case_rows_in_one_udf_pass_and_preserves_columns(spark):
    docs = with_clashing_columns(documents_df(spark, edge_case_rows()))
    edge_case_labels = labels_df(
        spark, [(None, 0), (4, None), (4, 1), (4, 1), (99, 0), (1, 0)]
    )
    filtered_docs = drop_low_quality(
        docs, learn_quality_rules(docs, with_clashing_columns(edge_case_labels))
    )
    assert filtered_docs.columns == docs.columns
    assert row_multiset(filtered_docs, "doc_id") == {(4,): 2, (None,): 1, (5,): 1}
    assert (
        executed_plan(filtered_docs)
        .split("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )
    assert row_multiset(
        evaluate_quality(docs.where("doc_id = 1"), []), *COUNT_FIELDS
    ) == {(0, 0, 0, 0, 0): 1}


def test_empty_tables_produce_no_rules_or_rows(spark):
    rules = learn_quality_rules(documents_df(spark, []), labels_df(spark, []))
    assert rules == [] and evaluate_quality(documents_df(spark, []), rules).isEmpty()

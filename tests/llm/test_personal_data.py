"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from eventwarden.llm.entity_examples import generate_synthetic_examples
from eventwarden.llm.entity_tagger import EntityTagger
from eventwarden.llm.jobs import personal_data_spans
from eventwarden.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from eventwarden.llm.skip_chain import BeliefPropagation, TokenGraph, Weights
from eventwarden.llm.spans import find_pattern_spans
from tests.comparing import row_multiset, column, collect_by_key
from tests.llm.corpora import (
    documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_digits = "".join(
                str(digit << i % 2) for i, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 14 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def generate_sentences(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        ". ".join(random_text(rng, 7).capitalize() for _ in range(4))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def tagger():
    return EntityTagger.fit(
        generate_synthetic_examples(generate_sentences(1, 1500), 1500)
    )


def tag_entities(tagger, text: str) -> list:
    return [
        (kind, text[start:end]) for kind, start, end in tagger.tag(pa.array([text]))[0]
    ]


def test_linear_search_matches_reference_regexes():
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"a@@..-+  ()_é٣",
        "b.c",
        "0",
        "1.",
        "255.",
        "256",
        "007",
        "4111 1111 ",
        "+4930",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert find_pattern_spans(text) == reference_spans(text), text
        seen_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_repetitive_input_does_not_cause_catastrophic_backtracking():
    assert (
        find_pattern_spans(
            " x ".join(unit * 200_000 for unit in ("a", "1", "a@", "+1 ", "999."))
        )
        == []
    )


def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.7, (n_rows, 3)).astype(np.float32) for n_rows in (4, 3, 3))
    )
    weights = replace(weights, skip=weights.skip + weights.skip.T)
    for chain_starts, tolerance in (([0, 2], 1e-5), ([0], 0.03)):
        graph = TokenGraph(
            np.arange(4)[None],
            np.array(chain_starts),
            np.array([0, 3]),
            np.array([7, 7]),
        )
        exact = np.zeros((3, 4))
        for labels in product(range(3), repeat=4):
            score = (
                weights.unary[range(4), labels].sum()
                + weights.skip[labels[0], labels[3]]
            )
            score += sum(
                weights.chain[labels[i - 1], labels[i]]
                for i in {1, 2, 3} - {*chain_starts}
            )
            exact[labels, range(4)] += np.exp(score)
        marginals = BeliefPropagation(graph, weights).marginals()
        assert np.abs(marginals - exact / exact.sum(axis=0)).max() < tolerance


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    filler = random_text(Random(2), 300)
    text = f"é𝔘 ka Vantreek lo {filler} mi Dr. Ísolde Vantreek ne "
    text += f"{filler} ka Vantreeks su Quillon ra"
    assert tag_entities(tagger, text) == [
        ("name", "Vantreek"),
        ("name", "Ísolde Vantreek"),
        ("name", "Vantreeks"),
    ]
    linear_chain_tagger = replace(
        tagger, weights=replace(tagger.weights, skip=0 * tagger.weights.skip)
    )
    assert tag_entities(linear_chain_tagger, text) == [("name", "Ísolde Vantreek")]


def test_single_titled_mention_propagates_to_all_mentions_in_same_document_only(tagger):
    ambiguous_text = "ka Vantreek lo mi " * 500
    spans_with_title, spans_without_title = tagger.tag(
        pa.array([f"{ambiguous_text} ne Mrs Vantreek su", ambiguous_text])
    )
    assert (len(spans_with_title), len(spans_without_title)) == (501, 0)


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(generate_sentences(2, 500), 500, seed=9)
    predictions = tagger.tag(pa.array([text for text, _ in examples]))
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predictions, examples)
    )
    assert true_positives / sum(map(len, predictions)) > 0.9
    assert true_positives / sum(len(expected) for _, expected in examples) > 0.9


def test_masking_replaces_spans_and_preserves_edge_case_rows(spark, tagger):
    pii_text = (
        'ka +4111 1111 1111 1111 lo a@10.0.0.1 mi token = "9f8e7d6c5b4a39281706f5e4" ne'
    )
    docs = with_clashing_columns(
        documents_df(spark, [*edge_case_rows(), (9, pii_text)])
    )
    masked = mask_personal_data(docs.selectExpr("*", "0L AS n_chars"), tagger)
    expected = 'ka +[CARD] lo [EMAIL] mi token = "[SECRET]" ne'
    assert row_multiset(masked.filter("doc_id = 9"), "text", "n_chars") == {
        (expected, len(expected)): 1
    }
    unchanged_rows = row_multiset(masked.filter("n_chars = 0").drop("n_chars"))
    assert unchanged_rows == row_multiset(docs.filter("doc_id IS DISTINCT FROM 9"))
    assert (
        column(find_personal_data(docs.filter("doc_id < 4"), tagger), "spans")
        == [[]] * 4
    )


def test_job_outputs_span_counts_digest_and_list(spark, tmp_path):
    rows = [(1, "é 1.2.3.4@b.example or +49 30 1234567"), (2, None)]
    documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = personal_data_spans(spark, str(tmp_path))
    expected_spans = "email:2:19,ip:2:9,phone:23:37"
    assert collect_by_key(result, *result.columns) == {
        1: (
            1,
            1,
            0,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        2: (0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    }


def test_tagger_trains_on_empty_corpus(spark):
    docs = documents_df(spark, [])
    assert find_personal_data(docs, train_tagger(docs, examples=50)).isEmpty()

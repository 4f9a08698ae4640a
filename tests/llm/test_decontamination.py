from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventwarden.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    longest_common_subsequence,
)
from eventwarden.llm.latent_index import (
    TERMS,
    Passages,
    compute_idf,
    right_singular_vectors,
)
from tests.comparing import row_multiset, collect_by_key
from tests.llm.corpora import (
    documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)


def benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_matches_dynamic_programming_reference(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, left_token in enumerate(left):
        for j, right_token in enumerate(right):
            match_length = lengths[i, j] + (left_token == right_token)
            skip_length = max(lengths[i, j + 1], lengths[i + 1, j])
            lengths[i + 1, j + 1] = max(match_length, skip_length)
    assert longest_common_subsequence(left, right) == lengths[-1, -1]


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 6, (400, 1)) * 30 + rng.integers(1, 31, (400, 32))
    rows = [(row.astype(np.int32).tobytes(), 1.0) for row in terms]
    passages_df = table(spark, rows, terms=pa.binary(), weight=pa.float64())
    singular_vectors = right_singular_vectors(
        passages_df, np.arange(1, 181), np.ones(TERMS, np.float32), 6
    )
    matrix = np.array([np.bincount(row, minlength=181)[1:] for row in terms], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.svdvals(matrix)[:6]
    assert np.linalg.norm(matrix @ singular_vectors, axis=0) == pytest.approx(
        expected, rel=1e-3
    )


def test_idf_is_computed_over_all_passages(spark):
    idf = compute_idf(documents_df(spark, enumerate(["a a b", "A", "c"] * 5)))
    terms = Passages.of(pa.array(["a b z"])).terms()[0, :3]
    assert idf[terms] == pytest.approx(1 + np.log(16 / np.array([11, 6, 1])))


@pytest.mark.parametrize(
    "search",
    [
        LeakSettings(),
        LeakSettings(rank=24, block_bytes=20_000),
        LeakSettings(fit_documents=6),
    ],
    ids=["default", "small", "fitted on few"],
)
def test_retrieval_has_high_recall_and_no_false_positives(spark, search):
    rng = Random(1)
    items = [random_text(rng, rng.randint(15, 70)) for _ in range(200)]
    leaked = [
        replace_random_words(rng, item, rng.randint(0, item.count(" ") // 4))
        for item in items[:150]
    ]
    texts = [
        f"{random_text(rng, rng.randrange(40))} {passage} {random_text(rng, 9)}"
        for passage in leaked
    ]
    texts += [random_text(rng, 70) for _ in range(150)]
    expected = {
        (doc_id, item_id)
        for doc_id, doc_words in enumerate(map(str.split, texts))
        for item_id, item_words in enumerate(map(str.split, items))
        if longest_common_subsequence(item_words, doc_words)
        >= search.copy_lcs * len(item_words)
    }
    docs_df = documents_df(spark, enumerate(texts))
    leaks_df = find_leaks(docs_df, benchmark_df(spark, enumerate(items)), search)
    actual = set(row_multiset(leaks_df, "doc_id", "item_id"))
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_excerpt_detection_matches_brute_force_at_every_offset(spark):
    def extract_ngrams(words):
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    rng = Random(4)
    items = [
        random_text(rng, length).split()
        for length in (13, 32, 33, 48, 64, 65, 100, 130)
    ]
    items.append(items[-1][50:70] + random_text(rng, 30).split())
    texts = [
        "",
        " ".join(items[4][:6]),
        " ".join(items[4][6:13]),
        " ".join(items[4][26:38]),
    ]
    for excerpt in sorted(set().union(*map(extract_ngrams, items))):
        prefix, suffix = (random_text(rng, rng.randrange(50)) for _ in range(2))
        texts.append(f"{prefix} {' '.join(excerpt)} {suffix}")
    expected = {
        (doc_id, item_id): 1
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if extract_ngrams(item) & extract_ngrams(text.split())
    }
    docs_df = documents_df(spark, enumerate(texts))
    leaks_df = find_leaks(docs_df, benchmark_df(spark, enumerate(map(" ".join, items))))
    actual = row_multiset(
        leaks_df.filter("cosine BETWEEN -1 AND 1"), "doc_id", "item_id"
    )
    assert len(actual) == len(expected)
    assert actual == expected


def test_finds_short_copy_of_common_words_among_rare_words(spark):
    item = "ka lo mi ne su té ra vo"
    rare_words = " ".join(f"x{i}" for i in range(40))
    texts = [f"{rare_words} {item} {rare_words}"] + [
        " ".join(reversed(item.split()))
    ] * 200
    leaks_df = find_leaks(
        documents_df(spark, enumerate(texts)), benchmark_df(spark, [(1, item)])
    )
    assert collect_by_key(leaks_df, "doc_id", "kind") == {0: "copy"}


def test_index_blocks_share_a_corpus_scan_up_to_pass_bytes(spark):
    rng = Random(3)
    items = [random_text(rng, 40) for _ in range(3)]
    docs_df = documents_df(
        spark, enumerate(f"{random_text(rng, 50)} {item}" for item in items)
    )
    for pass_bytes, expected_passes in ((LeakSettings.pass_bytes, 1), (1, 3)):
        leak_settings = LeakSettings(block_bytes=1, pass_bytes=pass_bytes)
        leaks_df = find_leaks(
            docs_df, benchmark_df(spark, enumerate(items)), leak_settings
        )
        assert collect_by_key(leaks_df, "doc_id", "item_id") == {0: 0, 1: 1, 2: 2}
        assert (
            len({file.rpartition("/")[0] for file in leaks_df.inputFiles()})
            == expected_passes
        )


def test_classifies_copies_paraphrases_and_excerpts(spark):
    question = (
        "Which narrow river flows through the old harbour town of Velmora before it reaches the "
        "northern sea, passing seven stone bridges, two mills and one ruined abbey on its long way?"
    )
    paraphrase = (
        "One ruined abbey, two mills and seven stone bridges: on its way to the northern sea, this "
        "narrow river flows through Velmora, the old harbour town, before it reaches the coast."
    )
    passages = [
        question.upper().replace(" ", "!! "),
        f"{paraphrase} It is the Ostrel.",
        f"{paraphrase} Nobody knows its name.",
        " ".join(question.split()[:15]),
        "Velmora is an old harbour town on the Ostrel.",
    ]
    rng = Random(2)
    texts = [
        f"{random_text(rng, 500)} {passage} {random_text(rng, 500)}"
        for passage in passages
    ]
    items_df = benchmark_df(spark, [(7, question)]).selectExpr(
        "*", "'the Ostrel' AS solution"
    )
    leaks_df = find_leaks(
        documents_df(spark, enumerate(texts)), items_df, answer_column="solution"
    )
    assert collect_by_key(leaks_df, "doc_id", "kind") == {
        0: "copy",
        1: "paraphrase",
        3: "excerpt",
    }


def test_short_question_leak_requires_verbatim_match_and_answer(spark):
    # The questions and answers are synthetic test data.
    rng = Random(6)
    motto = random_text(rng, 60)
    rows = [
        (1, "Which river crosses Velmora?", "the Ostrel"),
        (2, "Motto?", motto),
        (3, "Who founded Velmora?", None),
        (4, None, "the Ostrel"),
    ]
    leaked = [
        (1, "WHICH river crosses Velmora? The Ostrel!"),
        (1, "Which river crosses Velmora? The correct answer is: the Ostrel."),
        (2, f"Q: Motto? A: {motto}"),
    ] * 32
    clean = [
        "Which river crosses Velmora? Nobody knows.",
        "Which road crosses Velmora? The Ostrel.",
        f"Which river crosses Velmora? {random_text(rng, 20)} the Ostrel",
        "Who founded Velmora? Who founded Velmora?",
    ]
    passages = enumerate([passage for _, passage in leaked] + clean)
    texts = [
        f"{random_text(rng, offset)} {passage} {random_text(rng, 40)}"
        for offset, passage in passages
    ]
    items_df = table(
        spark, rows, item_id=pa.int64(), text=pa.string(), solution=pa.string()
    )
    leaks_df = find_leaks(
        documents_df(spark, enumerate(texts)), items_df, answer_column="solution"
    )
    expected = {
        (doc_id, item_id, "copy", True): 1 for doc_id, (item_id, _) in enumerate(leaked)
    }
    assert row_multiset(leaks_df, "doc_id", "item_id", "kind", "has_answer") == expected


def test_handles_edge_case_rows_and_finds_leak_at_end_of_long_document(spark):
    docs_df = with_clashing_columns(documents_df(spark, edge_case_rows()))
    suffix = " ".join(dict(edge_case_rows())[5].split()[-30:])
    items_df = benchmark_df(
        spark, [(1, suffix), (1, suffix), (2, None), (3, ""), (None, "ka lo")]
    )
    leaks_df = find_leaks(docs_df, with_clashing_columns(items_df))
    flagged_df = flag_contaminated(docs_df, leaks_df)
    assert row_multiset(flagged_df.filter("contaminated"), "doc_id", "item_ids") == {
        (5, (1,)): 1
    }
    assert flagged_df.count() == docs_df.count()
    assert row_multiset(drop_contaminated(docs_df, leaks_df)) == row_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 5")
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    rows = [(1, random_text(Random(1), 30))]
    assert find_leaks(documents_df(spark, []), benchmark_df(spark, rows)).isEmpty()
    assert find_leaks(documents_df(spark, rows), benchmark_df(spark, [])).isEmpty()

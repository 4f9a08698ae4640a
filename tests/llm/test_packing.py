import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventwarden.llm.jobs import TOKENIZER_FILE, packing_manifest
from eventwarden.llm.packing import (
    HarmonicPacker,
    Piece,
    pack_documents,
    pack_sequences,
)
from tests.comparing import row_multiset
from tests.llm.corpora import (
    documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.fixture
def tokenizers():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def pack_lengths(lengths, capacity=4096, num_classes=32, max_slack=0.02):
    pieces = (
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return list(HarmonicPacker(capacity, num_classes, max_slack).pack(pieces))


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 150)),
    st.integers(1, 64),
    st.integers(1, 9),
    st.floats(0, 1),
)
def test_bins_respect_size_class_and_each_token_is_packed_once(
    lengths, capacity, num_classes, max_slack
):
    ids_by_doc = defaultdict(list)
    for size_class, pieces in pack_lengths(lengths, capacity, num_classes, max_slack):
        assert 0 < sum(len(piece.ids) for piece in pieces) <= capacity
        if size_class < min(num_classes, capacity):
            assert len(pieces) == size_class
            assert all(0 < len(piece.ids) <= capacity / size_class for piece in pieces)
        for piece in pieces:
            assert piece.ids[0] == piece.start
            ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert [sorted(ids_by_doc[doc_id]) for doc_id in range(len(lengths))] == [
        [*range(n)] for n in lengths
    ]


def test_unlimited_slack_groups_documents_by_size_class_without_splitting():
    bins = pack_lengths([60, 34, 26, 50, 33, 30], capacity=100, max_slack=1)
    lengths = [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in bins
    ]
    assert lengths == [(1, [60]), (2, [34, 50]), (3, [26, 33, 30])]


@pytest.mark.parametrize("count", [5, 3000])
def test_padding_overhead_is_low(count):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, count).astype(int) + 1
    tokens_per_bin = [
        sum(len(piece.ids) for piece in pieces) for _, pieces in pack_lengths(lengths)
    ]
    assert (
        sum(tokens_per_bin)
        / sum(n if n.bit_count() == 1 else 4096 for n in tokens_per_bin)
        > 0.995
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packed_pieces_reconstruct_document_token_ids(spark, tokenizers, name):
    rng = Random(1)
    fragments = [
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "it",
        "'s",
        "É",
        "\u0301",
        "Σ",
        "12",
        "?!",
        "~",
    ]
    fragments += ["<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [random_text(rng, rng.randrange(400)) for _ in range(100)]
    tokenizer_path = os.path.join(tokenizers, name)
    docs_df = documents_df(spark, enumerate(texts))
    rows = pack_documents(
        docs_df, tokenizer_path, end_id=2, capacity=128, classes=8
    ).collect()

    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(ids_by_doc[row.doc_id])
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            sequence_lengths[row.sequence_id],
            len(ids_by_doc[row.doc_id]),
        )
        sequence_lengths[row.sequence_id] += row.length
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }
    assert max(sequence_lengths.values()) == 128


def test_sequences_concatenate_pieces_in_order_and_append_padding(spark, tokenizers):
    rng = Random(2)
    tokenizer_path = os.path.join(tokenizers, TOKENIZER_FILE)
    rows = edge_case_rows() + [
        (100 + n, random_text(rng, rng.randrange(900))) for n in range(200)
    ]
    docs_df = with_clashing_columns(documents_df(spark, rows))
    pack_options = {"end_id": 2, "capacity": 500}
    pieces_by_sequence = defaultdict(list)
    for piece in (
        pack_documents(docs_df, tokenizer_path, **pack_options)
        .orderBy("offset")
        .collect()
    ):
        pieces_by_sequence[piece.sequence_id].append(piece)

    expected = Counter()
    for sequence_id, pieces in pieces_by_sequence.items():
        ids = b"".join(piece.ids for piece in pieces)
        pad_length = (
            0
            if len(ids) // 4 in [2**power for power in range(9)]
            else 500 - len(ids) // 4
        )
        piece_metadata = zip(
            *((piece.doc_id, piece.start, piece.length) for piece in pieces)
        )
        expected[sequence_id, ids + b"\7\0\0\0" * pad_length, *piece_metadata] += 1
    assert (
        row_multiset(pack_sequences(docs_df, tokenizer_path, pad_id=7, **pack_options))
        == expected
    )
    assert pack_sequences(
        documents_df(spark, []), tokenizer_path, pad_id=7, **pack_options
    ).isEmpty()


def test_packs_all_edge_case_rows(spark, tokenizers):
    manifest_df = packing_manifest(
        with_clashing_columns(documents_df(spark, edge_case_rows())), tokenizers
    )
    first_pieces = row_multiset(manifest_df.filter("start = 0"), "doc_id", "ids_crc32")
    assert first_pieces.total() == len(edge_case_rows())
    assert all(
        first_pieces[doc_id, zlib.crc32(b"\2\0\0\0")] == 1 for doc_id in (1, 2, 3)
    )
    assert packing_manifest(documents_df(spark, []), tokenizers).isEmpty()

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventwarden.llm.arrays import pack, slice_by_bytes, unpack_integers
from eventwarden.llm.words import Words, fold_case

TEXTS = st.lists(st.text("ab \n\t\x0b\x1c\0é\xa0𝔘", max_size=60), max_size=6)


def decode_words(words: Words) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert decode_words(words) == [
        word for text_words in expected for word in text_words
    ]
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, decode_words(words))))
        == len(set(hashes))
        == len(set(decode_words(words)))
    )


def test_long_word_hashes_depend_on_chunk_order():
    a, b = "a" * 8, "b" * 8
    hashes = Words.of(pa.array([f"{a}{b}{a} {a}{a}{b} {b}{a}{a}"])).hashes()
    assert len(set(hashes)) == 3


def test_punctuation_and_case_can_be_ignored():
    texts = fold_case(pa.array(["«GROSSE» Straße—it’s_2。ÉTÉ\xa0x"]))
    expected = ["grosse", "strasse", "it", "s", "2", "été", "x"]
    assert decode_words(Words.of(texts, split_at_punctuation=True)) == expected


def test_windows_do_not_cross_text_boundaries():
    words = Words.of(pa.array(["a b c", "", "b", "b c"]))
    starts, window_hashes = words.windows(words.hashes(), 2)
    assert starts.tolist() == [0, 1, 4]
    assert window_hashes[1] == window_hashes[2] != window_hashes[0]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_integer_packing_round_trips(values):
    assert unpack_integers(pack(np.array(values, np.int64))).tolist() == values


def test_slices_cover_all_rows_and_split_on_row_boundaries():
    texts = pa.array(["x" * 25, None, "abc", "abcd", "x"])
    assert [
        (batch.start, batch.stop) for batch in slice_by_bytes(texts, max_bytes=10)
    ] == [
        (0, 1),
        (1, 3),
        (3, 5),
    ]

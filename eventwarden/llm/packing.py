"""Packing tokenised documents into training sequences by the Harmonic algorithm."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from eventwarden.llm.arrays import Batches, counts_to_offsets, map_batches
from eventwarden.llm.corpus import select_id_and_text

TOKEN_ID_DTYPE = np.dtype("<u4")
SEQUENCES_PER_WORKER = 1 << 32
WORD_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 256
WORD_MARKER = " ~ "
SEQUENCES_PER_BATCH = 256

# Tells tokenizers that drop white space and never look across it from the others.
SPACING_PROBE = " It's  two\twords,\n\nor 12 3 ?! \u0301e é \r\n"

PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("size_class", pa.int32()),
    ]
)

SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Piece:
    """Consecutive ids of one document, after its first ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece | None]:
        """The first ``length`` ids, and the rest if there is any."""
        if len(self.ids) <= length:
            return self, None
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


Bin = tuple[int, list[Piece]]


class HarmonicPacker:
    """One worker's open bins (Lee and Lee, 1985). Memory is one bin per class.

    A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is of class ``k``, and
    a bin of that class closes with exactly ``k`` pieces. A piece that would leave more than
    ``max_slack`` of its slot empty is cut to fill a slot of the next class exactly, and the rest
    of it is placed in turn. The last class takes all shorter pieces and lays them end to end.
    """

    def __init__(self, capacity: int, classes: int, max_slack: float) -> None:
        self.capacity = capacity
        self.max_slack = max_slack
        self.last_class = min(classes, capacity)
        self.open_bins: dict[int, list[Piece]] = defaultdict(list)
        self.loose: list[Piece] = []
        self.loose_tokens = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[Bin]:
        """Every bin with its class.

        Bins left unfinished go to the last class, whose remainder is cut into powers of two,
        lengths that need no padding.
        """
        for document in documents:
            yield from self._place(document)
        for unfinished in self.open_bins.values():
            for piece in unfinished:
                yield from self._lay(piece)
        while self.loose_tokens:
            yield self._take(1 << (self.loose_tokens.bit_length() - 1))

    def _place(self, piece: Piece | None) -> Iterator[Bin]:
        while piece:
            size_class = max(self.capacity // len(piece.ids), 1)
            if len(piece.ids) * size_class < (1 - self.max_slack) * self.capacity:
                size_class += 1
            if size_class >= self.last_class:
                yield from self._lay(piece)
                return
            head, piece = piece.cut(self.capacity // size_class)
            self.open_bins[size_class].append(head)
            if len(self.open_bins[size_class]) == size_class:
                yield size_class, self.open_bins.pop(size_class)

    def _lay(self, piece: Piece) -> Iterator[Bin]:
        self.loose.append(piece)
        self.loose_tokens += len(piece.ids)
        while self.loose_tokens >= self.capacity:
            yield self._take(self.capacity)

    def _take(self, room: int) -> Bin:
        self.loose_tokens -= room
        taken = []
        while room:
            head, rest = self.loose.pop(0).cut(room)
            taken.append(head)
            room -= len(head.ids)
            if rest:
                self.loose.insert(0, rest)
        return self.last_class, taken


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    return (_encode(tokenizer, text.as_py()) for text in texts)


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    """The list of ids of each word.

    One call with a marker after each word is fastest. If a word has the marker's id too, the ends
    cannot be told, and each word gets a call of its own.
    """
    marker = _encode(tokenizer, WORD_MARKER)
    marked = _encode(tokenizer, WORD_MARKER.join([*words, ""]))
    ends = np.flatnonzero(np.isin(marked, marker))
    if len(marker) == 1 and len(ends) == len(words):
        lengths = np.diff(ends, prepend=-1) - 1
        return pa.ListArray.from_arrays(
            counts_to_offsets(lengths), np.delete(marked, ends)
        )
    return pa.array([_encode(tokenizer, word) for word in words], pa.list_(pa.uint32()))


class WordTokenCache:
    """Tokenises each distinct word once, and puts texts together from the results.

    The table starts afresh when it has outgrown ``WORD_TABLE_BYTES``.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        rows = self._rows_of(words.dictionary)[words.indices.to_numpy()]
        for start, end in pairwise(split.offsets.to_pylist()):
            yield self.ids.take(rows[start:end]).values.to_numpy()

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        if self.words.nbytes + self.ids.nbytes > WORD_CACHE_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        places = pc.index_in(self.words, distinct_words)
        rows = np.full(len(distinct_words), -1)
        rows[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid())
        new = distinct_words.filter(rows < 0)
        rows[rows < 0] = len(self.words) + np.arange(len(new))
        calls = batched(new.to_numpy(False), WORDS_PER_CALL)
        encoded = [_encode_words(self.tokenizer, some) for some in calls]
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, *encoded])
        return rows


def _tokenize_documents(
    batches: Batches, tokenizer: Tokenizer, end_id: int
) -> Iterator[Piece]:
    by_word = WordTokenCache(tokenizer).encode
    whole = partial(_encode_texts, tokenizer)
    probe = pa.array([SPACING_PROBE])
    end = np.array([end_id], TOKEN_ID_DTYPE)
    encode = by_word if np.array_equal(*by_word(probe), *whole(probe)) else whole
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate((ids, end)))


def _piece_rows(numbered_bins: Iterable[tuple[int, Bin]]) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in numbered_bins:
        offset = 0
        for piece in pieces:
            content = piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes()
            yield *content, piece.doc_tokens, sequence_id, offset, size_class
            offset += len(piece.ids)


def _sequence_rows(
    numbered_bins: Iterable[tuple[int, Bin]], capacity: int, pad_id: int
) -> Iterator[tuple]:
    for sequence_id, (_, pieces) in numbered_bins:
        ids = np.concatenate([piece.ids for piece in pieces])
        if len(ids).bit_count() > 1:
            ids = np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
        places = ((piece.doc_id, piece.start, len(piece.ids)) for piece in pieces)
        yield sequence_id, ids.tobytes(), *zip(*places, strict=True)


def _pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    shape: tuple[int, int, float],
    rows_of: Callable[[Iterable[tuple[int, Bin]]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    capacity, classes, max_slack = shape
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be positive")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Batches) -> Batches:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        packer = HarmonicPacker(capacity, classes, max_slack)
        bins = packer.pack(_tokenize_documents(batches, tokenizer, end_id))
        first_id = TaskContext.get().partitionId() * SEQUENCES_PER_WORKER
        for some in batched(enumerate(bins, first_id), SEQUENCES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows_of(some), strict=True)), schema=schema)

    ordered = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return map_batches(ordered, pack_partition, from_arrow_schema(schema))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 4096,
    classes: int = 32,
    max_slack: float = 0.02,
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them; one row of ``PIECES`` per piece.

    ``ids`` holds little-endian unsigned 32-bit ids, which lie at ``offset`` in their sequence and
    at ``start`` in their document. Each partition is packed on its own, so nothing is shuffled,
    and in the order of its ids, so a repeated task gives the same rows. ``max_slack`` trades
    padding against cuts: at 1, no document is cut just to fill its slot.

    A null or empty text is just ``end_id``. Every row is packed, also with a null or repeated
    id. Other columns are ignored, and an empty table gives no pieces.
    """
    return _pack(
        docs,
        tokenizer_file,
        end_id,
        (capacity, classes, max_slack),
        _piece_rows,
        PIECE_SCHEMA,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    pad_id: int,
    capacity: int = 4096,
    classes: int = 32,
    max_slack: float = 0.02,
) -> DataFrame:
    """The packing of ``pack_documents`` as a trainer reads it; a row of ``SEQUENCES`` per sequence.

    ``ids`` is padded to the capacity, unless its length is a power of two. The three lists
    describe the pieces in their order, from which attention masks and positions follow. Nothing
    is shuffled, and odd rows are treated as there.
    """
    rows_of = partial(_sequence_rows, capacity=capacity, pad_id=pad_id)
    return _pack(
        docs,
        tokenizer_file,
        end_id,
        (capacity, classes, max_slack),
        rows_of,
        SEQUENCE_SCHEMA,
    )

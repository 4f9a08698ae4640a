"""Detect and mask personal data (PII) in documents without a shuffle."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import make_text_udf
from eventwarden.llm.corpus import bounded_sample, select_id_and_text
from eventwarden.llm.entity_examples import generate_synthetic_examples
from eventwarden.llm.entity_tagger import EntityTagger
from eventwarden.llm.spans import Span, find_pattern_spans

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def train_tagger(
    docs: DataFrame, examples: int = 1500, example_chars: int = 200
) -> EntityTagger:
    """Train a tagger for names, addresses and secrets without manual labels.

    Synthetic entities are inserted into excerpts of at most ``examples`` documents, so the corpus
    text provides the negative examples. If you have labels, call ``EntityTagger.fit`` instead.
    """
    excerpts = select_id_and_text(docs).withColumn(
        "text", F.substring("text", 1, example_chars)
    )
    background_texts = [
        row.text for row in bounded_sample(excerpts, examples).collect()
    ]
    return EntityTagger.fit(generate_synthetic_examples(background_texts, examples))


def _detect_spans(
    texts: pa.Array, tagger: EntityTagger
) -> Iterator[tuple[str, list[Span]]]:
    for text, entities in zip(texts.to_pylist(), tagger.tag(texts), strict=True):
        spans = find_pattern_spans(text)
        starts = [span.start for span in spans]
        max_ends = [0, *accumulate((span.end for span in spans), max)]
        spans += [
            span
            for span in entities
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        yield text, sorted(spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``) for each row.

    Spans use code point offsets and are sorted by start. Pattern matches are always included, and
    tagger entities are added only if they overlap no pattern match. A null or empty text has no
    spans. Null and duplicate ids get no special handling, and other columns are ignored.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_spans(texts, tagger)], SPANS_TYPE
        )

    spans_udf = make_text_udf(
        find_spans, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select("doc_id", spans_udf("text").alias("spans"))


def mask_personal_data(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. A null text stays null. If an ``n_chars``
    column is present, it is updated where the text changed. All other columns are unchanged.
    """

    def mask(texts: pa.Array) -> pa.Array:
        masked_texts = [
            _mask_spans(*result) if result[1] else None
            for result in _detect_spans(texts, tagger)
        ]
        return pa.array(masked_texts, pa.string())

    masked = make_text_udf(mask, "string")("text")
    updates = {"text": F.coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        length = F.length(masked).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates)

"""Licence detection by hashing normalised text, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.llm.corpus import select_id_and_text
from eventwarden.llm.known_licenses import known_digests, known_texts
from eventwarden.operators.keyed import broadcast_if_small, lookup

# Maps spelling variants that do not change a licence's meaning to their canonical form.
SPELLING_VARIANTS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "favour": "favor",
    "judgement": "judgment",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
    "merchantibility": "merchantability",
    "owner": "holder",
    "https": "http",
    "&": "and",
}

COMMENT_MARKER = r"[ \t#*/;!<>%-]*+"
# A line of the licence body may start with "copyright", so require a symbol, year or placeholder.
COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)[ \t]*+[0-9]{4}).*+"
)
RIGHTS_RESERVED = rf"(?:\s*+{COMMENT_MARKER}all rights reserved[. \t]*+$)?"
LIST_MARKER = r"(?:[0-9]{1,2}[.)]|\(?[a-z0-9]\))(?=[ \t]++\p{L})"
IGNORED_TEXT_PATTERN = (
    rf"(?md)^{COMMENT_MARKER}(?:{COPYRIGHT_LINE}{RIGHTS_RESERVED}|{LIST_MARKER})"
)


def normalize_license_text(text: Column | str) -> Column:
    """Lowercase the text, standardise its spelling, and keep only letters, digits and newlines.

    Also removes copyright lines and list markers. Comment markers are stripped as punctuation.
    """
    normalized = F.regexp_replace(
        F.lower(F.replace(text, F.lit("\r"))), IGNORED_TEXT_PATTERN, ""
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalized, r"[^\p{L}\p{N}\n]++", "")


def _digest(lines: Column | str) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def license_digests(texts_df: DataFrame) -> DataFrame:
    """Hash each licence's normalised ``text`` and return ``license_id`` and ``digest``.

    Texts that are null or blank after normalisation are skipped.
    """
    normalized_df = texts_df.select(
        "license_id", normalize_license_text("text").alias("lines")
    )
    non_blank_df = normalized_df.filter(F.col("lines").rlike(r"[^\n]"))
    return non_blank_df.select("license_id", _digest("lines").alias("digest"))


def read_licenses(spark: SparkSession, license_dir: str) -> DataFrame:
    """Compute digests for a directory of ``<license_id>.txt`` files, such as the SPDX list."""
    files_df = spark.read.text(license_dir, wholetext=True)
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    license_id = F.regexp_replace(file_name, r"\.txt$", "").alias("license_id")
    return license_digests(files_df.select(license_id, F.col("value").alias("text")))


def _pairs_to_dataframe(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    rows_json = json.dumps(
        [{"license_id": license_id, column: value} for license_id, value in pairs]
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<license_id: string, {column}: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license_id`` and ``digest`` rows. Union with your own to extend them."""
    text_digests_df = license_digests(_pairs_to_dataframe(spark, known_texts(), "text"))
    return text_digests_df.union(_pairs_to_dataframe(spark, known_digests(), "digest"))


def scan_licenses(docs_df: DataFrame, licenses_df: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licence digests.

    ``licenses_df`` has ``license_id`` and ``digest``; if ids share a digest, the smallest is used.
    Returns ``doc_id``, the full text's ``digest``, the ``license_id`` of any full-text match, and
    a sorted ``licenses`` array. The array holds only the full-text match if there is one, since a
    licence may quote notices that do not apply to it, and otherwise the paragraph and line matches.
    Matching is exact after normalisation, so a single changed word prevents a match.

    Null text is treated as empty and matches nothing. Rows are deduplicated by id (null-safe) and
    normalised text. Licence rows containing a null are skipped. Other columns are ignored.
    """
    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n")).otherwise(
        F.array()
    )
    segments = F.concat(
        F.array(F.lit(None).cast("string")), paragraphs, F.split(lines, "\n")
    )
    is_full_text = F.col("part").isNull()
    segments_df = (
        select_id_and_text(docs_df)
        .select("doc_id", normalize_license_text("text").alias("lines"))
        .select("doc_id", "lines", _digest(lines).alias("entire"))
        .select("doc_id", "entire", F.explode_outer(segments).alias("part"))
        .withColumns(
            {"is_entire": is_full_text, "digest": F.coalesce(_digest("part"), "entire")}
        )
    )
    lookup_df = licenses_df.groupBy("digest").agg(
        F.min("license_id").alias("license_id")
    )
    full_text_match = F.max(F.when(F.col("is_entire"), F.col("license_id")))
    all_matches = F.sort_array(F.collect_set("license_id"))
    licenses = F.when(full_text_match.isNull(), all_matches).otherwise(
        F.array(full_text_match)
    )
    return (
        lookup(segments_df, broadcast_if_small(lookup_df), ["digest"])
        .filter(F.col("is_entire") | F.col("license_id").isNotNull())
        .groupBy("doc_id", F.col("entire").alias("digest"))
        .agg(full_text_match.alias("license_id"), licenses.alias("licenses"))
    )

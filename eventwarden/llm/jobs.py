"""Jobs that run the corpus operators on a source directory with production settings.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.llm.corpus import join_ids, read_table
from eventwarden.llm.cross_entropy import cross_entropy_difference
from eventwarden.llm.decontamination import find_leaks, flag_contaminated
from eventwarden.llm.fixity import MerkleForest, locate_corruption
from eventwarden.llm.licenses import common_licenses, read_licenses, scan_licenses
from eventwarden.llm.main_text import main_texts
from eventwarden.llm.near_duplicates import near_duplicate_classes
from eventwarden.llm.packing import pack_documents, pack_sequences
from eventwarden.llm.personal_data import find_personal_data, train_tagger
from eventwarden.llm.quality import evaluate_quality, learn_quality_rules
from eventwarden.llm.spans import PATTERN_KINDS
from eventwarden.llm.urls import UrlRule, evaluate_urls
from eventwarden.llm.warc import hash_records, read_archives

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count per fixed pattern.

    ``base_sha256`` hashes only the pattern-matched spans, so that two runs can be compared
    even if their taggers differ.
    """
    docs_df = read_table(spark, source, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(docs_df, train_tagger(docs_df)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def target_likeness(spark: SparkSession, source: str) -> DataFrame:
    """Score documents by cross-entropy difference against those labelled good and non-toxic."""
    good_labels_df = read_table(spark, source, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    target_df = good_labels_df.select("doc_id", F.lit(True).alias("is_good")).distinct()
    docs_df = read_table(spark, source, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        join_ids(docs_df, target_df, "left"), F.col("is_good")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and list the matching items."""
    docs_df = read_table(spark, source, "documents")
    return flag_contaminated(
        docs_df, find_leaks(docs_df, read_table(spark, source, "benchmark"))
    )


def document_licenses(
    spark: SparkSession, source: str, *, texts: str | None = None
) -> DataFrame:
    """Detect the well-known licences that each document matches in full or declares.

    ``texts`` is an optional directory of additional licences, each named ``<license_id>.txt``.
    """
    licenses_df = common_licenses(spark)
    if texts:
        licenses_df = licenses_df.union(read_licenses(spark, texts))
    return scan_licenses(read_table(spark, source, "documents"), licenses_df)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against the fixed quality rules and those learned from the labels."""
    docs_df = read_table(spark, source, "documents")
    return evaluate_quality(
        docs_df, learn_quality_rules(docs_df, read_table(spark, source, "labels"))
    )


def audit_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Locate corrupt web archive records, given a mapping of replica name to directory."""
    forest = MerkleForest.of(hash_records(read_archives(spark, replica_dirs)))
    return locate_corruption(forest, list(replica_dirs))


def archive_fixity(
    spark: SparkSession, source: str, *, mirrors: Sequence[str]
) -> DataFrame:
    """Locate corrupt web archive records in the source directory and its mirrors."""
    return audit_replicas(spark, {path: path for path in (source, *mirrors)})


def page_verdicts(
    spark: SparkSession,
    source: str,
    *,
    listed: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each page against rules such as ``example.org/shop/`` and URL list text files."""
    rules = [UrlRule.parse("block", pattern) for pattern in block]
    rules += [UrlRule.parse("allow", pattern) for pattern in allow]
    urls_df = spark.read.text(listed).select(F.trim("value").alias("url"))
    return evaluate_urls(read_table(spark, source, "pages"), urls_df, rules)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_texts(read_table(spark, source, "pages"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, source, "documents"))


def packing_manifest(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the 4096-token sequences and its token ids' CRC-32.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    chunks_df = pack_documents(
        docs_df, os.path.join(directory, TOKENIZER_FILE), end_id=END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_table(spark, source, "documents"))


def training_sequences(
    spark: SparkSession,
    source: str,
    *,
    tokenizer_file: str,
    end_id: int,
    pad_id: int,
    capacity: int = 4096,
) -> DataFrame:
    """Pack all documents into padded sequences of token ids."""
    docs_df = read_table(spark, source, "documents")
    return pack_sequences(
        docs_df, tokenizer_file, end_id=end_id, pad_id=pad_id, capacity=capacity
    )

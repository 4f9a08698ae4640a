"""Corruption-tolerant parsing of WARC archives into hashed records."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventwarden.llm.arrays import Batches, map_batches
from eventwarden.operators.keyed import union_by_name
from eventwarden.sources.filesystem import resolve_path

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + GZIP_MAGIC)
HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)++\r\n")
CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
RECORD_ID = re.compile(rb"\nWARC-Record-ID:[ \t]*([^\r\n]*)", re.IGNORECASE)
RECORD_END = b"\r\n\r\n"

INFLATE_CHUNK_BYTES = 1 << 13
RECORDS_PER_BATCH = 10_000

RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "digest": pa.binary(),
    }
)


def _parse_plain_record(content: memoryview, start: int) -> tuple[int | None, bytes]:
    """Return an uncompressed record's end offset (``None`` if malformed) and header."""
    if not (header := HEADER.match(content, start)):
        return None, b""
    length = CONTENT_LENGTH.search(header[0])
    end = header.end() + int(length[1]) + len(RECORD_END) if length else 0
    is_complete = length and content[end - len(RECORD_END) : end] == RECORD_END
    return end if is_complete else None, header[0]


def _parse_gzip_member(content: memoryview, start: int) -> tuple[int | None, bytes]:
    """Return a gzipped record's end offset (``None`` if malformed) and header.

    Decompresses in chunks to avoid holding the full record in memory.
    """
    decompressor = zlib.decompressobj(wbits=31)
    first_chunk = b""
    position = start
    try:
        while not decompressor.eof and position < len(content):
            chunk = content[position : position + INFLATE_CHUNK_BYTES]
            decompressed = decompressor.decompress(chunk)
            first_chunk, position = first_chunk or decompressed, position + len(chunk)
    except zlib.error:
        return None, b""
    header = HEADER.match(first_chunk)
    end = position - len(decompressor.unused_data) if decompressor.eof else None
    return end, header[0] if header else b""


def split_records(content: memoryview) -> Iterator[tuple[int, int, str | None]]:
    """Yield the start, end and id of each plain or gzipped record, covering every byte once.

    An unparseable range extends to the next candidate record start. An empty archive yields a
    single empty range so that it can be distinguished from a missing archive.
    """
    start = 0
    while True:
        parse = (
            _parse_gzip_member
            if content[start : start + 3] == GZIP_MAGIC
            else _parse_plain_record
        )
        end, header = parse(content, start)
        if end is None:
            next_record = RECORD_START.search(content, start + 1)
            end = next_record.start() if next_record else len(content)
        record_id = RECORD_ID.search(header)
        yield start, end, record_id[1].decode(errors="replace") if record_id else None
        if (start := end) == len(content):
            return


def read_archives(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read each replica's folder recursively as ``replica``, ``archive`` and ``content``.

    ``archive`` is the file's path relative to the folder. A task holds one file in memory at a
    time, and Spark rejects files over 2 GB; the WARC specification recommends 1 GB.
    """

    def read_replica(replica: str, folder: str) -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        prefix = resolve_path(spark, folder)[1].toString().rstrip("/") + "/"
        archive = F.substr("path", F.lit(len(prefix) + 1)).alias("archive")
        return files.select(F.lit(replica).alias("replica"), archive, "content")

    return union_by_name(
        read_replica(replica, folder) for replica, folder in folders.items()
    )


def hash_records(archives: DataFrame) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per record, with the SHA-256 of its stored bytes.

    Null content is treated as empty. Rows with a null replica or archive name are dropped.
    """

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for replica, archive, raw_content in zip(*batch.columns, strict=True):
                archive_key = replica.as_py(), archive.as_py()
                content = memoryview(raw_content.as_buffer() or b"").cast("B")
                for start, end, record_id in split_records(content):
                    digest = hashlib.sha256(content[start:end]).digest()
                    yield *archive_key, start, end - start, record_id, digest

    def hash_batches(batches: Batches) -> Batches:
        for rows in batched(iter_rows(batches), RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=RECORD_SCHEMA)

    valid_df = archives.select("replica", "archive", "content").dropna(
        subset=["replica", "archive"]
    )
    return map_batches(valid_df, hash_batches, from_arrow_schema(RECORD_SCHEMA))

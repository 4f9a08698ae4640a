"""Fixity tests using synthetic, deliberately corrupted WARC archives."""

import gzip
from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventwarden.llm.fixity import MerkleForest, locate_corruption
from eventwarden.llm.jobs import audit_replicas
from eventwarden.llm.warc import hash_records, split_records
from tests.comparing import row_multiset
from tests.llm.corpora import table, with_clashing_columns

REPLICAS = ("a", "b", "c")


def warc_record(record_id: int, body: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{record_id}>\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def flip_bit(content: bytes, position: int) -> bytes:
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


def build_forest(spark, rows, **forest_options) -> MerkleForest:
    archives_df = table(
        spark, rows, replica=pa.string(), archive=pa.string(), content=pa.binary()
    )
    return MerkleForest.of(
        hash_records(with_clashing_columns(archives_df)), **forest_options
    )


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_splits_records_by_length_regardless_of_payload(stored):
    bodies = [b"", warc_record(9, b"nested"), Random(1).randbytes(50_000), b"\r\n\r\n"]
    records = [
        stored(warc_record(record_id, body)) for record_id, body in enumerate(bodies)
    ]
    ends = list(accumulate(map(len, records)))
    expected = list(
        zip([0, *ends], ends, (f"<urn:{record_id}>" for record_id in range(4)))
    )
    assert list(split_records(memoryview(b"".join(records)))) == expected


@settings(database=None, deadline=None)
@given(st.integers(0, 199), st.sampled_from([bytes, gzip.compress]))
def test_splitting_corrupted_archive_covers_all_bytes_and_recovers_last_record(
    position, encode
):
    content = b"".join(
        encode(warc_record(record_id, b"text " * 9)) for record_id in range(9)
    )
    starts, ends, ids = zip(*split_records(memoryview(flip_bit(content, position))))
    assert (0, *ends) == (*starts, len(content))
    assert ids[-1] == "<urn:8>"


def test_merkle_traversal_matches_brute_force_and_prunes_most_records(spark):
    rng = Random(2)
    original = b"".join(
        warc_record(n, rng.randbytes(rng.randrange(300))) for n in range(400)
    )
    rows = [
        (replica, f"{archive}.warc", original)
        for replica in REPLICAS
        for archive in range(4)
    ]
    for row_index in (0, 5, 10):
        replica, archive, content = rows[row_index]
        for position in rng.sample(range(len(original)), 4):
            content = flip_bit(content, position)
        rows[row_index] = replica, archive, content[: -500 if row_index == 5 else None]

    def index_by_offset(content: bytes) -> dict:
        return {
            start: content[start:end]
            for start, end, _ in split_records(memoryview(content))
        }

    expected = {
        (replica, archive, offset)
        for replica, archive, content in rows
        for offset, _ in index_by_offset(content).items()
        ^ index_by_offset(original).items()
    }
    forest = build_forest(spark, rows, range_bytes=1024, fan_in=4)
    actual = row_multiset(
        locate_corruption(forest, REPLICAS), "replica", "archive", "offset"
    )
    assert actual == Counter(expected)
    assert forest.suspect_records(REPLICAS).count() < 0.06 * forest.levels[0].count()
    assert sorted(row_multiset(forest.roots(), "root").values()) == [1, 1, 1, 9]


def test_distinguishes_displaced_records_from_corrupted_records(spark):
    records = [
        warc_record(record_id, b"text " * (9 + record_id % 2)) for record_id in range(9)
    ]
    changes = {
        "grown": [warc_record(3, b"text " * 20)],
        "lost": [],
        "added": [warc_record(77, b"text"), records[3]],
    }
    rows = [
        (replica, archive, b"".join(records)) for replica in "ab" for archive in changes
    ]
    rows += [
        ("c", archive, b"".join(records[:3] + replacement + records[4:]))
        for archive, replacement in changes.items()
    ]
    findings_df = locate_corruption(
        build_forest(spark, rows, range_bytes=256, fan_in=2), REPLICAS
    )

    offsets = [0, *accumulate(map(len, records))]
    expected = [("grown", 3, 3, "altered"), ("lost", 3, 3, "missing")]
    expected += [("added", 3, 77, "unexpected"), ("added", 3, 3, "displaced")]
    expected += [
        (archive, i, i, "displaced") for archive in changes for i in range(4, 9)
    ]
    assert row_multiset(
        findings_df, "replica", "archive", "offset", "record_id", "finding"
    ) == Counter(
        ("c", archive, offsets[index], f"<urn:{record_id}>", finding)
        for archive, index, record_id, finding in expected
    )


def test_matches_files_across_replicas_by_relative_path(spark, tmp_path):
    first, second = (
        gzip.compress(warc_record(record_id, b"text " * 50)) for record_id in (1, 2)
    )
    files_by_replica = {
        "a": {"day 1/x.warc.gz": first + second, "y.warc.gz": first},
        "b": {
            "day 1/x.warc.gz": first + flip_bit(second, 40),
            "y.warc.gz": first + second,
        },
        "c": {"day 1/x.warc.gz": first + second},
    }
    for replica, files in files_by_replica.items():
        for relative_path, content in files.items():
            path = tmp_path / f"site {replica}" / relative_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
    replica_dirs = {replica: str(tmp_path / f"site {replica}") for replica in REPLICAS}
    columns = ("replica", "archive", "offset", "record_id", "finding")
    assert set(row_multiset(audit_replicas(spark, replica_dirs), *columns)) == {
        ("b", "day 1/x.warc.gz", len(first), "<urn:2>", "altered"),
        ("b", "y.warc.gz", len(first), "<urn:2>", "unexpected"),
        ("c", "y.warc.gz", 0, "<urn:1>", "missing"),
    }
    del replica_dirs["c"]
    assert row_multiset(audit_replicas(spark, replica_dirs), "finding") == {
        ("disputed",): 4
    }


def test_edge_case_archives_have_no_findings_when_replicas_match(spark):
    large_record = warc_record(1, b"x" * 3_000_000)
    rows = [(replica, "long", large_record) for replica in (*REPLICAS, "a")]
    rows += [("a", "void", None), ("b", "void", b""), ("c", "void", b"")]
    rows += [(None, "long", b"?"), ("a", None, b"?"), ("unlisted", "long", b"?")]
    assert locate_corruption(build_forest(spark, rows), REPLICAS).isEmpty()
    assert locate_corruption(build_forest(spark, []), REPLICAS).isEmpty()

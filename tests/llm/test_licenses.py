import textwrap
from pathlib import Path

import pyarrow as pa
import pyspark
import pytest

from eventwarden.llm.known_licenses import MIT, LICENSE_TEXTS, known_digests
from eventwarden.llm.licenses import (
    common_licenses,
    license_digests,
    read_licenses,
    scan_licenses,
)
from tests.comparing import row_multiset, collect_by_key
from tests.llm.corpora import (
    documents_df,
    executed_plan,
    edge_case_rows,
    table,
    with_clashing_columns,
)


def scan_texts(spark, texts, *columns):
    result_df = scan_licenses(
        documents_df(spark, enumerate(texts)), common_licenses(spark)
    )
    results_by_id = collect_by_key(result_df, "doc_id", *columns)
    return {text: results_by_id[doc_id] for doc_id, text in enumerate(texts)}


def test_license_matching_ignores_formatting_but_rejects_modified_terms(spark):
    bsd = LICENSE_TEXTS["BSD-3-Clause"][1]
    expected = {text: license_id for license_id, (_, text) in LICENSE_TEXTS.items()} | {
        f"MIT License\r\n\r\nCopyright (c) 2021-2024 Isolde Vantreek\r\n{MIT}": "MIT",
        textwrap.indent(textwrap.fill(MIT.upper(), 30), " * "): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"): "MIT",
        f"# © 1999 Jo\n# All rights reserved.\n{bsd.replace('HOLDER', 'OWNER')}": "BSD-3-Clause",
        bsd.replace("\n1.", "\n*")
        .replace("\n2.", "\n(b)")
        .replace("\n3.", "\nc)"): "BSD-3-Clause",
        bsd.replace("above copyright", "above\ncopyright"): "BSD-3-Clause",
        MIT.replace("without restriction", "with restriction"): None,
        MIT + "It shall be used for good.": None,
    }
    assert scan_texts(spark, expected, "license_id") == expected


def test_notices_match_whole_lines_or_paragraphs(spark):
    expected = {
        "ka\nReleased under the MIT licence\nlo\n// SPDX-License-Identifier: ISC": [
            "ISC",
            "MIT",
        ],
        "ka\n\nThis work is licensed under the GNU General\nPublic License, version 3.": [
            "GPL-3.0-only"
        ],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This was never released under the MIT License.": [],
    }
    assert scan_texts(spark, expected, "licenses") == expected


def test_known_digests_match_published_license_texts(spark):
    texts = {path.read_text() for path in Path("/usr/share/common-licenses").glob("*")}
    if not texts:
        pytest.skip("this system ships no licence texts")
    texts |= {
        "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]) for text in texts
    }
    commented_texts = [textwrap.indent(text.upper(), "// ") for text in texts]
    results = scan_texts(
        spark, commented_texts, "license_id", "digest", "licenses"
    ).values()
    assert {row[:2] for row in results} >= set(known_digests())
    assert all(
        list(licenses) == [license_id]
        for license_id, _, licenses in results
        if license_id
    )


def test_detects_license_headers_in_source_files(spark):
    lgpl_source = """/* This library is free software: you can redistribute it and/or
        * modify it under the terms of the GNU Lesser General Public Licence as published by the
        * Free Software Foundation, either version 2.1 of the Licence, or (at your option) any
        * later version.
        */
        int main();"""
    expected = {
        Path(pyspark.__file__).read_text(): ["Apache-2.0"],
        lgpl_source: ["LGPL-2.1-or-later"],
        lgpl_source.replace("2.1", "9"): [],
    }
    assert scan_texts(spark, expected, "licenses") == expected


def test_license_directory_extends_known_licenses(spark, tmp_path):
    for filename, text in {
        "Own 1+.txt": "Use it\nas you like.",
        "Blank.txt": "",
    }.items():
        (tmp_path / filename).write_text(text)
    licenses_df = common_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    result_df = scan_licenses(
        documents_df(spark, enumerate(["USE IT AS YOU LIKE", MIT, ""])), licenses_df
    )
    assert collect_by_key(result_df, "doc_id", "license_id") == {
        0: "Own 1+",
        1: "MIT",
        2: None,
    }


def test_handles_edge_case_rows_and_licenses_without_python_udfs(spark):
    custom_licenses = [
        ("B", "ß 𝔘"),
        ("B", "𝔘 ß"),
        ("A", "𝔘, ß!"),
        ("C", "..."),
        ("D", None),
        (None, "x"),
    ]
    licenses_df = license_digests(
        table(spark, custom_licenses, license_id=pa.string(), text=pa.string())
    )
    result_df = scan_licenses(
        with_clashing_columns(documents_df(spark, edge_case_rows())), licenses_df
    )
    expected = {doc_id: None for doc_id, _ in edge_case_rows()} | {-7: "A"}
    assert collect_by_key(result_df, "doc_id", "license_id") == expected
    assert len(row_multiset(result_df.filter("doc_id IN (1, 2, 3)"), "digest")) == 1
    assert "Python" not in executed_plan(result_df) and "HashJoin" in executed_plan(
        result_df
    )
    assert scan_licenses(documents_df(spark, []), licenses_df.limit(0)).isEmpty()

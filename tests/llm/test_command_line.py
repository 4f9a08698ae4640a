import pytest

from eventwarden.cli import main
from eventwarden.llm.__main__ import JOBS
from tests.comparing import row_multiset, collect_by_key
from tests.llm.corpora import pages_df


@pytest.fixture
def run_command(spark, output):
    def run(command: str):
        main(f"{command} --save {output} --show 0".split(), JOBS)
        return spark.read.parquet(output)

    return run


def test_page_verdicts_applies_inline_rules_and_blocklist_file(
    spark, tmp_path, run_command
):
    urls = ["a.example/x", "a.example/y", "b.example/shop/1", "b.example/shop/free/1"]
    rows = [(page_id, f"https://{url}", "") for page_id, url in enumerate(urls)]
    pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "list.txt").write_text(" http://WWW.a.example/x/\n\n")
    verdicts_df = run_command(
        f"page_verdicts --source {tmp_path} --listed {tmp_path}/list.txt "
        "--block B.example --allow b.example/shop/free/"
    )
    assert collect_by_key(verdicts_df, "page_id", "verdict") == {
        0: "block",
        1: "allow",
        2: "block",
        3: "allow",
    }


def test_archive_fixity_detects_corrupted_mirror(tmp_path, run_command):
    # Write a synthetic record, deliberately corrupted in one mirror.
    for replica, body in {"a": "text", "b": "text", "c": "next"}.items():
        (tmp_path / replica).mkdir()
        content = f"WARC/1.1\r\nContent-Length: 4\r\n\r\n{body}\r\n\r\n"
        (tmp_path / replica / "x.warc").write_bytes(content.encode())
    mirrors = f"{tmp_path}/b {tmp_path}/c"
    findings_df = run_command(
        f"archive_fixity --source {tmp_path}/a --mirrors {mirrors}"
    )
    assert row_multiset(findings_df, "replica", "finding") == {
        (f"{tmp_path}/c", "altered"): 1
    }


def test_options_without_defaults_are_required(capsys):
    with pytest.raises(SystemExit):
        main(["training_sequences", "--source", "in"], JOBS)
    assert "required: --tokenizer-file, --end-id, --pad-id" in capsys.readouterr().err

import pytest

from eventwarden.cli import build_parser, list_jobs, main
from eventwarden.sources.shards import Shards
from tests.building import YESTERDAY, event, write_tables
from tests.comparing import column


def test_runs_job_from_command_line(spark, tmp_path, output, capsys):
    source = write_tables(tmp_path, app_events=[event("step_done")])
    save_path = tmp_path / "saved"
    main(
        f"validation_suite --source {source} --output {output} --run-date 2026-03-20 "
        f"--save {save_path}".split()
    )
    assert "CHECK_03_NAMING_COMPLIANCE" in capsys.readouterr().out
    for path in (f"{output}/alert_history/run_date=2026-03-20", str(save_path)):
        assert column(spark.read.parquet(path), "event_name") == ["step_done"]


def test_options_are_parsed_by_their_declared_types():
    arguments = "conversion_facts_upsert --source in --output out --loads ..2026-03-15 2026-03-15"
    options = build_parser().parse_args(arguments.split())
    assert options.loads == [Shards(last=YESTERDAY), Shards(YESTERDAY, YESTERDAY)]


def test_scheduled_job_requires_run_date_and_output(capsys):
    with pytest.raises(SystemExit):
        main(["funnel_report", "--source", "in"])
    assert "required: --output, --run-date" in capsys.readouterr().err


def test_help_lists_every_job():
    assert set(list_jobs()) <= set(build_parser().format_help().split())

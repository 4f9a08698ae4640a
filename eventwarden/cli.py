"""Command-line interface: ``python -m eventwarden JOB --source FOLDER [options]``.

Options are generated from each job's keyword-only parameters to stay in sync with the library.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from eventwarden.plans import (
    admission,
    facts,
    funnels,
    lifecycle,
    live,
    monitoring,
    privacy,
    reconciliation,
    releases,
    rules,
    scorecards,
    staging,
    taxonomy,
    validation,
    volume,
)
from eventwarden.session import build_session
from eventwarden.sources.scratch import scratch_scope
from eventwarden.sources.shards import PLATFORM_SETTING, Shards

Job = Callable[..., DataFrame]

JOB_MODULES = (
    monitoring,
    staging,
    admission,
    validation,
    rules,
    taxonomy,
    volume,
    funnels,
    facts,
    reconciliation,
    releases,
    privacy,
    scorecards,
    lifecycle,
    live,
)

PARSERS: dict[type, Callable[[str], Any]] = {
    date: date.fromisoformat,
    Shards: Shards.parse,
}


def list_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(
    command: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    if isinstance(hint, UnionType):
        hint = get_args(hint)[0]
    is_list = get_origin(hint) is Sequence
    value_type = get_args(hint)[0] if is_list else hint
    # A scheduled run must not default to a fixed date or to scratch space.
    required = (
        hint is date
        or name in ("output", "loads")
        or default is inspect.Parameter.empty
    )
    command.add_argument(
        f"--{name.replace('_', '-')}",
        type=PARSERS.get(value_type, value_type),
        nargs="*" if is_list else None,
        required=required,
        default=argparse.SUPPRESS,
        help="required" if required else f"default: {default}",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the app event jobs."""
    parser = argparse.ArgumentParser(
        prog="eventwarden", description="Run a job on Spark."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or list_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--source", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--platform-column", help="such as device.operating_system"
        )
        hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name != "platform_column"
            ):
                _add_option(
                    command, parameter.name, hints[parameter.name], parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, print the first rows of its result and remove its scratch space."""
    jobs = jobs or list_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, source, save_path, show_rows = map(
        options.pop, ("job", "source", "save", "show")
    )
    spark = build_session(f"eventwarden {name}")
    if platform_column := options.pop("platform_column"):
        spark.conf.set(PLATFORM_SETTING, platform_column)
    with scratch_scope(spark):
        result = jobs[name](spark, source, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.schema(result.schema).parquet(save_path)
        if show_rows:
            result.show(show_rows, truncate=False)

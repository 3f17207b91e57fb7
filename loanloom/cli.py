"""Run loan reporting jobs, data quality checks and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from loanloom.catalog import all_queries
from loanloom.commands import COMMANDS
from loanloom.errors import CheckError, InputError, SetupError
from loanloom.plans.legacy import run_legacy_job
from loanloom.plans.paths import JobOptions, LegacyPaths, ReportingPaths
from loanloom.plans.recovery import rebuild_report
from loanloom.plans.reporting import run_reporting_job
from loanloom.runtime.session import build_session
from loanloom.runtime.workspace import discard_working_folders

_JOBS = {
    "report": (run_reporting_job, ReportingPaths),
    "rebuild-report": (rebuild_report, ReportingPaths),
    "legacy-report": (run_legacy_job, LegacyPaths),
}
_OPTION_HELP = {
    "source_code": "the source tag in the report's last column",
    "legacy_decimals": "write Parquet decimals as old Hive readers expect them",
    "name": "the table's name in the catalog",
    "store": "a new folder for the model, summary or quarantine that the query makes",
    "rows_per_file": "the most rows in one file",
    "max_files": "the most files per delivery",
    "every": "keep running and look for files at this interval, such as '5 minutes'",
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: str | int | bool
) -> None:
    type_kwargs = (
        {"action": "store_true"} if default is False else {"type": type(default)}
    )
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help=_OPTION_HELP[name], **type_kwargs)


def _add_job(parser: argparse.ArgumentParser, job: Callable, paths_type: type) -> None:
    def run_job(spark: SparkSession, **kwargs: str | int | bool | None) -> str:
        options = JobOptions(
            **{field.name: kwargs.pop(field.name) for field in fields(JobOptions)}
        )
        return f"rows written: {job(spark, paths_type(**kwargs), options)}"

    for path_field in fields(paths_type):
        parser.add_argument(path_field.name)
    _add_option(parser, "source_code", JobOptions.source_code)
    _add_option(parser, "legacy_decimals", JobOptions.legacy_decimals)
    parser.add_argument(
        "--files", type=int, help="files per output; by default one per task"
    )
    parser.add_argument(
        "--tasks", type=int, help="first deal the extract out to so many tasks"
    )
    parser.set_defaults(run=run_job)


def _add_command(parser: argparse.ArgumentParser, command: Callable) -> None:
    _spark_param, *params = inspect.signature(command).parameters.values()
    for param in params:
        if param.kind is param.KEYWORD_ONLY:
            _add_option(parser, param.name, param.default)
        else:
            arg_type = param.annotation
            parser.add_argument(
                param.name, type=date.fromisoformat if arg_type is date else arg_type
            )
    parser.set_defaults(run=command)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    parser.add_argument("--hive", action="store_true", help="attach the Hive metastore")
    parser.add_argument(
        "--keep-work", action="store_true", help="keep the working folders"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, paths_type) in _JOBS.items():
        _add_job(
            subparsers.add_parser(name, help=_get_docstring_summary(job)),
            job,
            paths_type,
        )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command(
            subparsers.add_parser(name, help=_get_docstring_summary(command)), command
        )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On an input, setup or check error, print it and exit with status 1."""
    args = vars(build_parser().parse_args(argv))
    command, hive, keep_work = (
        args.pop(name) for name in ("command", "hive", "keep_work")
    )
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler = args.pop("run")
    spark = build_session(f"loanloom {command}", hive=hive)
    try:
        print(handler(spark, **args))
    except (CheckError, InputError, SetupError) as error:
        raise SystemExit(f"loanloom: {error}") from error
    finally:
        if not keep_work:
            discard_working_folders(spark)

"""Command-line interface: ``python -m martlet <job> --source <folder> [--output <folder>] [options]``.

Options are generated from each job's keyword arguments, so the CLI stays in sync with the code.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from martlet.config import MartConfig
from martlet.plans.catalog import JOBS, Job
from martlet.session import build_session
from martlet.sources.scratch import transient
from martlet.sources.table import publish
from martlet.streaming.runner import TriggerConfig

_MAX_DISPLAY_CHARS = 200


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] = JOBS) -> None:
    """Run one of ``jobs``, optionally save its result, and print the first rows."""
    args = vars(_build_parser(jobs).parse_args(argv))
    job_name, save_path, num_rows, conf = (
        args.pop(key) for key in ("job", "save", "show", "conf")
    )
    spark = build_session(
        f"martlet {job_name}", dict(setting.split("=", 1) for setting in conf)
    )
    with transient(spark):
        result = jobs[job_name](spark, **args)
        if save_path:
            result = publish(result, save_path)
        display_cols = (
            result[col].cast("string").substr(1, _MAX_DISPLAY_CHARS).alias(col)
            for col in result.columns
        )
        result.select(*display_cols).show(num_rows, truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martlet", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="the source tables' folder, or catalog:<namespace>",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the returned rows as a table here"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "output":
        parser.add_argument(
            flag,
            required=True,
            metavar="FOLDER",
            help="folder for the tables that the job keeps",
        )
    elif isinstance(default, MartConfig):
        help_text = "JSON file that overrides labels and business rules"
        parser.add_argument(
            flag,
            type=MartConfig.from_file,
            default=default,
            metavar="FILE",
            help=help_text,
        )
    elif isinstance(default, TriggerConfig):
        help_text = "keep running with a batch at this interval, such as '5 minutes' (default: catch up and stop)"
        parser.add_argument(
            "--every",
            dest=name,
            type=TriggerConfig,
            default=default,
            metavar="INTERVAL",
            help=help_text,
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    else:
        arg_type = {date: date.fromisoformat, type(None): str}.get(
            type(default), type(default)
        )
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )

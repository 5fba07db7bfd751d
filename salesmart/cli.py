"""Run any job from the command line.

Each job is a subcommand. Required parameters become positional arguments, optional parameters
become options, and the job's docstring becomes the help text.
"""

from __future__ import annotations

import inspect
import json
import logging
import textwrap
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Any

from salesmart.jobs import JOBS, JOBS_BY_SUBJECT, Job
from salesmart.session import build_session
from salesmart.sources.database import Database
from salesmart.sources.tables import Location

_PARAMETER_HELP = {
    "folder": "a folder of <table>.parquet data sets, with the exports as source_records.parquet",
    "location": "staged tables: a folder of Parquet data sets, a staging area, or a database file",
    "source": "a folder of exports: <yyyy-MM-dd>/<table>.csv files, or source_records.parquet",
    "database": "a database file: JSON with a JDBC url and its properties",
    "seed": "the staged tables that a new staging area starts from",
    "staging": "the folder of the staging area",
    "output": "the folder of the published CSV outputs",
    "warehouse": "the folder of the warehouse tables",
    "target": "the folder in which the job keeps its tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then show or save its result. Exceptions propagate to the caller."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result_df = JOBS[job_name](build_session(f"salesmart {job_name}"), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="salesmart",
        epilog=_format_job_list(),
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            epilog="Optional folders default to scratch space that lasts until the job ends.",
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_job_arguments(command, job)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=100, help="rows to print"
        )
    return parser


def read_database_file(path: str) -> Database:
    """Load a ``Database`` from a JSON config file, which keeps passwords off the command line."""
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(
            f"{path} does not describe a database: {error}"
        ) from error


def _location(text: str) -> Location:
    return read_database_file(text) if text.endswith(".json") else text


def _add_job_arguments(parser: ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        default_help = f"by default {parameter.default}" if parameter.default else None
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, help=_PARAMETER_HELP.get(parameter.name), **options
            )
        else:
            flag = "--" + parameter.name.replace("_", "-")
            help_text = _PARAMETER_HELP.get(parameter.name, default_help)
            parser.add_argument(flag, default=SUPPRESS, help=help_text, **options)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    if annotation == Sequence[str]:
        return {"nargs": "+"}
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        Database: read_database_file,
        Location: _location,
        Location | None: _location,
    }
    return {"type": converters.get(annotation, str)}


def _format_job_list() -> str:
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += ["", f"{subject}:"]
        for job in jobs:
            summary = inspect.getdoc(job).splitlines()[0]
            lines += [f"  {job.__name__}", textwrap.indent(summary, " " * 6)]
    return "\n".join(lines)

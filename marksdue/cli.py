"""CLI entry point: ``marksdue <job> <data_dir> [options]``. Job parameters become options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from marksdue.catalog import Job, jobs, get_job_summary
from marksdue.errors import ConfigurationError, MarksDueError
from marksdue.filesystem import FileSystem
from marksdue.session import build_session

OPTION_HELP = {
    "out": "the folder that the job writes to and resumes from",
    "snapshot": "the date of the export, as yyyy-MM-dd",
    "roster_month": "the month of the roster, as yyyy-MM",
    "folders": "read exports from <folders>/[<site id>/]<yyyy-MM-dd>/ and not from their table",
    "roster_folders": "read rosters from <roster_folders>/[<site id>/] and not from their table",
    "file_format": "parquet, csv or xlsx",
    "gate": "fail if the run of this snapshot date does not pass the check",
    "idle_days": "how many days without a class or a mark suggest that a teacher has left",
    "extension": "the extension of the four expected files",
    "export_name": "the name that the four exports are downloaded under, without its extension",
    "name_header": "the header under which the rosters list the teachers",
    "date_format": "how the exports write dates if not as yyyy-MM-dd, such as 'd MMM yyyy'",
    "date_formats": "the date formats to choose from, separated by |",
    "source": "csv or workbook",
    "hide_every_days": "learn from the sessions of one day in so many",
    "lookback_days": "the age in days up to which the summary counts a class",
    "every": "keep running, and look for new files every so many seconds",
    "threshold": "the least similarity of a pair, from 0 to 1",
    "seed": "another seed draws another sample",
    "area": "an area as the roster names it",
    "bucket": "a table of the area report",
}
# Always enabled on the CLI: a failed check must fail both manual and scheduled runs.
_FORCED_OPTIONS = {"strict": True, "header_gate": True}


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="marksdue", description="Backlog reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=get_job_summary(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param)
        subparser.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job and show or save its result. Return exit code 1 on a user-fixable error."""
    options = vars(build_parser(offered or jobs()).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marksdue").setLevel(logging.INFO)
    try:
        _run(**options)
    except MarksDueError as error:
        print(f"marksdue: {error}", file=sys.stderr)
        return 1
    return 0


def _run(job: Job, save: str | None, **options) -> None:
    spark = build_session()
    if save is None:
        job(spark, **options).show(truncate=40)
    elif FileSystem(spark, save).exists(save):
        raise ConfigurationError(f"{save} exists already")
    else:
        job(spark, **options).write.parquet(save)


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    name, default = param.name, param.default
    if name in _FORCED_OPTIONS:
        subparser.set_defaults(**{name: _FORCED_OPTIONS[name]})
        return
    # CLI runs must not default to a temporary directory or to the dates of an earlier run.
    required = name == "out" or (
        name in ("snapshot", "roster_month") and default is not None
    )
    param_type, *_ = get_args(param.annotation) or [param.annotation]
    help_suffix = "" if required or default is None else f" (default: {default})"
    subparser.add_argument(
        "--" + name.replace("_", "-"),
        type=date.fromisoformat if param_type is date else param_type,
        default=default,
        required=required,
        help=OPTION_HELP.get(name, "") + help_suffix,
    )

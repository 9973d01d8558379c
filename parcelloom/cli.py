"""Command-line interface with one subcommand per job and one option per keyword-only argument."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from parcelloom.jobs import Job, get_all_jobs
from parcelloom.session import build_session
from parcelloom.sources.sinks import write_parquet

# Command-line arguments are visible to other users, so secrets are only read from the environment.
_EXCLUDED_OPTIONS = {"secret"}


def day(text: str) -> date:
    """Parse an ISO date or the literal `today`."""
    return date.today() if text == "today" else date.fromisoformat(text)


def _option_type_kwargs(param: inspect.Parameter) -> dict:
    default = param.default
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if param.annotation in (date, date | None):
        return {"type": day, "metavar": "YYYY-MM-DD|today"}
    if isinstance(default, tuple):
        return {"nargs": "+", "type": type(default[0])}
    return {"type": str if default is None else type(default)}


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "parcelloom"
) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs` (all jobs by default). `run_date` defaults to today."""
    parser = argparse.ArgumentParser(
        program, description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or get_all_jobs()).items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder of the input tables, or catalog:<database>"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the returned rows as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and param.name not in _EXCLUDED_OPTIONS:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default="today" if param.name == "run_date" else param.default,
                    help=None if param.default is None else "default: %(default)s",
                    **_option_type_kwargs(param),
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job specified by the parsed `args`."""
    options = dict(vars(args))
    job, output_path, rows_to_show = (
        options.pop(name) for name in ("job", "save", "show")
    )
    result = job(spark, **options)
    if output_path:
        result = write_parquet(result, output_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)


def run_in_new_session(args: argparse.Namespace) -> None:
    """Run the job in a new Spark session and stop the session afterwards."""
    with build_session(f"parcelloom {args.job.__name__}") as spark:
        run(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_in_new_session(build_parser().parse_args(argv))

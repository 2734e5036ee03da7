"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from sluiceway.clock import RunTime
from sluiceway.jobs import JOBS
from sluiceway.plans.delivery.requests import Deployment
from sluiceway.session import build_session
from sluiceway.sinks.delimited import write_delimited
from sluiceway.sources.origins import DatabaseOrigin
from sluiceway.workspace import own_scratch


def deployment(text: str) -> Deployment:
    """Parse an ``ENV/REGION`` argument."""
    env, region = text.split("/")
    return Deployment(env, region)


_CLI_OPTIONS = {
    "run": {
        "type": RunTime.parse,
        "metavar": "TIME",
        "help": "run time, UTC (default: now)",
    },
    "tenants": {
        "nargs": "+",
        "metavar": "FI_ID",
        "help": "only these tenants (default: all)",
    },
    "export_key": {
        "metavar": "KEY",
        "help": "only this key of the catalog (default: all)",
    },
    "deployment": {
        "type": deployment,
        "metavar": "ENV/REGION",
        "help": "for the path templates",
    },
    "since": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "first month to rebuild",
    },
    "vendor": {"metavar": "NAME", "help": "only this vendor (default: both)"},
    "origin": {
        "type": DatabaseOrigin.from_file,
        "metavar": "FILE",
        "help": "read from the databases that this JSON file describes (default: data_dir)",
    },
    "statements": {
        "metavar": "DIR",
        "help": "the folder with the .sql files of the catalog",
    },
    "archive": {"metavar": "PATH", "help": "the archive to work on"},
    "output_dir": {
        "metavar": "PATH",
        "help": "where the job keeps its files or tables",
    },
}
_REQUIRED_OPTIONS = ("archive", "output_dir")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sluiceway", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="the folder with the source tables")
        parameters = list(inspect.signature(job).parameters)[2:]
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                required=parameter in _REQUIRED_OPTIONS,
                default=RunTime.now() if parameter == "run" else argparse.SUPPRESS,
                **_CLI_OPTIONS[parameter],
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "delimited"), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named job, and save its result or show its first rows."""
    arguments = vars(build_parser().parse_args(argv))
    job_name, save_path, file_format = (
        arguments.pop(name) for name in ("job", "save", "format")
    )
    spark = spark or build_session()
    with own_scratch(spark):
        result_df = JOBS[job_name](spark, **arguments)
        if save_path is None:
            result_df.show(truncate=False)
        elif file_format == "delimited":
            write_delimited(result_df, save_path)
        else:
            result_df.write.parquet(save_path)

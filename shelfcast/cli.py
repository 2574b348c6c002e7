"""Run any job from the command line: `python -m shelfcast JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass

from pyspark.sql import DataFrame

from shelfcast.plans import (
    evaluation,
    features,
    ingest,
    insights,
    inspection,
    planning,
    sales,
    serving,
    storage,
    tracing,
    training,
)
from shelfcast.schema import TABLE_SCHEMAS
from shelfcast.session import build_session
from shelfcast.sources.csv_exports import NAMED_EXPORTS
from shelfcast.streaming import documents, orders, responses
from shelfcast.workspace import Workspace

Job = Callable[..., DataFrame]

JOB_MODULES = (
    serving,
    tracing,
    ingest,
    sales,
    features,
    storage,
    inspection,
    evaluation,
    planning,
    insights,
    training,
    responses,
    orders,
    documents,
)
LOCATIONS = [
    *TABLE_SCHEMAS,
    "csv_folder",
    *NAMED_EXPORTS,
    *storage.STORE_EXPORTS.values(),
]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name. A job is a function whose first parameters are `spark` and `inputs`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return a job's optional parameters and their default values."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, getattr(default, field.name))
        return
    is_list = isinstance(default, tuple)
    sample_value = default[0] if is_list else default
    parser.add_argument(
        _format_flag(name),
        type=str if sample_value is None else type(sample_value),
        nargs="+" if is_list else None,
        default=default,
        help="default: %(default)s",
    )


def _option_value(args: argparse.Namespace, name: str, default: object) -> object:
    if is_dataclass(default):
        return type(default)(*(getattr(args, field.name) for field in fields(default)))
    return getattr(args, name)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail sales forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="where to write"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        for option, default in _get_job_defaults(job).items():
            if option != "output":
                _add_option(subparser, option, default)
        inputs = subparser.add_argument_group(
            "inputs", "A table's own location overrides --data."
        )
        inputs.add_argument(
            "--data", metavar="FOLDER", help="holds <table>.parquet for each table"
        )
        for table in LOCATIONS:
            inputs.add_argument(_format_flag(table), metavar="PATH")
    return parser


def _resolve_locations(args: argparse.Namespace) -> dict[str, str]:
    default_tables = TABLE_SCHEMAS if args.data else ()
    overrides = {
        table: getattr(args, table) for table in LOCATIONS if getattr(args, table)
    }
    return {
        table: f"{args.data}/{table}.parquet" for table in default_tables
    } | overrides


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it does not write its own output, publish the result under the job's name."""
    args = build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    inputs = _resolve_locations(args)
    options = {
        name: _option_value(args, name, default)
        for name, default in _get_job_defaults(job).items()
    }
    spark = build_session()
    result = job(spark, inputs, **options)
    if "output" not in options:
        result = Workspace(spark, inputs, args.output).publish(args.job, result)
    if args.show:
        result.show(args.show)

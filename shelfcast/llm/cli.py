"""Run one corpus operator: `python -m shelfcast.llm JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.workspace import Workspace

JOBS = (
    queries.embedding_duplicate_report,
    queries.near_duplicate_report,
    queries.repeated_bytes_report,
    queries.repeated_phrases_report,
    queries.contamination_report,
    queries.language_report,
    queries.quality_report,
    queries.toxicity_report,
    queries.chat_examples,
    queries.packing_report,
)


def add_folder_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the required `--data` and `--output` folder arguments."""
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to write"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output under the job name."""
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Preparing text corpora."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        add_folder_arguments(subparser)
    args = parser.parse_args(argv)
    workspace = Workspace(build_session(), args.data, args.output)
    workspace.publish(args.name, args.job(workspace.spark, args.data))

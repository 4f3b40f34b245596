"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.cli.commands import COMMANDS
from tillwatch.session import build_session
from tillwatch.sources.store import Store


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "tillwatch", description="Fraud scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.add_argument("store", help="the folder that holds the tables")
        for add_options in command.options:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows if it returns a DataFrame."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)

    command = COMMANDS[args.name]
    store = Store(build_session(f"tillwatch {args.name}"), args.store)
    if not (command.may_create_store or store.root.exists()):
        parser.error(f"there is no store at {args.store}")
    result = command.run(store, args)
    if isinstance(result, DataFrame):
        result.show(truncate=60)

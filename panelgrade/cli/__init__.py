"""Command-line interface. Each command opens a Spark session, runs one job and closes the session."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

import panelgrade
from panelgrade.cli import file_commands, table_commands
from panelgrade.cli.commands import Commands
from panelgrade.errors import PanelgradeError
from panelgrade.session import job_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(prog="panelgrade", description=panelgrade.__doc__)
    commands = Commands(parser)
    file_commands.register(commands)
    table_commands.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status. Results go to stdout, progress to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(panelgrade.__name__).setLevel(logging.INFO)
    try:
        with job_session(f"panelgrade {args.command}") as spark:
            args.run(spark, args)
    except PanelgradeError as error:
        print(f"panelgrade {args.command}: {error}", file=sys.stderr)
        return 1
    return 0

"""Helpers for registering subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from panelgrade.models.trainers import PRODUCTION_TRAINERS

type Handler = Callable[[SparkSession, Namespace], None]


class Commands:
    """Subcommand registry. Each command's name and help text are derived from its handler."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(self, run: Handler, **required_paths: str) -> ArgumentParser:
        """Register a subcommand. ``required_paths`` maps required path options to help text."""
        name = run.__name__.replace("_", "-")
        parser = self._parsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run)
        for option, help_text in required_paths.items():
            parser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return parser


def add_model_kind_argument(parser: ArgumentParser) -> None:
    """Add the ``--kind`` option, which selects the model family."""
    parser.add_argument(
        "--kind",
        default="logistic",
        choices=PRODUCTION_TRAINERS,
        help="default: %(default)s",
    )


def add_interval_argument(parser: ArgumentParser) -> None:
    """Add the ``--interval`` option, which keeps a stream running at that trigger interval."""
    parser.add_argument(
        "--interval",
        help="keep running, with a batch this often, such as '1 minute' "
        "(default: process what has arrived and stop)",
    )

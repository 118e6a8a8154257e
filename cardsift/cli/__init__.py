"""Command-line interface: ``python -m cardsift COMMAND``, or ``spark-submit cardsift/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from cardsift.cli import batch, live, modelling, reports
from cardsift.errors import CardsiftError
from cardsift.session import build_session

logger = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardsift", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *batch.COMMANDS,
        *modelling.COMMANDS,
        *live.COMMANDS,
        *reports.COMMANDS,
    ):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a user-actionable error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        args.command.execute(build_session(f"cardsift {args.command.name}"), args)
    except (CardsiftError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0

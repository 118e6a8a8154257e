"""Helpers for declaring CLI commands and their options."""

import argparse
import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardsift.periods import TRAINING_CUTOFF
from cardsift.sources.warehouse import Warehouse

# Maximum number of result rows a command prints. Stored output is never truncated.
MAX_DISPLAY_ROWS = 40


class Option(NamedTuple):
    name: str
    settings: dict[str, Any]


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    return Option(name, {"help": help_text, **kwargs})


def flag_option(name: str, help_text: str) -> Option:
    return option(name, help_text, action="store_true")


def date_option(name: str, help_text: str, default: date) -> Option:
    help_text = f"{help_text} (default: {default})"
    return option(
        name, help_text, type=date.fromisoformat, default=default, metavar="YYYY-MM-DD"
    )


WAREHOUSE_OPTION = option(
    "--warehouse",
    "root folder of the stored tables, models and logs",
    required=True,
    metavar="ROOT",
)
CUTOFF_OPTION = date_option(
    "--cutoff", "models learn from the rows before this day", TRAINING_CUTOFF
)


@dataclass(frozen=True)
class Command:
    """A subcommand that wraps a function of the same name and uses its docstring as the help text.

    The function receives the warehouse if ``WAREHOUSE_OPTION`` is among its options and the SparkSession
    otherwise, then the other options as keyword arguments. Any DataFrame it returns is printed.
    """

    function: Callable[..., DataFrame | None]
    options: tuple[Option, ...] = ()

    @property
    def name(self) -> str:
        return self.function.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        docstring = inspect.getdoc(self.function)
        parser = subparsers.add_parser(
            self.name, help=docstring.splitlines()[0], description=docstring
        )
        for opt in self.options:
            parser.add_argument(opt.name, **opt.settings)
        parser.set_defaults(command=self)

    def execute(self, spark: SparkSession, args: argparse.Namespace) -> None:
        kwargs = {
            name: value for name, value in vars(args).items() if name != "command"
        }
        target = (
            Warehouse(spark, kwargs.pop("warehouse"))
            if WAREHOUSE_OPTION in self.options
            else spark
        )
        if (result_df := self.function(target, **kwargs)) is not None:
            show(result_df)


def command(*options: Option) -> Callable[[Callable[..., DataFrame | None]], Command]:
    return lambda function: Command(function, options)


def show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)

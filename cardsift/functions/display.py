"""Number and timestamp formatting for alert messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    substring_index,
)


def format_currency(amount: Column | str) -> Column:
    """Format as ``$1,234.50``, or ``n/a`` for null. Rounds half up, unlike ``format_number`` alone."""
    return coalesce(concat(lit("$"), format_number(F.round(amount, 2), 2)), lit("n/a"))


def percent(fraction: Column | str) -> Column:
    """Format as ``97.10%``. Rounds before scaling so the multiplication's floating-point error cannot affect ties."""
    return concat(format_number(F.round(fraction, 4) * 100, 2), lit("%"))


def format_timestamp(timestamp_col: str) -> Column:
    """Format as ``2020-10-01 02:30:00``, regardless of the session time zone."""
    return substring_index(col(timestamp_col).cast("string"), ".", 1)

"""Expressions that compare a transaction with its card's spending history."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stddev_samp, when

# Floating-point means vary slightly with summation order; quantizing to about 1e-6 hides the difference.
GRID_POINTS_PER_UNIT = 2**20


def sample_deviation(column: str) -> Column:
    """Return an aggregate expression for the sample standard deviation, exactly 0 when all values are equal.

    Merging partial aggregates leaves a floating-point error near 1e-16 for equal values, and
    dividing by that error would produce a meaningless z-score.
    """
    all_equal = (count(column) > 1) & (F.min(column) == F.max(column))
    return when(all_equal, 0.0).otherwise(stddev_samp(column))


def z_score(value_col: str, mean_col: str, stddev_col: str) -> Column:
    """Return the z-score, or 0 if the standard deviation is 0 or null."""
    return when(
        col(stddev_col) > 0, (col(value_col) - col(mean_col)) / col(stddev_col)
    ).otherwise(0.0)


def is_away_from_home(city_col: str, home_city_col: str) -> Column:
    """Check whether the city differs from the home city; false if either is null."""
    return coalesce(col(city_col) != col(home_city_col), lit(False))


def is_new_maximum(amount_col: str, previous_max_col: str) -> Column:
    """Check whether the amount exceeds the previous maximum. If there is none, any positive amount qualifies."""
    return coalesce(col(amount_col) > coalesce(previous_max_col, lit(0.0)), lit(False))

"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, sqrt, try_divide, when

from cardsift.functions.metrics import sum_or_zero
from cardsift.operators.history import Overall, Preceding, with_history
from cardsift.operators.measures import Sum
from cardsift.sources.scratch import materialize


def describe(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, ``null_count``, ``mean``, ``stddev``, ``min``, ``max`` and percentiles per group.

    Percentile p is the value at position p * (n - 1), interpolated linearly. Spark's built-in exact
    ``percentile`` holds all of a group's values in one task's memory. This instead counts each distinct
    value and uses the cumulative counts to find the two values on either side of each position.
    """
    x = col(column)
    counts = materialize(
        df.groupBy(*keys, column).agg(
            F.count("*").alias("_rows"), F.count(column).alias("_values")
        )
    )
    ranked_df = with_history(
        counts,
        keys,
        [column],
        {
            "_below": Preceding(Sum("_values")),
            "_n": Overall(Sum("_values")),
            "_sum": Overall(Sum(x * col("_values"))),
        },
    )
    count_below = col("_below")
    frequency = col("_values")
    n = col("_n")

    def get_value_at(position: Column) -> Column:
        return F.max(
            when((count_below <= position) & (position < count_below + frequency), x)
        )

    def compute_percentile(p: float) -> Column:
        position = p * (n - 1)
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + F.max(position - floor(position)) * (high - low)

    mean = try_divide("_sum", n)
    count = F.sum(frequency)
    stddev = sqrt(F.sum(frequency * F.pow(x - mean, 2)) / (count - 1))
    return ranked_df.groupBy(*keys).agg(
        sum_or_zero(frequency).alias("value_count"),
        sum_or_zero(col("_rows") - frequency).alias("null_count"),
        F.max(mean).alias("mean"),
        when(count > 1, when(F.min(x) == F.max(x), 0.0).otherwise(stddev)).alias(
            "stddev"
        ),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *(compute_percentile(p).alias(name) for name, p in percentiles.items()),
    )

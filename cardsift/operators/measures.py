"""Mergeable aggregates for ``history.with_history``.

A measure defines how to summarise rows into a partial aggregate, how to combine the partials of many
segments, and how to merge two partials. ``over`` applies the requested window frame to an aggregate
expression, and ``over_group`` applies a frame that spans the whole group.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

Over = Callable[[Column], Column]


class Measure(ABC):
    """A mergeable aggregate of one value per row. Nulls are ignored."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def summarise(self, values: Column, over: Over) -> Column: ...

    def combine(self, partials: Column, over: Over, over_group: Over) -> Column:
        return self.summarise(partials, over)

    @abstractmethod
    def merge(self, left: Column, right: Column) -> Column: ...


class Sum(Measure):
    """The sum of the values, or 0 if there are none."""

    def summarise(self, values: Column, over: Over) -> Column:
        return coalesce(over(F.sum(values)), lit(0))

    def merge(self, left: Column, right: Column) -> Column:
        return left + right


class Count(Sum):
    """The row count, optionally restricted to rows that match a condition."""

    def __init__(self, condition: Column | None = None):
        super().__init__((lit(1) if condition is None else condition).cast("long"))


class Max(Measure):
    def summarise(self, values: Column, over: Over) -> Column:
        return over(F.max(values))

    def merge(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


class Min(Measure):
    def summarise(self, values: Column, over: Over) -> Column:
        return over(F.min(values))

    def merge(self, left: Column, right: Column) -> Column:
        return least(left, right)


class Moments(Measure):
    """A struct of ``n``, ``mean`` and ``squares``, the sum of squared deviations from the mean.

    Partials are merged as in Chan, Golub and LeVeque (1979). A naive sum of squares would suffer
    catastrophic cancellation when the variance is small relative to the mean.
    """

    def summarise(self, values: Column, over: Over) -> Column:
        n = over(count(values))
        return _moments(n, over(avg(values)), over(var_pop(values)) * n)

    def combine(self, partials: Column, over: Over, over_group: Over) -> Column:
        # Shift each mean by the group's first mean to keep the squared terms small.
        shift = over_group(first(partials["mean"], ignorenulls=True))
        offset = partials["mean"] - shift
        n = over(F.sum(partials["n"]))
        mean_offset = try_divide(over(F.sum(partials["n"] * offset)), n)
        sum_squares = over(F.sum(partials["squares"] + partials["n"] * offset * offset))
        return _moments(
            coalesce(n, lit(0)),
            shift + mean_offset,
            sum_squares - n * mean_offset * mean_offset,
        )

    def merge(self, left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        right_weight = right["n"] / n
        sum_squares = (
            left["squares"]
            + right["squares"]
            + delta * delta * left["n"] * right_weight
        )
        merged = _moments(n, left["mean"] + delta * right_weight, sum_squares)
        return when(left["n"] == 0, right).when(right["n"] == 0, left).otherwise(merged)

    @staticmethod
    def sample_deviation(moments_col: str) -> Column:
        """Return the sample standard deviation from a ``Moments`` column, or null for fewer than two values."""
        n = col(moments_col)["n"]
        sum_squares = col(moments_col)["squares"]
        return when(n > 1, sqrt(greatest(sum_squares, lit(0.0)) / (n - 1)))


def _moments(n: Column, mean: Column, sum_squares: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), sum_squares.alias("squares"))

"""Confusion matrix counts and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Confusion matrix cell -> (label, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Metric name -> (numerator, denominator).
METRIC_FORMULAS = {
    "precision_score": ("tp", "tp + fp"),
    "recall_score": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "specificity": ("tn", "tn + fp"),
    "false_positive_rate": ("fp", "fp + tn"),
    "miss_rate": ("fn", "tp + fn"),
}
PRIMARY_METRICS = ("precision_score", "recall_score", "f1_score")

# Decimal places for metrics in reports.
REPORT_DIGITS = 4


def is_binary(column: str) -> Column:
    """Check whether a label or predicted class is 0 or 1. Feeds can also contain nulls and other numbers."""
    return col(column).isin(0, 1)


def confusion_counts(
    label_col: str = "actual_fraud", prediction_col: str = "predicted_fraud"
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``; 0 rather than null on empty input."""
    return [
        expr(
            f"count_if({label_col} = {label} AND {prediction_col} = {prediction})"
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def compute_metric(
    name: str, *, digits: int | None = None, undefined_as_zero: bool = False
) -> Column:
    """Compute a metric in ``METRIC_FORMULAS`` from the confusion counts; by default null if its denominator is 0."""
    numerator, denominator = METRIC_FORMULAS[name]
    value = expr(f"try_divide({numerator}, {denominator})")
    if digits is not None:
        value = F.round(value, digits)
    return coalesce(value, lit(0.0)) if undefined_as_zero else value


def rates(
    *names: str, digits: int | None = None, undefined_as_zero: bool = False
) -> dict[str, Column]:
    """Return metric expressions keyed by name, for ``DataFrame.withColumns``."""
    return {
        name: compute_metric(name, digits=digits, undefined_as_zero=undefined_as_zero)
        for name in names
    }


def metric_rating(metric_col: str) -> Column:
    """Rate a metric as High, Moderate or Low."""
    return (
        when(col(metric_col) > 0.8, "High")
        .when(col(metric_col) > 0.5, "Moderate")
        .otherwise("Low")
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 rather than null if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))

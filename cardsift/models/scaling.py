"""Feature standardization and null imputation, fitted on the training period and saved for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, inline, lit, struct

from cardsift.functions.spending import sample_deviation
from cardsift.models.feature_sets import CATEGORY
from cardsift.operators.history import Preceding, with_history
from cardsift.operators.lookup import lookup
from cardsift.operators.measures import Count
from cardsift.operators.staging import filter_not_null
from cardsift.sources.scratch import materialize


def fit_scales(train_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return one row per feature with the ``mean`` and sample standard ``deviation`` of its non-null values."""
    numeric_df = train_df.select([col(name).cast("double") for name in inputs])
    feature_stats = [
        struct(
            lit(name).alias("input"),
            avg(name).alias("mean"),
            sample_deviation(name).alias("deviation"),
        )
        for name in inputs
    ]
    return numeric_df.agg(array(feature_stats).alias("scales")).select(inline("scales"))


def fit_category_codes(train_df: DataFrame) -> DataFrame:
    """Assign each category a zero-based ``category_code`` in descending order of frequency."""
    counts_df = materialize(
        filter_not_null(train_df, CATEGORY).groupBy(CATEGORY).count()
    )
    ranked_df = with_history(
        counts_df, [], [-col("count"), CATEGORY], {"commoner": Preceding(Count())}
    )
    return ranked_df.select(
        CATEGORY, col("commoner").cast("int").alias("category_code")
    )


def standardize_inputs(scales_df: DataFrame) -> dict[str, Column]:
    """Build a z-score expression for each feature from ``fit_scales``. Nulls and zero-variance features map to 0."""

    def standardize(name: str, mean: float, stddev: float | None) -> Column:
        if not stddev:
            return lit(0.0)
        return coalesce((col(name).cast("double") - mean) / stddev, lit(0.0))

    return {row.input: standardize(*row) for row in scales_df.collect()}


@dataclass(frozen=True)
class InputEncoding:
    """Fitted preprocessing tables from ``fit_scales`` and ``fit_category_codes``."""

    scales: DataFrame
    category_codes: DataFrame

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Add the ``scaled_`` features, ``minutes_missing`` and ``category_code``.

        Null and unseen categories share one code, one above the highest fitted code.
        """
        columns = {
            **{
                f"scaled_{name}": value
                for name, value in standardize_inputs(self.scales).items()
            },
            "minutes_missing": col("minutes_since_last_txn").isNull(),
            "category_code": coalesce(
                "category_code", lit(self.category_codes.count())
            ),
        }
        return lookup(features_df, self.category_codes, [CATEGORY]).withColumns(columns)

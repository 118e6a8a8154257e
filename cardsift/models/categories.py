"""Target encoding of merchant categories, so tree models can split on them at any cardinality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from cardsift.models.feature_sets import CATEGORY, LABEL
from cardsift.operators.lookup import Lookup
from cardsift.sources.scratch import materialize

RISK = "category_risk"
FOLDS = 5
# Pseudo-count of rows at the overall fraud rate added to each category, which shrinks rare categories towards 0.
SMOOTHING_ROWS = 20

_KEY, _FOLD = "_category", "_fold"


class CategoryRisks:
    """Target encoding that maps each category to its smoothed fraud rate minus the overall rate.

    ``table`` must be materialized and have one row per training category, including null. Unseen
    categories get a risk of 0.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        self._risks = Lookup.of_stored(table.select(_category_join_key(), RISK), [_KEY])

    def apply(self, df: DataFrame) -> DataFrame:
        return (
            self._risks.join(df.select("*", _category_join_key()))
            .drop(_KEY)
            .fillna(0.0, [RISK])
        )


def learn_category_risks(labelled: DataFrame) -> tuple[CategoryRisks, DataFrame]:
    """Return the fitted encoding for scoring, and ``labelled`` with a ``RISK`` column for training.

    Training rows are encoded out of fold to prevent target leakage.
    """
    folds_df = labelled.select(
        "*",
        _category_join_key(),
        pmod(xxhash64("transaction_id"), FOLDS).cast("int").alias(_FOLD),
    )
    counts_df = materialize(
        folds_df.groupBy(_KEY, _FOLD).agg(
            count("*").alias("rows"), F.sum(LABEL).alias("frauds")
        )
    )
    fold_totals = (
        counts_df.groupBy(_FOLD)
        .agg(F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"))
        .collect()
    )

    def fraud_rate_excluding(fold: int | None) -> float:
        other_folds = [total for total in fold_totals if total[_FOLD] != fold]
        return sum(total.frauds for total in other_folds) / max(
            sum(total.rows for total in other_folds), 1
        )

    def sum_out_of_fold(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy(_KEY)) - col(count_col)

    prior_rate = lit([fraud_rate_excluding(fold) for fold in range(FOLDS)])[col(_FOLD)]
    out_of_fold_df = counts_df.select(
        _KEY,
        _FOLD,
        _smoothed_risk(sum_out_of_fold("frauds"), sum_out_of_fold("rows"), prior_rate),
    )
    overall_df = counts_df.groupBy(f"{_KEY}.{CATEGORY}").agg(
        _smoothed_risk(F.sum("frauds"), F.sum("rows"), lit(fraud_rate_excluding(None)))
    )
    return CategoryRisks(overall_df), Lookup.of_stored(
        out_of_fold_df, [_KEY, _FOLD]
    ).join(folds_df).drop(_KEY, _FOLD)


def _category_join_key() -> Column:
    """Wrap the category in a struct to make the join null-safe."""
    return struct(CATEGORY).alias(_KEY)


def _smoothed_risk(
    fraud_count: Column, row_count: Column, prior_rate: Column
) -> Column:
    return (
        (fraud_count - row_count * prior_rate) / (row_count + SMOOTHING_ROWS)
    ).alias(RISK)

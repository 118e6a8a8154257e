"""Model evaluation on holdout data."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit

from cardsift.functions.hashing import uniform
from cardsift.functions.metrics import (
    CONFUSION_CELLS,
    PRIMARY_METRICS,
    is_binary,
    rates,
)
from cardsift.functions.risk import DECISION_THRESHOLD
from cardsift.models.classifier import CONCURRENT_FITS, require_both_classes
from cardsift.models.feature_sets import LABEL
from cardsift.operators.ranking import ranking_quality
from cardsift.schemas import PREDICTION_COLUMNS
from cardsift.sources import scratch

FOLDS = 5
HOLDOUT_SEED = 7

_EMPTY_METRICS = {
    **dict.fromkeys(CONFUSION_CELLS, 0),
    **dict.fromkeys(PRIMARY_METRICS, 0.0),
    "auc_roc": None,
    "average_precision": None,
}

Item = TypeVar("Item")
Result = TypeVar("Result")


class Holdout(NamedTuple):
    fit_rows: DataFrame
    held_out: DataFrame
    honest: int
    frauds: int


def split_holdout(train_df: DataFrame) -> Holdout:
    """Hold out a fifth of the transaction IDs by hash, so duplicate rows never leak across the split."""
    fold = floor(uniform(HOLDOUT_SEED, "transaction_id") * FOLDS)
    labelled_df = train_df.filter(is_binary(LABEL))
    fold_counts = labelled_df.groupBy(fold.alias("fold"), LABEL).count().collect()
    legit_count, fraud_count = (
        sum(row["count"] for row in fold_counts if row[LABEL] == label)
        for label in (0, 1)
    )
    require_both_classes(legit_count, fraud_count)
    # With very few frauds, one fold may contain them all. Pick a fold that leaves both classes for training.
    holdout_fold = next(
        k
        for k in range(FOLDS + 1)
        if len({row[LABEL] for row in fold_counts if row.fold != k}) == 2
    )
    return Holdout(
        labelled_df.filter(fold != holdout_fold),
        labelled_df.filter(fold == holdout_fold),
        legit_count,
        fraud_count,
    )


def union_predictions(scored_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the predictions of several models, tagging each row with its ``model_name``."""
    prediction_dfs = [
        df.select(lit(name).alias("model_name"), *PREDICTION_COLUMNS)
        for name, df in scored_by_name.items()
    ]
    return reduce(DataFrame.union, prediction_dfs)


def measure(scored_by_model: Mapping[Item, DataFrame]) -> dict[Item, dict]:
    """Compute each model's confusion matrix, primary metrics, ``auc_roc`` and ``average_precision``."""
    if not scored_by_model:
        return {}
    models = {str(index): model for index, model in enumerate(scored_by_model)}
    predictions_df = union_predictions(
        {name: scored_by_model[model] for name, model in models.items()}
    )
    with scratch.scope(predictions_df.sparkSession):
        metrics_df = ranking_quality(predictions_df, ["model_name"], DECISION_THRESHOLD)
        metric_rows = metrics_df.withColumns(
            rates(*PRIMARY_METRICS, undefined_as_zero=True)
        ).collect()
    metrics_by_name = {
        row.model_name: {name: row[name] for name in _EMPTY_METRICS}
        for row in metric_rows
    }
    return {
        model: metrics_by_name.get(name, _EMPTY_METRICS)
        for name, model in models.items()
    }


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_FITS,
) -> list[Result]:
    """Run independent fits in a thread pool and return the results in the order of ``items``."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

"""Model comparison over a single predictions table with a ``model_name`` column."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    nullif,
    pandas_udf,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from cardsift.functions.metrics import (
    CONFUSION_CELLS,
    PRIMARY_METRICS,
    REPORT_DIGITS,
    compute_metric,
    rates,
)
from cardsift.operators.evaluation import (
    confusion_matrix,
    labelled_predictions,
    threshold_sweep,
)
from cardsift.operators.sampling import DEFAULT_SEED


def compare_models(scores: DataFrame, tie_break_order: Sequence[str]) -> DataFrame:
    """Return each model's confusion matrix, metrics and best threshold, flagging the best by F1 and by recall.

    Ties go to the model listed first in ``tie_break_order``, then to unlisted models by name.
    """
    priority = nullif(
        array_position(lit(list(tie_break_order)), col("model_name")), lit(0)
    )

    def is_best(metric: str) -> Column:
        # An unpartitioned window is safe here: there is only one row per model.
        return (
            row_number().over(
                Window.orderBy(desc(metric), priority.asc_nulls_last(), "model_name")
            )
            == 1
        )

    best_thresholds = threshold_sweep(scores, ["model_name"]).where("is_best")
    return (
        confusion_matrix(scores, ["model_name"])
        .withColumns(
            rates(
                *PRIMARY_METRICS,
                "accuracy",
                digits=REPORT_DIGITS,
                undefined_as_zero=True,
            )
        )
        .withColumns(
            {"best_f1": is_best("f1_score"), "best_recall": is_best("recall_score")}
        )
        .join(
            best_thresholds.select(
                "model_name", col("threshold").alias("best_threshold")
            ),
            "model_name",
        )
    )


def pairwise_disagreement(scores: DataFrame) -> DataFrame:
    """Compute disagreement counts and McNemar's statistic per model pair, over the transactions both scored.

    Transactions are first counted by prediction pattern, so model pairs are exploded from a few
    distinct patterns rather than from every transaction.
    """
    predictions = (
        labelled_predictions(scores)
        .groupBy("transaction_id", "model_name")
        .agg(
            F.max("predicted_fraud").alias("verdict"),
            (F.max("predicted_fraud") == F.max("actual_fraud")).alias("ok"),
        )
    )
    # A pattern has at most one entry per model.
    pattern = sort_array(collect_list(struct("model_name", "verdict", "ok")))
    pattern_counts = (
        predictions.groupBy("transaction_id")
        .agg(pattern.alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    model_pairs = pattern_counts.select(
        "count", "pattern", posexplode("pattern").alias("position", "a")
    ).select(
        "count",
        "a",
        explode(F.slice("pattern", col("position") + 2, size("pattern"))).alias("b"),
    )

    def count_transactions_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    mcnemar = expr(
        "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right)"
    )
    return (
        model_pairs.groupBy(
            col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
        )
        .agg(
            F.sum("count").alias("shared_transactions"),
            count_transactions_where("a.verdict != b.verdict").alias("disagreements"),
            count_transactions_where("a.ok AND NOT b.ok").alias("only_a_right"),
            count_transactions_where("b.ok AND NOT a.ok").alias("only_b_right"),
        )
        .withColumn("mcnemar_statistic", mcnemar)
    )


def f1_intervals(
    scores: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each model's F1 score with a percentile bootstrap confidence interval.

    F1 depends only on the confusion matrix, and the matrix of n rows sampled with replacement is
    multinomial. Sampling matrices is therefore equivalent to resampling rows, and needs one pass over the data.
    """

    def bootstrap_interval(counts: np.ndarray) -> np.ndarray:
        tp, fp, fn, _ = (
            np.random.default_rng(seed)
            .multinomial(counts.sum(), counts / counts.sum(), num_resamples)
            .T
        )
        f1 = 2 * tp / np.maximum(2 * tp + fp + fn, 1)
        return np.quantile(f1, [(1 - confidence) / 2, (1 + confidence) / 2])

    @pandas_udf("array<double>")
    def bootstrap_interval_udf(matrices: pd.Series) -> pd.Series:
        return matrices.map(bootstrap_interval)

    matrices = confusion_matrix(labelled_predictions(scores), ["model_name"])
    return matrices.withColumn(
        "ends", bootstrap_interval_udf(array(*CONFUSION_CELLS))
    ).select(
        "model_name",
        expr("tp + fp + fn + tn").alias("row_count"),
        compute_metric("f1_score", undefined_as_zero=True).alias("f1_score"),
        col("ends")[0].alias("f1_low"),
        col("ends")[1].alias("f1_high"),
    )

"""Exact ranking metrics for fraud probabilities, computed over all thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from cardsift.functions.metrics import (
    CONFUSION_CELLS,
    PRIMARY_METRICS,
    rates,
    sum_or_zero,
)
from cardsift.operators.evaluation import labelled_scores
from cardsift.operators.history import Overall, Preceding, with_history
from cardsift.operators.measures import Sum
from cardsift.sources.scratch import materialize

# Candidate costs of reviewing one flagged transaction, in dollars.
REVIEW_COSTS = (1.0, 5.0, 25.0, 100.0)


def counts_by_threshold(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each group and distinct probability (``threshold``), return the class counts (``frauds``, ``honest``)
    at exactly that probability and the confusion matrix from flagging all rows at or above it.
    """
    is_fraud = col("actual_fraud") == 1
    class_counts = materialize(
        labelled_scores(scored)
        .groupBy(*by, col("fraud_probability").alias("threshold"))
        .agg(count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("honest"))
    )
    frames = {
        "frauds_above": Preceding(Sum("frauds")),
        "honest_above": Preceding(Sum("honest")),
        "all_frauds": Overall(Sum("frauds")),
        "all_honest": Overall(Sum("honest")),
    }
    return with_history(class_counts, by, [-col("threshold")], frames).selectExpr(
        *class_counts.columns,
        "frauds_above + frauds AS tp",
        "honest_above + honest AS fp",
        "all_frauds - frauds_above - frauds AS fn",
        "all_honest - honest_above - honest AS tn",
    )


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix counts and rates at every distinct probability."""
    counts = counts_by_threshold(scored).select("threshold", *CONFUSION_CELLS)
    return counts.withColumns(rates(*PRIMARY_METRICS, "false_positive_rate"))


def ranking_quality(
    scored: DataFrame, by: Sequence[str] = (), cutoff: float | None = None
) -> DataFrame:
    """Compute ROC AUC (ties count as half) and average precision per group.

    If ``cutoff`` is given, include the confusion matrix from flagging all rows at or above that probability.
    """
    positives, negatives, tp, fp = map(col, ("frauds", "honest", "tp", "fp"))
    # Count pairs as doubles because positives * negatives can overflow a 64-bit integer.
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = {
        "frauds": F.sum(positives),
        "honest_rows": F.sum(negatives),
        "auc_roc": try_divide(concordant_pairs, total_pairs),
        "average_precision": try_divide(
            F.sum(positives * (tp / (tp + fp))), F.sum(positives)
        ),
    }
    if cutoff is not None:
        prediction = (col("threshold") >= cutoff).cast("int")
        for cell, (label, predicted_label) in CONFUSION_CELLS.items():
            metrics[cell] = sum_or_zero(
                when(prediction == predicted_label, positives if label else negatives)
            )
    return (
        counts_by_threshold(scored, by)
        .groupBy(*by)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def gains_table(scored: DataFrame) -> DataFrame:
    """Compute the cumulative share of fraud captured per 1% band of transactions, highest scores first."""
    band = expr(
        "CAST(1 + 100 * (tp + fp - frauds - honest) div (tp + fp + fn + tn) AS INT)"
    )
    flagged_count = F.max(expr("tp + fp"))
    total_count = F.max(expr("tp + fp + fn + tn"))
    captured_share = try_divide(F.max("tp"), F.max(expr("tp + fn")))
    return (
        counts_by_threshold(scored)
        .groupBy(band.alias("percent_band"))
        .agg(
            F.sum(expr("frauds + honest")).alias("row_count"),
            F.sum("frauds").alias("frauds"),
            flagged_count.alias("cumulative_rows"),
            F.max("tp").alias("cumulative_frauds"),
            captured_share.alias("captured_share"),
            (captured_share / (flagged_count / total_count)).alias("lift"),
        )
    )


def cost_optimal_thresholds(
    scored: DataFrame, review_costs: Sequence[float] = REVIEW_COSTS
) -> DataFrame:
    """Find the threshold that maximises net savings for each review cost (Bahnsen et al., 2013).

    F1 weights all missed frauds equally, regardless of amount. Here a detected fraud saves its amount
    and every flagged transaction incurs the review cost. Ties go to the higher threshold. Only positive
    amounts are included, rounded to whole cents so that summation order cannot affect the result.
    If no threshold yields a net saving, ``threshold`` is null and nothing is flagged.
    """
    fraud_cents = col("actual_fraud") * F.round(col("transaction_amount") * 100)
    totals = {
        "flagged_rows": count("*"),
        "caught_frauds": F.sum("actual_fraud"),
        "cents": F.sum(fraud_cents),
    }
    totals_by_threshold = materialize(
        labelled_scores(scored)
        .filter("transaction_amount > 0")
        .groupBy(col("fraud_probability").alias("threshold"))
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    frames = {
        "at_stake": Overall(Sum("cents")),
        **{f"{name}_above": Preceding(Sum(name)) for name in totals},
    }
    metrics = {
        "threshold": col("threshold"),
        "flagged_rows": col("flagged_rows"),
        "caught_frauds": col("caught_frauds"),
        "caught_amount": col("cents") / 100,
        "missed_amount": (col("at_stake") - col("cents")) / 100,
        "net_saving": (col("cents") - 100 * col("review_cost") * col("flagged_rows"))
        / 100,
    }
    sort_key = struct(metrics["net_saving"], "threshold")
    defaults = {
        **dict.fromkeys(metrics, 0),
        "threshold": None,
        "missed_amount": F.max("at_stake") / 100,
    }

    def get_metric_at_optimum(name: str) -> Column:
        has_net_saving = F.max(metrics["net_saving"]) > 0
        return (
            when(has_net_saving, max_by(metrics[name], sort_key))
            .otherwise(defaults[name])
            .alias(name)
        )

    return (
        with_history(totals_by_threshold, [], [-col("threshold")], frames)
        .withColumns({name: col(f"{name}_above") + col(name) for name in totals})
        .withColumn("review_cost", explode(lit(list(review_costs))))
        .groupBy("review_cost")
        .agg(*map(get_metric_at_optimum, metrics))
    )

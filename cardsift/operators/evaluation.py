"""Model evaluation metrics for the stored predictions and for alternative decision thresholds."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from cardsift.functions import risk
from cardsift.functions.metrics import (
    CONFUSION_CELLS,
    PRIMARY_METRICS,
    REPORT_DIGITS,
    confusion_counts,
    is_binary,
    rates,
    metric_rating,
    sum_or_zero,
)
from cardsift.operators.quantiles import describe

# Default decision thresholds for a sweep.
THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

REPORT_RATES = (*PRIMARY_METRICS, "accuracy", "specificity")


def labelled_predictions(scored: DataFrame) -> DataFrame:
    """Return the rows whose label and predicted class are both 0 or 1."""
    return scored.filter(is_binary("actual_fraud") & is_binary("predicted_fraud"))


def labelled_scores(scored: DataFrame) -> DataFrame:
    """Return the rows with a binary label and a non-null probability."""
    return scored.filter(
        is_binary("actual_fraud") & col("fraud_probability").isNotNull()
    )


def confusion_matrix(scored: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, or in a single row if ``by`` is empty."""
    return scored.groupBy(*by).agg(*confusion_counts())


def evaluation_report(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, ``REPORT_RATES`` (0 if undefined) and precision and recall ratings."""
    return (
        confusion_matrix(scored)
        .withColumns(rates(*REPORT_RATES, digits=REPORT_DIGITS, undefined_as_zero=True))
        .withColumns(
            {
                "precision_reading": metric_rating("precision_score"),
                "recall_reading": metric_rating("recall_score"),
            }
        )
    )


def metrics_with_total(scored: DataFrame, by: str) -> DataFrame:
    """Compute the confusion matrix and ``REPORT_RATES`` per value of ``by`` and overall; undefined rates are null."""
    count_columns = [*CONFUSION_CELLS, "unusable_rows"]
    valid_count = count_if(is_binary("actual_fraud") & is_binary("predicted_fraud"))
    group_counts = scored.groupBy(by).agg(
        *confusion_counts(), (count("*") - valid_count).alias("unusable_rows")
    )
    total = group_counts.agg(*(sum_or_zero(name).alias(name) for name in count_columns))
    counts_with_total = group_counts.select(
        lit(False).alias("is_total"), by, *count_columns
    ).unionByName(total.withColumn("is_total", lit(True)), allowMissingColumns=True)
    return _with_report_rates(counts_with_total, REPORT_RATES)


def per_class_metrics(matrix: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 from a one-row confusion matrix, with each label as the positive class."""
    class_counts = matrix.selectExpr(
        "stack(2, 0, tn, fn, fp, 1, tp, fp, fn) AS (label, tp, fp, fn)"
    )
    return class_counts.withColumns(
        rates(*PRIMARY_METRICS, undefined_as_zero=True)
    ).selectExpr(
        "label",
        "tp + fn AS actual_rows",
        "tp + fp AS predicted_rows",
        "tp AS correct_rows",
        *PRIMARY_METRICS,
    )


def risk_category_summary(scored: DataFrame) -> DataFrame:
    """Summarise transaction counts and actual and predicted fraud per risk category."""
    return scored.groupBy(risk.risk_category().alias("risk_category")).agg(
        count("*").alias("total_transactions"),
        F.sum("actual_fraud").alias("actual_frauds"),
        F.sum("predicted_fraud").alias("predicted_frauds"),
        avg("fraud_probability").alias("avg_probability"),
        F.round(100 * F.sum("actual_fraud") / count("*"), 2).alias(
            "actual_fraud_rate_pct"
        ),
    )


def probability_distribution(scored: DataFrame) -> DataFrame:
    """Compute the exact quartiles, range and mean of the fraud probability per label."""
    quartiles = {"q1": 0.25, "median_prob": 0.5, "q3": 0.75}
    return describe(
        scored, ["actual_fraud"], "fraud_probability", quartiles
    ).selectExpr(
        "actual_fraud",
        "value_count AS scored_rows",
        "min AS min_prob",
        *quartiles,
        "max AS max_prob",
        "mean AS avg_prob",
    )


def approximate_probability_quantiles(
    scored: DataFrame, by: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles per group and label with a mergeable sketch (relative rank error at most 1/``accuracy``)."""
    quantiles = {"q1": 0.25, "median_prob": 0.5, "q3": 0.75, "p99": 0.99}
    estimates = percentile_approx(
        "fraud_probability", list(quantiles.values()), accuracy
    )
    return (
        labelled_scores(scored)
        .groupBy(*by, "actual_fraud")
        .agg(
            count("*").alias("row_count"),
            F.min("fraud_probability").alias("min_prob"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("fraud_probability").alias("max_prob"),
        )
    )


def threshold_sweep(
    scored: DataFrame, by: Sequence[str] = (), thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute counts and metrics per group and threshold.

    ``is_best`` marks the highest F1 in each group; ties go to the lowest threshold.
    """

    def build_count_aggregates(threshold: float) -> list[Column]:
        flagged_sql = f"fraud_probability >= {threshold!r}D"
        return [
            expr(f"count_if(actual_fraud = 1 AND {flagged_sql})").alias("tp"),
            expr(f"count_if(actual_fraud = 0 AND {flagged_sql})").alias("fp"),
            expr(f"count_if(actual_fraud = 1 AND NOT {flagged_sql})").alias("fn"),
        ]

    sweep = _aggregate_by_threshold(
        scored, by, thresholds, build_count_aggregates
    ).withColumn("predictions_flagged", expr("tp + fp"))
    # Each window partition has only one row per threshold.
    rank_window = Window.partitionBy(*by).orderBy(
        coalesce("f1_score", lit(0.0)).desc(), "threshold"
    )
    return _with_report_rates(sweep, PRIMARY_METRICS).withColumn(
        "is_best", row_number().over(rank_window) == 1
    )


def business_impact(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute caught and missed fraud amounts, blocked legitimate amounts and affected customers per threshold.

    A customer has a false positive if their highest legitimate score reaches the threshold, and a false negative
    if their lowest fraud score is below it. These two values per customer give exact counts for every threshold.
    """
    payments = labelled_scores(scored).filter("transaction_amount > 0")
    is_fraud = col("actual_fraud") == 1
    probability = col("fraud_probability")
    amount = col("transaction_amount")

    def build_amount_aggregates(threshold: float) -> list[Column]:
        is_flagged = probability >= threshold
        return [
            sum_or_zero(when(is_fraud & is_flagged, amount)).alias("caught_amount"),
            sum_or_zero(when(is_fraud & ~is_flagged, amount)).alias("missed_amount"),
            sum_or_zero(when(~is_fraud & is_flagged, amount)).alias(
                "blocked_honest_amount"
            ),
        ]

    def build_customer_aggregates(threshold: float) -> list[Column]:
        return [
            count_if(col("highest_honest") >= threshold).alias("disturbed_customers"),
            count_if(col("lowest_fraud") < threshold).alias("exposed_customers"),
        ]

    customer_scores = (
        payments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max(when(~is_fraud, probability)).alias("highest_honest"),
            F.min(when(is_fraud, probability)).alias("lowest_fraud"),
        )
    )
    return (
        _aggregate_by_threshold(payments, (), thresholds, build_amount_aggregates)
        .withColumn(
            "caught_share",
            expr("try_divide(caught_amount, caught_amount + missed_amount)"),
        )
        .join(
            _aggregate_by_threshold(
                customer_scores, (), thresholds, build_customer_aggregates
            ),
            "threshold",
        )
    )


def calibration_bins(
    scored: DataFrame, by: Sequence[str], bin_edges: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the mean predicted probability, observed fraud rate and Brier score per group and probability bin."""
    probability = col("fraud_probability")
    probability_bin = sum((probability >= edge).cast("int") for edge in bin_edges)
    return (
        labelled_scores(scored)
        .filter(probability.between(0, 1))
        .groupBy(*by, probability_bin.alias("probability_bin"))
        .agg(
            count("*").alias("row_count"),
            F.sum("actual_fraud").alias("frauds"),
            avg(probability).alias("avg_probability"),
            avg("actual_fraud").alias("fraud_rate"),
            avg(F.pow(probability - col("actual_fraud"), 2)).alias("brier_score"),
        )
    )


def errors_by_segment(scored: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Compute false positive and false negative rates by cardholder gender and age band."""
    # Pre-aggregate by card and year to avoid skewed join keys.
    year = F.year("transaction_timestamp").alias("year")
    card_counts = confusion_matrix(labelled_predictions(scored), ["customer_id", year])
    age = col("year") - F.year("customer_dob")
    age_band = (
        when(age < 30, "under_30")
        .when(age < 50, "30_49")
        .when(age < 70, "50_69")
        .when(age >= 70, "70_plus")
    )
    return (
        card_counts.join(cardholders, "customer_id", "left")
        .groupBy(
            coalesce("customer_gender", lit("unknown")).alias("gender"),
            age_band.otherwise("unknown").alias("age_band"),
        )
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .withColumns(rates("false_positive_rate", "miss_rate"))
        .withColumnRenamed("false_positive_rate", "false_alarm_rate")
    )


def _aggregate_by_threshold(
    df: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float],
    build_aggregates: Callable[[float], list[Column]],
) -> DataFrame:
    """Aggregate to one row per group and threshold in a single pass, without replicating the input rows."""
    results = [
        struct(lit(threshold).alias("threshold"), *build_aggregates(threshold))
        for threshold in thresholds
    ]
    return (
        df.groupBy(*by)
        .agg(array(results).alias("results"))
        .select(*by, inline("results"))
    )


def _with_report_rates(counts: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Add rounded metrics. F1 is null without true positives, as the harmonic mean of two zeros is undefined."""
    columns = rates(*metric_names, digits=REPORT_DIGITS)
    return counts.withColumns(
        {**columns, "f1_score": when(col("tp") > 0, columns["f1_score"])}
    )

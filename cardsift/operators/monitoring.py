"""Data and model monitoring: performance, feature statistics, drift, latency and volume."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    greatest,
    hour,
    lit,
    log,
    sequence,
    signum,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from cardsift.functions import clock
from cardsift.functions.metrics import (
    PRIMARY_METRICS,
    METRIC_FORMULAS,
    is_binary,
    rates,
    sum_or_zero,
)
from cardsift.functions.spending import GRID_POINTS_PER_UNIT
from cardsift.operators.evaluation import confusion_matrix, labelled_predictions
from cardsift.operators.quantiles import describe
from cardsift.operators.ranking import ranking_quality
from cardsift.operators.splits import is_before
from cardsift.operators.staging import filter_not_null
from cardsift.sources.scratch import materialize

# Lower bounds, in dollars, of the amount bins monitored for drift.
AMOUNT_BIN_BOUNDS = (0, 10, 25, 50, 100, 250, 500)
# Bin shares are clamped to this minimum before the logarithm, so that an empty bin has a finite effect.
MIN_BIN_SHARE = 0.0001
# A correlation this close to 0 is treated as floating-point summation error.
CORRELATION_EPSILON = 1e-9

_TIME = "transaction_timestamp"


def weekly_performance(
    scored: DataFrame, lookback_weeks: int = 4, threshold_pct: int = 90
) -> DataFrame:
    """Compute weekly confusion matrices and rates, flagging an F1 below ``threshold_pct`` percent of the lookback F1."""
    weekly_df = confusion_matrix(
        labelled_predictions(scored), [clock.week_start(_TIME).alias("week_start")]
    )
    # The unpartitioned window holds only one row per calendar week.
    lookback_window = Window.orderBy(unix_date("week_start")).rangeBetween(
        -7 * lookback_weeks, -7
    )
    numer, denom = map(F.expr, METRIC_FORMULAS["f1_score"])
    ref_numer = F.sum(numer).over(lookback_window)
    ref_denom = F.sum(denom).over(lookback_window)
    # Cross-multiply as decimals to avoid rounding error for a week exactly on the threshold.
    is_degraded = (
        numer.cast("decimal(18)") * ref_denom * 100
        < ref_numer.cast("decimal(18)") * denom * threshold_pct
    )
    return weekly_df.withColumns(
        {
            **rates(*PRIMARY_METRICS),
            "reference_f1": try_divide(ref_numer, ref_denom),
            "degraded": coalesce(is_degraded, lit(False)),
        }
    )


def feature_distribution(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute counts, mean, standard deviation, range and exact median per numeric feature and label."""
    return describe(
        _unpivot_inputs(features, inputs),
        ["feature", "is_fraud"],
        "value",
        {"median": 0.5},
    ).selectExpr(
        "feature",
        "is_fraud",
        "value_count",
        "null_count",
        *(
            f"{statistic} AS {statistic}_value"
            for statistic in ("mean", "stddev", "min", "median", "max")
        ),
    )


def single_input_auc(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature over its non-null values.

    An AUC below 0.5 means that low values indicate fraud. A feature that does surprisingly well by itself is
    the first place to look for label leakage. Values tie if the classifier cannot distinguish them.
    """
    scores_df = _unpivot_inputs(features, inputs).selectExpr(
        "feature",
        "is_fraud AS actual_fraud",
        f"rint(value * {GRID_POINTS_PER_UNIT}) AS fraud_probability",
    )
    return ranking_quality(scores_df, ["feature"]).drop("average_precision")


def input_correlations(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute the row count and Pearson correlation per numeric feature pair, over labelled rows that have both.

    The correlation is null if either feature is constant over those rows. All pairs are computed in a single
    scan, and only their partial aggregates are shuffled.
    """
    names = sorted(inputs)
    index_a, index_b = (
        lit(list(indices))[col("pair")]
        for indices in zip(*combinations(range(len(names)), 2))
    )
    values = array([col(name).cast("double") for name in names])
    # A null placeholder row keeps every pair in the result even when the input is empty.
    null_df = features.sparkSession.range(1, numPartitions=1).selectExpr(
        "CAST(NULL AS array<double>) AS values"
    )
    a = col("values")[index_a]
    b = col("values")[index_b]
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clamped = when(F.abs(pearson) <= CORRELATION_EPSILON, 0.0).when(
        F.abs(pearson) > 1, signum(pearson)
    )
    return (
        features.filter(is_binary("is_fraud"))
        .select(values.alias("values"))
        .union(null_df)
        .withColumn(
            "pair", explode(sequence(lit(0), lit(math.comb(len(names), 2) - 1)))
        )
        .select(
            "pair", when(b.isNotNull(), a).alias("a"), when(a.isNotNull(), b).alias("b")
        )
        .groupBy("pair")
        .agg(
            lit(names)[index_a].alias("feature_a"),
            lit(names)[index_b].alias("feature_b"),
            count("a").alias("pair_rows"),
            when(both_vary, clamped.otherwise(pearson)).alias("correlation"),
        )
        .drop("pair")
    )


def feed_latency(feed_df: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and range of message latency in hours, per arrival day."""
    latency_hours = (
        clock.epoch_micros("arrived_at") - clock.epoch_micros("trans_date_trans_time")
    ) / clock.HOUR
    latency_df = feed_df.select(
        clock.to_date("arrived_at").alias("arrival_day"), latency_hours.alias("hours")
    )
    return describe(
        latency_df, ["arrival_day"], "hours", {"median_hours": 0.5, "p95_hours": 0.95}
    ).selectExpr(
        "arrival_day",
        "value_count AS dated_messages",
        "null_count AS undated_messages",
        "min AS min_hours",
        "median_hours",
        "p95_hours",
        "max AS max_hours",
    )


def monthly_drift(staged: DataFrame, cutoff: date) -> DataFrame:
    """Compute the population stability index (PSI) per month and feature against the rows before ``cutoff``.

    PSI also sums over the training bins that are missing from a month. To avoid cross joining months
    and bins, start from the PSI of a month in which every bin is empty, then correct it for the
    bins that are present.
    """
    amount_bin = sum(
        (col("transaction_amount") >= bound).cast("int") for bound in AMOUNT_BIN_BOUNDS
    )
    bin_exprs = {
        "transaction_amount": amount_bin,
        "hour_of_day": hour(_TIME),
        "merchant_category": col("merchant_category"),
    }
    # Each window partition holds one row per month.
    bin_window = Window.partitionBy("feature", "bin")
    bin_counts_df = materialize(
        filter_not_null(staged, _TIME)
        .select(
            clock.month_start(_TIME).alias("month_start"),
            is_before(cutoff).alias("in_training"),
            *(expr.cast("string").alias(name) for name, expr in bin_exprs.items()),
        )
        .unpivot(["month_start", "in_training"], list(bin_exprs), "feature", "bin")
        .groupBy("month_start", "feature", "bin")
        .agg(count("*").alias("rows"), count_if("in_training").alias("training_rows"))
        .withColumn("bin_training_rows", F.sum("training_rows").over(bin_window))
        .withColumn(
            "is_first_of_bin",
            col("month_start") == F.min("month_start").over(bin_window),
        )
    )
    # The window's input has one row per month and feature.
    feature_window = Window.partitionBy("feature")
    totals_df = bin_counts_df.groupBy("month_start", "feature").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.sum("training_rows")).over(feature_window).alias("all_training_rows"),
    )

    floor = lit(MIN_BIN_SHARE)
    expected_share = greatest(
        try_divide("bin_training_rows", "all_training_rows"), floor
    )

    def psi_term(actual_share: Column) -> Column:
        return (actual_share - expected_share) * log(actual_share / expected_share)

    terms_df = (
        bin_counts_df.join(totals_df, ["month_start", "feature"])
        .groupBy(totals_df.columns)
        .agg(
            F.sum(
                psi_term(greatest(col("rows") / col("row_count"), floor))
                - psi_term(floor)
            ).alias("correction"),
            F.sum(when(col("is_first_of_bin"), psi_term(floor))).alias("if_lacking"),
        )
    )
    psi = greatest(
        F.sum("if_lacking").over(feature_window) + col("correction"), lit(0.0)
    )
    return terms_df.select(
        "month_start",
        "feature",
        "row_count",
        when(col("all_training_rows") > 0, psi).alias("psi"),
    )


def fraud_cube(staged: DataFrame) -> DataFrame:
    """Aggregate volume and fraud metrics for every combination of month, state and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category.

    To count distinct cards, ``cube`` would shuffle every row eight times. Instead rows are pre-aggregated to at
    most one per card and cube cell, repartitioned by card, and only then exploded into the eight grouping sets.
    """
    is_fraud = col("is_fraud") == 1
    amount = col("transaction_amount")
    dimensions = {
        "month_start": clock.month_start(_TIME),
        "state": col("transaction_state"),
        "category": col("merchant_category"),
    }
    card_totals_df = (
        filter_not_null(staged, _TIME)
        .withColumns(dimensions)
        .groupBy("customer_id", *dimensions)
        .agg(
            count("*").alias("rows"),
            count_if(is_binary("is_fraud")).alias("labelled"),
            count_if(is_fraud).alias("frauds"),
            F.sum(amount).alias("amount"),
            F.sum(when(is_fraud, amount)).alias("fraud_amount"),
        )
    )
    masked_dimensions = {
        name: when(col("rollup_level").bitwiseAND(bit) == 0, col(name))
        for name, bit in zip(dimensions, (4, 2, 1))
    }
    return (
        card_totals_df.repartition("customer_id")
        .withColumn("rollup_level", explode(lit(list(range(8)))))
        .withColumns(masked_dimensions)
        .groupBy("rollup_level", *dimensions)
        .agg(
            F.sum("rows").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("frauds").alias("fraud_count"),
            sum_or_zero("amount").alias("total_amount"),
            sum_or_zero("fraud_amount").alias("fraud_amount"),
            try_divide(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate"),
        )
    )


def monthly_cardinalities(staged: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct transactions, cards and merchants per month, plus cumulative distinct cards.

    The default sketch size has a standard error of 0.8%. Theta sketches, unlike Spark's HLL
    sketches, give the same estimate regardless of row order, partitioning or duplicates.
    """

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would skip an empty string.
        return theta_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), log2_sketch_size
        )

    monthly_df = (
        filter_not_null(staged, _TIME)
        .groupBy(clock.month_start(_TIME).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_estimate(build_sketch("transaction_id")).alias(
                "approx_transactions"
            ),
            build_sketch("customer_id").alias("cards"),
            theta_sketch_estimate(build_sketch("merchant_name")).alias(
                "approx_merchants"
            ),
        )
    )
    # The unpartitioned window holds only one row per calendar month.
    cards_to_date = theta_union_agg("cards", log2_sketch_size).over(
        Window.orderBy("month_start")
    )
    return monthly_df.select(
        "month_start",
        "row_count",
        "approx_transactions",
        theta_sketch_estimate("cards").alias("approx_customers"),
        "approx_merchants",
        theta_sketch_estimate(cards_to_date).alias("approx_customers_to_date"),
    )


def _unpivot_inputs(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Unpivot labelled transactions to ``is_fraud``, ``feature`` and ``value`` rows. Booleans are cast to 0 and 1."""
    df = features.filter(is_binary("is_fraud")).select(
        "is_fraud", *(col(name).cast("double") for name in inputs)
    )
    return df.unpivot("is_fraud", list(inputs), "feature", "value")

"""Card usage features: velocity, merchant familiarity, distance and purchase sequences."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    lit,
    struct,
    try_divide,
    unix_date,
)

from cardsift.functions import clock, geo
from cardsift.operators.history import Earlier, Trailing, with_history, with_previous
from cardsift.operators.lookup import lookup
from cardsift.operators.measures import Count, Max
from cardsift.operators.staging import card_timeline, filter_not_null
from cardsift.sources.scratch import materialize

EXTRA_VELOCITY_SPANS = {
    "txns_last_6h": 6 * clock.HOUR,
    "txns_last_12h": 12 * clock.HOUR,
    "txns_last_48h": 48 * clock.HOUR,
    "txns_last_3d": 3 * clock.DAY,
    "txns_last_30d": 30 * clock.DAY,
}

# Raw columns that ``stage_transactions`` must retain for the distance operators.
MERCHANT_POINT = ("merch_lat", "merch_long")

_TIME = "transaction_timestamp"
_TRANSACTION_KEY = ["transaction_id", "customer_id", _TIME]


def velocity_counts(
    staged: DataFrame, spans: Mapping[str, int] = EXTRA_VELOCITY_SPANS
) -> DataFrame:
    """For each transaction, count the card's other rows in each trailing window (``spans`` in microseconds)."""
    frames = {name: Trailing(Count(), span) for name, span in spans.items()}
    transactions = card_timeline(staged).select(_TRANSACTION_KEY)
    counts = with_history(
        transactions, ["customer_id"], [clock.epoch_micros(_TIME)], frames
    )
    return counts.withColumns({name: col(name) - 1 for name in spans})


def velocity_acceleration(staged: DataFrame) -> DataFrame:
    """Compute the transaction count, its daily change, acceleration and surge ratio per card and active day."""
    daily_counts = (
        card_timeline(staged)
        .groupBy("customer_id", clock.to_date(_TIME).alias("activity_date"))
        .agg(count_distinct("transaction_id").alias("txn_count"))
    )
    # Each partition has at most one row per calendar day, regardless of transaction volume.
    daily_window = Window.partitionBy("customer_id").orderBy(unix_date("activity_date"))

    def sum_prior_days(start: int, end: int) -> Column:
        return coalesce(
            F.sum("txn_count").over(daily_window.rangeBetween(-start, -end)), lit(0)
        )

    txn_count = col("txn_count")
    trend_columns = {
        "daily_change": txn_count - sum_prior_days(1, 1),
        "acceleration": txn_count - 2 * sum_prior_days(1, 1) + sum_prior_days(2, 2),
        "prior_week_count": sum_prior_days(7, 1),
    }
    return daily_counts.withColumns(trend_columns).withColumn(
        "surge_ratio", try_divide(7 * txn_count, "prior_week_count")
    )


def merchant_familiarity(staged: DataFrame) -> DataFrame:
    """For each transaction, count the card's strictly earlier visits to the merchant and the days since the last.

    Fraudsters don't know where the cardholder usually shops, so most fraud occurs on a first visit.
    """
    transactions = filter_not_null(card_timeline(staged), "merchant_name").select(
        *_TRANSACTION_KEY, "merchant_name"
    )
    frames = {
        "prior_visits": Earlier(Count()),
        "last_visit": Earlier(Max(clock.to_date(_TIME))),
    }
    return with_history(
        transactions,
        ["customer_id", "merchant_name"],
        [clock.epoch_micros(_TIME)],
        frames,
    ).select(
        *transactions.columns,
        "prior_visits",
        (col("prior_visits") == 0).alias("is_first_visit"),
        date_diff(clock.to_date(_TIME), "last_visit").alias("days_since_last_visit"),
    )


def merchant_distance(staged: DataFrame) -> DataFrame:
    """Compute each transaction's cardholder-to-merchant distance and its ratio to the card's mean distance."""
    distance = geo.distance_km("transaction_lat", "transaction_long", *MERCHANT_POINT)
    distances = staged.select(*_TRANSACTION_KEY, distance.alias("distance_km"))
    avg_distances = distances.groupBy("customer_id").agg(
        avg("distance_km").alias("customer_avg_distance_km")
    )
    ratio = try_divide("distance_km", "customer_avg_distance_km")
    return lookup(distances, avg_distances, ["customer_id"]).select(
        *distances.columns, "customer_avg_distance_km", ratio.alias("distance_ratio")
    )


def impossible_travel(
    staged: DataFrame, min_km: float = 100.0, max_km_per_hour: float = 900.0
) -> DataFrame:
    """Find consecutive purchases on a card over ``min_km`` apart that imply a speed above ``max_km_per_hour``.

    The default maximum is the speed of an airliner.
    """
    purchases = (
        card_timeline(staged)
        .filter(geo.is_valid_coordinate(*MERCHANT_POINT))
        .select(*_TRANSACTION_KEY, *MERCHANT_POINT)
    )
    purchases = materialize(
        purchases.distinct().withColumn("micros", clock.epoch_micros(_TIME))
    )
    order_by = ["micros", "transaction_id", *MERCHANT_POINT]
    purchase_pairs = with_previous(
        purchases, ["customer_id"], order_by, struct(order_by), ["previous"]
    ).select(
        "customer_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        "transaction_id",
        _TIME,
        geo.distance_km(
            "previous.merch_lat", "previous.merch_long", *MERCHANT_POINT
        ).alias("distance_km"),
        ((col("micros") - col("previous.micros")) / clock.SECOND).alias(
            "elapsed_seconds"
        ),
    )
    max_distance_km = max_km_per_hour * col("elapsed_seconds") / 3600
    return purchase_pairs.filter(
        col("distance_km") > greatest(max_distance_km, lit(min_km))
    )


def category_sequences(staged: DataFrame, max_span: int = clock.DAY) -> DataFrame:
    """Count each sequence of three consecutive merchant categories on a card, and how often it ends in fraud."""
    purchases = materialize(
        card_timeline(staged)
        .filter("merchant_category IS NOT NULL")
        .groupBy(
            "customer_id",
            clock.epoch_micros(_TIME).alias("micros"),
            "transaction_id",
            "merchant_category",
        )
        .agg(bool_or(col("is_fraud") == 1).alias("fraudulent"))
    )
    order_by = ["micros", "transaction_id", "merchant_category"]
    purchase = struct("micros", "merchant_category")
    sequences = with_previous(
        purchases, ["customer_id"], order_by, purchase, ["middle", "start"]
    )
    return (
        sequences.filter(col("micros") - col("start.micros") <= max_span)
        .groupBy(
            col("start.merchant_category").alias("first_category"),
            col("middle.merchant_category").alias("second_category"),
            col("merchant_category").alias("third_category"),
        )
        .agg(
            count("*").alias("run_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_if("fraudulent").alias("fraud_runs"),
        )
        .withColumn("fraud_rate", col("fraud_runs") / col("run_count"))
    )

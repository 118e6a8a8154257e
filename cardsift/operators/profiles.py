"""Aggregate profiles of typical activity, with one row per card or merchant."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cardsift.functions import clock
from cardsift.functions.spending import (
    is_away_from_home,
    is_new_maximum,
    sample_deviation,
    z_score,
)
from cardsift.operators.lookup import Lookup
from cardsift.operators.staging import filter_not_null


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by lowest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]


def mode_per_key(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return the mode per key. Uses two aggregations because ``mode`` keeps all of a key's values in memory."""
    return (
        df.groupBy(key, value_col)
        .count()
        .groupBy(key)
        .agg(mode_from_counts(value_col, "count").alias(output_col))
    )


def spending_profiles(staged: DataFrame) -> DataFrame:
    """Compute each card's transaction count, amount statistics (mean, stddev, max) and first and last timestamps."""
    return (
        filter_not_null(staged, "customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_count"),
            avg("transaction_amount").alias("customer_avg_amount"),
            sample_deviation("transaction_amount").alias("customer_stddev_amount"),
            F.max("transaction_amount").alias("customer_max_amount"),
            F.min("transaction_timestamp").alias("first_transaction_date"),
            F.max("transaction_timestamp").alias("last_transaction_time"),
        )
    )


def daily_spending(purchases_df: DataFrame) -> DataFrame:
    """Pre-aggregate ``totals`` per card and ``day``, so ``profiles_from_daily_totals`` need not rescan purchases."""
    amount = col("transaction_amount")
    totals = struct(
        "day",
        count("*").alias("rows"),
        count(amount).alias("amounts"),
        avg(amount).alias("mean"),
        var_pop(amount).alias("variance"),
        F.min(amount).alias("lowest"),
        F.max(amount).alias("highest"),
        F.max("transaction_timestamp").alias("last_time"),
    )
    dated_df = purchases_df.withColumn("day", clock.to_date("transaction_timestamp"))
    return dated_df.groupBy("customer_id", "day").agg(totals.alias("totals"))


def profiles_from_daily_totals(cards_df: DataFrame) -> DataFrame:
    """Build each card's profile from ``days``, an array of its ``daily_spending`` totals."""

    def sum_over_days(get_value: Callable[[Column], Column]) -> Column:
        return aggregate(
            "days", lit(0.0), lambda acc, day: acc + coalesce(get_value(day), lit(0))
        )

    n = sum_over_days(lambda day: day["amounts"])
    max_amount = array_max("days.highest")
    mean = try_divide(sum_over_days(lambda day: day["amounts"] * day["mean"]), n)
    sum_sq = sum_over_days(
        lambda day: day["amounts"]
        * (day["variance"] + (day["mean"] - col("avg_amount")) ** 2)
    )
    stddev = when(array_min("days.lowest") == max_amount, 0.0).otherwise(
        sqrt(sum_sq / (n - 1))
    )
    return cards_df.withColumn("avg_amount", mean).select(
        "customer_id",
        sum_over_days(lambda day: day["rows"]).cast("long").alias("transaction_count"),
        "avg_amount",
        when(n > 1, stddev).alias("stddev_amount"),
        max_amount.alias("max_amount"),
        array_max("days.last_time").alias("last_transaction_time"),
    )


def customer_profiles(staged: DataFrame) -> DataFrame:
    """Return ``spending_profiles`` with each card's home city, defined as its most frequent transaction city."""
    home_city_df = mode_per_key(
        filter_not_null(staged, "customer_id"),
        "customer_id",
        "transaction_city",
        "customer_home_city",
    )
    return spending_profiles(staged).join(home_city_df, "customer_id")


def merchant_fraud_rates(
    staged: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Compute each merchant's fraud rate as the mean of its labels, or null if it has none.

    ``without`` holds rows of ``staged`` to exclude. They are subtracted from the totals to avoid a join.
    """
    label = col("is_fraud")
    rate = avg(label)
    if without is not None:
        added_df = staged.withColumn("_sign", lit(1))
        removed_df = without.withColumn("_sign", lit(-1))
        staged = added_df.unionByName(removed_df, allowMissingColumns=True)
        sign = col("_sign").cast("long")
        rate = try_divide(F.sum(sign * label), F.sum(when(label.isNotNull(), sign)))
    valid_df = filter_not_null(staged, "merchant_name")
    return valid_df.groupBy("merchant_name").agg(rate.alias("merchant_fraud_rate"))


def merchant_profiles(staged: DataFrame) -> DataFrame:
    """Compute transaction counts, customer counts and fraud rate per merchant.

    Grouping by merchant and card first spreads a high-volume merchant over many tasks and turns both
    distinct counts into plain counts.
    """
    merchant_card_df = (
        filter_not_null(staged, "merchant_name")
        .groupBy("merchant_name", "customer_id")
        .agg(
            count("*").alias("transactions"),
            count("is_fraud").alias("labelled"),
            F.sum("is_fraud").alias("label_sum"),
            bool_or(col("is_fraud") == 1).alias("defrauded"),
        )
    )
    return merchant_card_df.groupBy("merchant_name").agg(
        F.sum("transactions").alias("transaction_count"),
        count("customer_id").alias("customer_count"),
        F.sum("labelled").alias("labelled_count"),
        try_divide(F.sum("label_sum"), F.sum("labelled")).alias("merchant_fraud_rate"),
        count_if(col("defrauded") & col("customer_id").isNotNull()).alias(
            "defrauded_customers"
        ),
    )


def cardholders(raw_df: DataFrame) -> DataFrame:
    """Return the most frequent gender and date of birth in each card's raw rows."""
    cards_df = filter_not_null(raw_df, "cc_num").withColumnRenamed(
        "cc_num", "customer_id"
    )
    gender_df = mode_per_key(cards_df, "customer_id", "gender", "customer_gender")
    return gender_df.join(
        mode_per_key(cards_df, "customer_id", "dob", "customer_dob"), "customer_id"
    )


class Enricher:
    """Enriches new transactions with profiles from a fixed history, and features that compare against them."""

    def __init__(self, history: DataFrame):
        self._customers = Lookup(customer_profiles(history), ["customer_id"])
        self._merchants = Lookup(merchant_fraud_rates(history), ["merchant_name"])

    def enrich(self, staged: DataFrame) -> DataFrame:
        joined_df = self._merchants.join(self._customers.join(staged), keys_like=staged)
        return joined_df.withColumns(
            {
                "known_customer": col("transaction_count").isNotNull(),
                "amount_z_score": z_score(
                    "transaction_amount",
                    "customer_avg_amount",
                    "customer_stddev_amount",
                ),
                "is_different_city": is_away_from_home(
                    "transaction_city", "customer_home_city"
                ),
                "is_new_max_amount": is_new_maximum(
                    "transaction_amount", "customer_max_amount"
                ),
            }
        )

"""Common point of purchase analysis: find merchants where card numbers may have been stolen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from cardsift.functions import clock
from cardsift.operators.lookup import lookup
from cardsift.operators.staging import card_timeline

# Assumed maximum time between the theft of a card number and its first fraudulent use.
EXPOSURE_WINDOW = 30 * clock.DAY

_TIME = "transaction_timestamp"


def compromised_merchants(
    staged: DataFrame, exposure: int = EXPOSURE_WINDOW
) -> DataFrame:
    """For each merchant, count the cards first defrauded within ``exposure`` after a legitimate payment there.

    Payments at or after a card's first fraud are excluded. ``expected_victims`` applies the baseline victim
    rate across all merchants, and ``excess_z_score`` is the binomial z-score of the observed count.
    Merchants with the highest scores should be investigated first.
    """
    transactions = card_timeline(staged).withColumn("micros", clock.epoch_micros(_TIME))
    first_frauds = (
        transactions.filter("is_fraud = 1")
        .groupBy("customer_id")
        .agg(F.min("micros").alias("first_fraud"))
    )
    legitimate = transactions.filter(
        "is_fraud = 0 AND merchant_name IS NOT NULL"
    ).select("customer_id", "merchant_name", "micros")
    time_to_fraud = col("first_fraud") - col("micros")
    merchant_counts = (
        lookup(legitimate, first_frauds, ["customer_id"])
        .filter(time_to_fraud.isNull() | (time_to_fraud > 0))
        .groupBy("merchant_name", "customer_id")
        .agg(bool_or(time_to_fraud <= exposure).alias("victim"))
        .groupBy("merchant_name")
        .agg(count("*").alias("cards"), count_if("victim").alias("victims"))
    )
    baseline_rate = merchant_counts.agg(F.sum("victims") / F.sum("cards")).scalar()
    excess_z_score = expr(
        "try_divide(victims - expected_victims, sqrt(expected_victims * (1 - usual_share)))"
    )
    return (
        merchant_counts.withColumn("usual_share", baseline_rate)
        .withColumn("expected_victims", col("cards") * col("usual_share"))
        .withColumn("excess_z_score", excess_z_score)
        .drop("usual_share")
    )

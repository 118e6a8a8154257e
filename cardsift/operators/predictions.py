"""Output tables for scored transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, lit

from cardsift.functions import risk
from cardsift.functions.metrics import sum_or_zero
from cardsift.operators.merge import get_latest_per_key
from cardsift.schemas import TRANSACTION_COLUMNS, PREDICTION_COLUMNS


def prediction_table(scored: DataFrame) -> DataFrame:
    """Select the nine columns of the prediction table, preserving ``alert_sent``."""
    category = risk.risk_category().alias("risk_category")
    return scored.select(
        *TRANSACTION_COLUMNS, *PREDICTION_COLUMNS, category, "alert_sent"
    )


def initialize_predictions(scored: DataFrame) -> DataFrame:
    """Build a new ``prediction_table`` with ``alert_sent`` set to false on every row."""
    return prediction_table(scored.withColumn("alert_sent", lit(False)))


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest successfully parsed response per transaction, in the prediction table schema."""
    return initialize_predictions(
        get_latest_per_key(
            responses_df.filter("parsed"), ["transaction_id"], ["response_id"]
        )
    )


def high_risk(scored: DataFrame) -> DataFrame:
    """Return the transactions predicted as fraud, with their risk level."""
    return scored.filter("predicted_fraud = 1").select(
        *TRANSACTION_COLUMNS,
        "merchant_category",
        "fraud_probability",
        risk.risk_level().alias("risk_level")
    )


def high_risk_summary(high_risk_df: DataFrame) -> DataFrame:
    """Compute the count, average amount and total amount of predicted frauds per risk level."""
    return high_risk_df.groupBy("risk_level").agg(
        count("*").alias("transaction_count"),
        F.round(avg("transaction_amount"), 2).alias("avg_amount"),
        F.round(F.sum("transaction_amount"), 2).alias("total_at_risk"),
    )


def classify_outcomes(scored: DataFrame) -> DataFrame:
    """Classify each prediction as caught fraud, normal, missed fraud or false alarm."""
    return scored.select(
        "transaction_id",
        "transaction_amount",
        "merchant_category",
        "actual_fraud",
        "predicted_fraud",
        F.round(100 * col("fraud_probability"), 2).alias("fraud_prob_pct"),
        risk.prediction_outcome().alias("outcome"),
    )


def outcome_summary(scored: DataFrame) -> DataFrame:
    """Compute the count and total amount per outcome. The outcome is null without a valid label or predicted class."""
    return scored.groupBy(risk.prediction_outcome().alias("outcome")).agg(
        count("*").alias("transaction_count"),
        sum_or_zero("transaction_amount").alias("total_amount"),
    )


def preview(df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by all columns. Deterministic, and avoids a full sort."""
    return df.orderBy([asc_nulls_last(name) for name in df.columns]).limit(num_rows)

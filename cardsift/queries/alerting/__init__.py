"""Queries for alerting analysts to critical transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import layout
from cardsift.operators import alerts
from cardsift.plans import alerting
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def send_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert to the outbox for the ten highest-scoring critical transactions and return them."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    return alerting.send_critical_alert(
        Warehouse.transient(spark), scored_df
    ).transactions


def critical_alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert message: header, amount at risk, the first five transactions and a count of the rest."""
    top_critical_df = alerts.top_critical(
        read_table(spark, data_dir, "scored_transactions")
    )
    return alerts.alert_message(top_critical_df).drop("transaction_ids")


def rate_limited_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all critical transactions, marking alerts beyond two per card per day as suppressed."""
    return alerts.rate_limit(read_table(spark, data_dir, "scored_transactions"))


def alert_investigation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the investigation table: each critical transaction plus others on the same card within a day of it."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    return alerting.publish_investigation_context(Warehouse.transient(spark), scored_df)


def mark_alerts_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose alert was delivered and return the updated prediction table."""
    warehouse = Warehouse.transient(spark)
    warehouse.table(layout.PREDICTIONS).replace(
        read_table(spark, data_dir, "scored_transactions")
    )
    return alerting.apply_receipts(
        warehouse, read_table(spark, data_dir, "alert_receipts")
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        "fraud_probability",
        "alert_sent",
        "attempts",
        "first_delivered_at",
    )


def alert_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily alert delivery attempts, outcomes and duplicate deliveries."""
    return alerts.delivery_report(read_table(spark, data_dir, "alert_receipts"))

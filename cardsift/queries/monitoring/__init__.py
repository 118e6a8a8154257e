"""Queries for monitoring data volume, features and model performance over time."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import layout
from cardsift.models.feature_sets import NUMERIC_INPUTS
from cardsift.operators import monitoring, point_in_time, splits
from cardsift.periods import TRAINING_CUTOFF
from cardsift.plans.alerting import monitor_weekly_performance
from cardsift.queries.inputs import feature_rows, staged_transactions
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def weekly_performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly model metrics, flagging and raising a notification for each week in which they degrade."""
    return monitor_weekly_performance(
        Warehouse.transient(spark), read_table(spark, data_dir, "scored_transactions")
    )


def feature_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature's distribution for fraudulent and legitimate transactions."""
    return monitoring.feature_distribution(
        feature_rows(spark, data_dir), NUMERIC_INPUTS
    )


def single_input_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric feature over the training period."""
    train_df = feature_rows(spark, data_dir).filter(splits.is_before(TRAINING_CUTOFF))
    return monitoring.single_input_auc(train_df, NUMERIC_INPUTS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features over the training period to find redundant ones."""
    train_df = feature_rows(spark, data_dir).filter(splits.is_before(TRAINING_CUTOFF))
    return monitoring.input_correlations(train_df, NUMERIC_INPUTS)


def feed_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed latency, in hours from event time to arrival time."""
    return monitoring.feed_latency(read_table(spark, data_dir, "transaction_feed"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in amount, hour and category relative to the training period."""
    return monitoring.monthly_drift(
        staged_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage by comparing full-history statistics with their point-in-time values."""
    return point_in_time.leakage_audit(staged_transactions(spark, data_dir))


def dashboard_fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's cube of volume and fraud by month, state and category."""
    cube_df = monitoring.fraud_cube(staged_transactions(spark, data_dir))
    return Warehouse.transient(spark).table(layout.FRAUD_CUBE).replace(cube_df)


def approx_monthly_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions, cards and merchants per month as a cheap volume check."""
    return monitoring.monthly_cardinalities(staged_transactions(spark, data_dir))

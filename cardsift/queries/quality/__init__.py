"""Data quality checks and profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import quality
from cardsift.operators.features import build_features
from cardsift.operators.staging import stage_transactions
from cardsift.plans.features import data_test_report
from cardsift.plans.loading import quarantine_transactions
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared data tests on the staged, feature and prediction layers and report violations."""
    staged_df = stage_transactions(read_table(spark, data_dir, "card_transactions"))
    scored_df = read_table(spark, data_dir, "scored_transactions")
    return data_test_report(
        {
            "staged": staged_df,
            "features": build_features(staged_df),
            "predictions": scored_df,
        }
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-scoring quality checks: fail on negative amounts or missing card IDs, and warn on duplicates."""
    return quality.gate(
        stage_transactions(read_table(spark, data_dir, "card_transactions"))
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing exact duplicates from conflicting records."""
    return quality.duplicate_ids(read_table(spark, data_dir, "card_transactions"))


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid raw rows with the rules they violate. Valid rows go to a clean table."""
    invalid_df = quarantine_transactions(
        Warehouse.transient(spark), read_table(spark, data_dir, "card_transactions")
    )
    return invalid_df.select(
        "trans_num",
        "cc_num",
        "trans_date_trans_time",
        "amt",
        "is_fraud",
        "broken_rules",
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, cardinality and top-value frequency for the data dictionary."""
    return quality.profile_columns(read_table(spark, data_dir, "card_transactions"))

"""Check that every query with an equivalent SQL statement matches that statement's result in DuckDB."""

import pytest

from cardsift.queries import all_queries, equivalent_sql
from tests.support import assert_same_rows, session_settings, create_duckdb_connection

# Queries whose windows or joins switch to skew handling when a key has too many rows for one task.
SKEW_SENSITIVE_QUERIES = [
    "build_fraud_features",
    "incremental_feature_refresh",
    "multi_window_velocity",
    "point_in_time_customer_features",
    "training_window_features",
    "merchant_familiarity",
    "impossible_travel",
    "category_sequences",
    "fraud_ring_components",
    "leakage_audit",
    "roc_auc_by_model",
    "cheapest_threshold",
    "probability_distribution",
    "rate_limited_alerts",
    "merge_new_predictions",
    "stream_velocity_counts",
]

# Queries that use wall-clock timestamps, which must not be converted through the session time zone.
TIMEZONE_SENSITIVE_QUERIES = [
    "load_transaction_files",
    "build_fraud_features",
    "velocity_acceleration",
    "weekly_performance_drift",
    "critical_alert_message",
    "send_critical_alerts",
    "stream_hourly_volume",
]


def assert_matches_sql(spark, data_dir: str, name: str) -> None:
    expected = create_duckdb_connection(data_dir).sql(equivalent_sql()[name])
    result_df = all_queries()[name](spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", equivalent_sql())
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_query_matches_sql_with_split_groups_and_salted_joins(
    spark, data_dir, oversized, name
):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", TIMEZONE_SENSITIVE_QUERIES)
def test_query_matches_sql_in_timezone_with_daylight_saving(spark, data_dir, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(spark, data_dir, name)

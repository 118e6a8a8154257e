"""Tests for the warehouse catalog: initialization, SQL views and superseded folders eligible for cleanup."""

from cardsift import catalog, layout
from cardsift.sources import keyed_table
from cardsift.sources.keyed_table import KeyedTable
from tests.support import make_payment, make_raw_df, values


def test_initialize_creates_empty_tables_and_preserves_existing_data(spark, warehouse):
    assert catalog.summarize_tables(warehouse).isEmpty()
    warehouse.table(layout.RAW_TRANSACTIONS).replace(
        make_raw_df(spark, [make_payment("kept")])
    )
    for _ in range(2):
        catalog.initialize_warehouse(warehouse)
    assert {
        name: table.read().count()
        for name, table in catalog.get_stored_tables(warehouse).items()
    } == {
        layout.RAW_TRANSACTIONS: 1,
        layout.PREDICTIONS: 0,
        layout.MODEL_REGISTRY: 0,
        layout.EXPERIMENT_LOG: 0,
        layout.RUN_LOG: 0,
    }
    assert set(values(catalog.summarize_tables(warehouse), "writes")) == {(1,)}


def test_views_return_current_rows_for_each_table_type(spark, warehouse):
    for version in (1, 2):
        df = spark.sql(f"SELECT 7L AS customer_id, {version}L AS version")
        warehouse.table(layout.FEATURES).replace(
            df.selectExpr("*", "localtimestamp() transaction_timestamp")
        )
        warehouse.log(layout.RUN_LOG).append(df)
        warehouse.outbox(layout.DRIFT_OUTBOX).append(df)
        KeyedTable.named(warehouse, layout.LIVE_PROFILES).upsert(df, f"batch-{version}")
    catalog.register_views(warehouse)
    expected = {
        "marts_fraud_features": [(2,)],
        "logs_runs": [(1,), (2,)],
        "outbox_performance_drift": [(1,), (2,)],
        "live_customer_profiles": [(2,)],
    }
    assert {view: values(spark.table(view), "version") for view in expected} == expected


def test_superseded_folders_include_only_overwritten_or_compacted_commits(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    df = spark.sql("SELECT 7L AS customer_id, 1 AS purchases")
    for tag in ("first", "second", "third"):
        warehouse.table(layout.FEATURES).replace(
            df.selectExpr("*", "localtimestamp() transaction_timestamp"), tag
        )
        warehouse.log(layout.RUN_LOG).append(df, tag)
        KeyedTable.named(warehouse, layout.LIVE_PROFILES).upsert(df, tag)
    oldest_commits = [
        warehouse.location(name).commits()[:2]
        for name in (layout.FEATURES, layout.LIVE_PROFILES)
    ]
    assert catalog.list_superseded_folders(warehouse) == [
        commit.path for commits in oldest_commits for commit in commits
    ]

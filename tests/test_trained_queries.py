"""Tests for model training queries on dirty data: row completeness and ranking quality on held-out rows."""

import os
from collections.abc import Callable

import pytest

from cardsift.queries import evaluation, live, scoring, training
from tests.support import (
    assert_same_rows,
    collect_by_key,
    compute_pairwise_auc,
    create_duckdb_connection,
    values,
)

TRAINING_PERIOD_FILTER = "trans_date_trans_time < '2020-10-01'"
TEST_PERIOD_FILTER = "trans_date_trans_time >= '2020-10-01'"


@pytest.fixture
def larger() -> str:
    """Return the path to the 100,000-transaction dataset, which is large enough for stable model metrics."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def count(data_dir) -> Callable[[str], int]:
    """Return a function that counts transactions with a non-null ID matching a SQL condition."""
    sql_template = "SELECT count(trans_num) FROM card_transactions WHERE {}"
    return (
        lambda condition: create_duckdb_connection(data_dir)
        .sql(sql_template.format(condition))
        .fetchall()[0][0]
    )


@pytest.mark.parametrize(
    "query", [training.train_baseline_model, training.train_full_model]
)
def test_holdout_recall_meets_threshold_for_both_classes(spark, data_dir, count, query):
    report = collect_by_key(query(spark, data_dir), "label")
    for label in (0, 1):
        assert report[label].class_rows == count(
            f"{TRAINING_PERIOD_FILTER} AND is_fraud = {label}"
        )
        assert report[label].recall_score >= 0.6


@pytest.mark.parametrize(
    ("query", "period"),
    [
        (scoring.score_test_period, TEST_PERIOD_FILTER),
        (scoring.score_baseline_period, "trans_date_trans_time >= '2020-06-01'"),
        (
            scoring.daily_run_with_quarantine,
            f"{TEST_PERIOD_FILTER} AND cc_num IS NOT NULL AND (amt < 0) IS NOT TRUE",
        ),
        (training.train_leak_free_model, TEST_PERIOD_FILTER),
    ],
    ids=["full", "baseline", "daily", "leak-free"],
)
def test_scores_every_row_in_period(spark, data_dir, query, period):
    scored_df = query(spark, data_dir)
    expected = create_duckdb_connection(data_dir).sql(
        f"SELECT trans_num, cc_num, amt, is_fraud FROM card_transactions WHERE trans_num IS NOT NULL AND {period}"
    )
    actual = values(
        scored_df, "transaction_id", "customer_id", "transaction_amount", "actual_fraud"
    )
    assert_same_rows(actual, expected.fetchall())
    holdout_df = scored_df.filter("transaction_timestamp >= TIMESTAMP_NTZ '2020-10-01'")
    assert (
        compute_pairwise_auc(values(holdout_df, "actual_fraud", "fraud_probability"))
        > 0.85
    )


def test_compares_all_four_models_on_full_test_period(spark, data_dir, count):
    models = evaluation.compare_trained_models(spark, data_dir).collect()
    assert [model.test_rows for model in models] == [
        count(f"{TEST_PERIOD_FILTER} AND is_fraud IN (0, 1)")
    ] * 4
    assert all(model.recall_score >= 0.5 and model.accuracy >= 0.9 for model in models)


def test_scores_each_feed_message_exactly_once(spark, data_dir):
    scored_df = live.stream_score_transactions(spark, data_dir)
    expected = create_duckdb_connection(data_dir).sql(
        "SELECT feed_id FROM transaction_feed WHERE trans_num IS NOT NULL"
    )
    assert_same_rows(values(scored_df, "feed_id"), expected.fetchall())
    assert (
        compute_pairwise_auc(values(scored_df, "actual_fraud", "fraud_probability"))
        > 0.8
    )


def test_models_meet_quality_thresholds_on_larger_dataset(spark, larger):
    auc_by_removed_group = dict(
        values(training.feature_ablation(spark, larger), "removed_group", "auc_roc")
    )
    assert (
        auc_by_removed_group["none"] >= 0.85
        and min(auc_by_removed_group.values()) >= 0.75
    )
    for model in evaluation.compare_trained_models(spark, larger).collect():
        assert model.recall_score >= 0.5 and model.accuracy >= 0.8
    top_features = set(
        collect_by_key(
            training.feature_importance(spark, larger).filter("importance_rank <= 3"),
            "feature",
        )
    )
    assert top_features & {
        "transaction_amount",
        "amount_z_score",
        "merchant_fraud_rate",
    }


def test_retrained_model_detects_fraud_and_is_promoted_only_if_f1_improves(
    spark, larger
):
    models = collect_by_key(training.retrain_and_promote(spark, larger), "model_role")
    champion = models["champion"]
    challenger = models["challenger"]
    assert challenger.tp >= 0.4 * challenger.test_frauds
    assert challenger.fp <= 0.2 * (challenger.test_rows - challenger.test_frauds)
    is_better = challenger.f1_score > champion.f1_score
    assert (challenger.in_service, champion.in_service) == (is_better, not is_better)

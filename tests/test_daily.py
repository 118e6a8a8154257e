"""Tests for the daily pipeline: failure handling, persisted outputs and their reuse on restart."""

from datetime import datetime

import pytest

from cardsift import layout
from cardsift.models.feature_sets import FULL
from cardsift.plans import alerting, features, scoring
from cardsift.plans.daily import DailyRun
from tests.support import (
    generate_learnable_payments,
    make_payment,
    make_raw_df,
    make_scored_df,
    values,
    verdict,
)

CLEAN_PAYMENTS = generate_learnable_payments(800)
TEST_PERIOD_ROW_COUNT = sum(
    row["trans_date_trans_time"] >= datetime(2020, 10, 1) for row in CLEAN_PAYMENTS
)
BLOCKING_PAYMENTS = [
    make_payment("refund", amt=-1e6),
    make_payment("no card", datetime(2020, 12, 1), cc_num=None),
]


def get_step_statuses(outcomes: dict) -> dict:
    return {
        step: (outcome.status, outcome.row_count) for step, outcome in outcomes.items()
    }


def read_logged_statuses(warehouse) -> list[str]:
    return [
        row.status
        for row in warehouse.log(layout.RUN_LOG)
        .read()
        .orderBy("run_timestamp")
        .collect()
    ]


def test_failed_quality_gate_preserves_previous_predictions(spark, warehouse, caplog):
    scoring.publish_predictions(
        warehouse, make_scored_df(spark, [verdict("yesterday", 0.95)])
    )
    outcomes = DailyRun(warehouse).execute(
        make_raw_df(
            spark, [*BLOCKING_PAYMENTS, make_payment("twice"), make_payment("twice")]
        )
    )
    assert get_step_statuses(outcomes) == {
        "features": ("SUCCESS", 4),
        "tests": ("FAILED", 4),
        "gate": ("FAILED", 2),
        "score": ("SKIPPED", 0),
        "alert": ("SKIPPED", None),
        "run": ("FAILED", None),
    }
    assert values(warehouse.table(layout.PREDICTIONS).read(), "transaction_id") == [
        ("yesterday",)
    ]
    assert not warehouse.outbox(layout.CRITICAL_ALERT_OUTBOX).exists()
    assert read_logged_statuses(warehouse) == ["FAILED"]
    assert "1 rows repeat a transaction id" in caplog.text


def test_duplicates_from_feature_build_violate_uniqueness_only_in_features_layer(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        features, "build_features", lambda staged_df: staged_df.union(staged_df)
    )
    DailyRun(warehouse).execute(make_raw_df(spark, BLOCKING_PAYMENTS))
    results_df = (
        warehouse.table(layout.DATA_TEST_RESULTS).read().filter("rule = 'unique'")
    )
    assert values(results_df, "layer", "violations") == [("features", 2), ("staged", 0)]


def test_scoring_fails_when_test_period_is_empty(spark, warehouse):
    outcomes = get_step_statuses(
        DailyRun(warehouse).execute(
            make_raw_df(spark, [make_payment("a"), make_payment("b", is_fraud=1)])
        )
    )
    assert [outcomes[step] for step in ("tests", "score", "run")] == [
        ("SUCCESS", 0),
        ("FAILED", 0),
        ("FAILED", None),
    ]


def test_data_test_and_alert_failures_do_not_fail_run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(alerting, "send_critical_alert", lambda *_: 1 / 0)
    outcomes = get_step_statuses(
        DailyRun(warehouse).execute(
            make_raw_df(spark, [*CLEAN_PAYMENTS, make_payment("odd", is_fraud=2)])
        )
    )
    assert [outcomes[step] for step in ("tests", "score")] == [
        ("FAILED", 1),
        ("SUCCESS", TEST_PERIOD_ROW_COUNT),
    ]
    assert [outcomes[step][0] for step in ("alert", "run")] == ["FAILED", "SUCCESS"]
    assert (
        values(warehouse.table(layout.PREDICTION_TEST_RESULTS).read(), "passed")
        == [(True,)] * 2
    )

    outcomes = get_step_statuses(DailyRun(warehouse, skip_alerts=True).execute(None))
    assert [outcomes[step][0] for step in ("features", "score", "alert")] == [
        "SKIPPED",
        "SUCCESS",
        "SKIPPED",
    ]
    assert read_logged_statuses(warehouse) == ["SUCCESS", "SUCCESS"]


def test_restart_reuses_committed_outputs_and_alerts_once(
    spark, warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    raw_df = make_raw_df(spark, CLEAN_PAYMENTS + BLOCKING_PAYMENTS)
    run = DailyRun(warehouse, quarantine=True, alert_limit=3)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(alerting, "mark_alerted", raise_interrupt)
        run.execute(raw_df)
    assert get_step_statuses(run.execute(raw_df))["score"] == (
        "SUCCESS",
        TEST_PERIOD_ROW_COUNT,
    )

    for name in (
        layout.FEATURES,
        layout.model(FULL.model_name),
        layout.CRITICAL_ALERT_OUTBOX,
    ):
        assert len(warehouse.location(name).commits()) == 1
    (message,) = warehouse.outbox(layout.CRITICAL_ALERT_OUTBOX).read().collect()
    alerted_df = warehouse.table(layout.PREDICTIONS).read().filter("alert_sent")
    assert values(alerted_df, "transaction_id") == [
        (txn_id,) for txn_id in sorted(message.transaction_ids)
    ]
    assert message.alert_count == 3
    assert values(
        warehouse.table(layout.QUARANTINED_TRANSACTIONS).read(),
        "trans_num",
        "broken_rules",
    ) == [
        ("no card", "null_customer"),
        ("refund", "negative_amount"),
    ]
    assert (
        warehouse.table(layout.FEATURES)
        .read()
        .filter("customer_avg_amount < 0")
        .isEmpty()
    )

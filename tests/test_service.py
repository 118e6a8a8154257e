"""Tests for scoring with the deployed model and backfilling scheduled runs."""

from datetime import date, datetime

import pytest

from cardsift import layout
from cardsift.errors import InsufficientDataError
from cardsift.plans import promotion, service
from cardsift.plans.backfill import backfill_runs
from cardsift.plans.daily import DailyRun
from tests.support import (
    make_feed_df,
    generate_learnable_payments,
    message,
    compute_pairwise_auc,
    make_raw_df,
    make_staged_df,
    values,
)


def compute_f1(rows: list, threshold: float) -> float:
    flagged_labels = [
        row.actual_fraud for row in rows if row.fraud_probability >= threshold
    ]
    return round(
        2
        * sum(flagged_labels)
        / (len(flagged_labels) + sum(row.actual_fraud for row in rows)),
        4,
    )


def test_model_is_selected_on_validation_and_promotion_applies_to_next_run(
    spark, warehouse
):
    # Labels before June 2020 are inverted, so every candidate performs poorly.
    rows = [
        (
            {**row, "is_fraud": 1 - row["is_fraud"]}
            if row["trans_date_trans_time"] < datetime(2020, 6, 1)
            else row
        )
        for row in generate_learnable_payments(1200, seed=2)
        if not datetime(2019, 2, 1)
        <= row["trans_date_trans_time"]
        < datetime(2020, 6, 1)
    ]
    scored = service.serve(warehouse, make_staged_df(spark, rows)).collect()
    validation = {
        feature_set.model_name: [
            row
            for row in scored
            if (row.period, row.model_name) == ("validation", feature_set.model_name)
        ]
        for feature_set in service.FEATURE_SETS
    }
    best_model = max(validation, key=lambda name: compute_f1(validation[name], 0.5))
    threshold = max(
        (n / 10 for n in range(1, 10)),
        key=lambda cutoff: compute_f1(validation[best_model], cutoff),
    )
    served = [row for row in scored if row.period == "service"]
    assert {(row.model_name, row.threshold) for row in served} == {
        (best_model, threshold)
    }
    assert len(served) == sum(
        row["trans_date_trans_time"] >= datetime(2020, 10, 1) for row in rows
    )
    assert all(
        row.predicted_fraud == (row.fraud_probability >= threshold) for row in scored
    )

    def compute_published_auc() -> float:
        return compute_pairwise_auc(
            values(
                warehouse.table(layout.PREDICTIONS).read(),
                "actual_fraud",
                "fraud_probability",
            )
        )

    assert compute_published_auc() < 0.5
    promotion.retrain_and_promote(warehouse, make_staged_df(spark, rows))
    DailyRun(warehouse, skip_alerts=True, in_service=True).execute(
        make_raw_df(spark, rows)
    )
    assert compute_published_auc() > 0.8


def test_all_candidates_share_one_category_risk_table(spark, warehouse, risk_learner):
    staged = make_staged_df(spark, generate_learnable_payments(400))
    scores = service.select_and_deploy_model(
        warehouse,
        service.build_leak_free_table(warehouse, staged, service.SELECTION_START),
    )
    assert scores.select("model_name").distinct().count() == 4
    assert risk_learner.call_count == 1


def test_empty_scoring_period_raises_without_deploying_model(spark, warehouse):
    with pytest.raises(InsufficientDataError, match="to score"):
        service.serve(
            warehouse,
            make_staged_df(spark, generate_learnable_payments(20)),
            cutoff=date(2030, 1, 1),
        )
    assert not warehouse.table(layout.ACTIVE_MODEL).exists()


def test_backfill_is_idempotent_when_single_day_is_rerun(spark, warehouse):
    def make_feed_message(
        feed_id: int, transaction_id: str | None, day: int, hour: int, **overrides
    ) -> dict:
        return message(
            feed_id,
            transaction_id,
            arrived_at=datetime(2021, 1, day, hour),
            **overrides
        )

    feed = make_feed_df(
        spark,
        [
            make_feed_message(1, "a", 1, 5, time=datetime(2021, 1, 1, 2), amt=900.0),
            make_feed_message(2, None, 1, 5),
            make_feed_message(3, "a", 1, 6),
            make_feed_message(4, "b", 2, 5, amt=-1.0),
            *(
                make_feed_message(5 + n, transaction_id, 4, 0)
                for n, transaction_id in enumerate("abb")
            ),
        ],
    )
    history = make_staged_df(spark, generate_learnable_payments(400))
    expected = [
        (date(2021, 1, 1), 2, 1, 1, 1, 0, False, 0, True),
        (date(2021, 1, 2), 2, 1, 1, 0, 0, False, 1, False),
        (date(2021, 1, 3), 0, 0, 0, 0, 0, False, 1, False),
        (date(2021, 1, 4), 3, 0, 3, 0, 1, True, 2, False),
    ]
    assert values(backfill_runs(warehouse, feed, history)) == expected
    assert (
        values(
            backfill_runs(warehouse, feed, history, date(2021, 1, 2), date(2021, 1, 2))
        )
        == expected[1:2]
    )
    assert values(warehouse.table(layout.RUN_PREDICTIONS).read(), "feed_id") == list(
        zip([1, 3, 5, 6, 7])
    )
    quarantined = warehouse.table(layout.RUN_QUARANTINE).read()
    assert values(quarantined, "feed_id", "broken_rules") == [
        (2, "null_id"),
        (4, "negative_amount"),
    ]
    assert values(warehouse.log(layout.RUN_LOG).read(), "status") == [("SUCCESS",)] * 5

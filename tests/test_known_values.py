"""Test reports on small datasets against hand-calculated values, including boundaries, nulls and ties."""

import math
from datetime import date, datetime

import pytest

from cardsift import schemas
from cardsift.models.registry import version_history
from cardsift.operators import (
    alerts,
    behaviour,
    comparison,
    detection,
    evaluation,
    investigation,
    monitoring,
    point_in_time,
    predictions,
    profiles,
    ranking,
    splits,
)
from cardsift.plans.loading import load_summary
from cardsift.sources.tables import from_records
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    make_feed_df,
    message,
    make_payment,
    make_raw_df,
    make_scored_df,
    make_staged_df,
    values,
    verdict,
)

DAY = NOON.date()
NEXT_DAY = after(days=1).date()

# Two fraudulent and two legitimate payments, one of each tied at 0.8, plus three rows with a null label or score.
SAMPLE_PREDICTIONS = [
    verdict("a", 0.9, 1, transaction_amount=100.0),
    verdict("b", 0.8, 1, transaction_amount=20.0, customer_id=2),
    verdict("c", 0.8, 0, transaction_amount=5.0),
    verdict("d", 0.1, 0, transaction_amount=1.0, customer_id=None),
    verdict("e", 0.5, None, transaction_amount=None),
    verdict("f", None, 1, transaction_amount=7.0),
    verdict("g", 0.2, None, transaction_amount=-3.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    return make_scored_df(spark, SAMPLE_PREDICTIONS)


def table(spark, schema, columns: str, *rows: tuple):
    return from_records(
        spark, [dict(zip(columns.split(), row)) for row in rows], schema
    )


def test_alert_redelivered_after_midnight_counts_as_duplicate(spark):
    before_midnight = datetime(2020, 3, 2, 23, 59)
    after_midnight = datetime(2020, 3, 3, 0, 1)
    attempts = [
        ("a", before_midnight, 200),
        ("a", after_midnight, 299),
        ("b", before_midnight, None),
        ("b", after_midnight, 300),
        *[("c", after_midnight, 200)] * 2,
    ]
    receipts_df = table(
        spark, schemas.ALERT_RECEIPTS, "transaction_id sent_at http_status", *attempts
    )
    assert values(alerts.delivery_report(receipts_df)) == [
        (DAY, 2, 1, 0, 1, 2, 1, 0),
        (NEXT_DAY, 4, 3, 1, 0, 3, 1, 2),
    ]


def test_daily_card_precision_includes_unlabelled_cards_in_top_k(spark):
    cards = [(0.99, None), (0.9, 1), (0.5, 0), (0.5, 1), (None, 1)]
    rows = [
        verdict("t", *card, customer_id=customer_id)
        for customer_id, card in enumerate(cards)
    ]
    assert values(detection.daily_card_precision(make_scored_df(spark, rows), 3)) == [
        (DAY, 4, 2, 3, 1, 1, 0.5, 0.5)
    ]


def test_cost_optimal_threshold_may_flag_nothing(scored):
    assert sorted(
        ranking.cost_optimal_thresholds(scored, [1.0, 10.0, 100.0, 500.0]).collect()
    ) == [
        (1.0, 0.8, 3, 2, 120.0, 0.0, 117.0),
        (10.0, 0.9, 1, 1, 100.0, 20.0, 90.0),
        (100.0, None, 0, 0, 0.0, 120.0, 0.0),
        (500.0, None, 0, 0, 0.0, 120.0, 0.0),
    ]


def test_prior_visits_exclude_rows_with_same_timestamp(spark):
    rows = [
        make_payment("a"),
        make_payment("b"),
        make_payment("c", after(hours=12)),
        make_payment("d", merchant=None),
        make_payment("e", None),
    ]
    familiarity_df = behaviour.merchant_familiarity(make_staged_df(spark, rows))
    assert values(
        familiarity_df,
        "transaction_id",
        "prior_visits",
        "is_first_visit",
        "days_since_last_visit",
    ) == [
        ("a", 0, True, None),
        ("b", 0, True, None),
        ("c", 2, False, 1),
    ]


def test_feed_latency_counts_early_and_undated_messages(spark):
    event_times = [after(hours=1), after(hours=-1), after(hours=-21), None]
    feed_df = make_feed_df(
        spark,
        [message(n, "t", time, arrived_at=NOON) for n, time in enumerate(event_times)],
    )
    assert_same_rows(
        monitoring.feed_latency(feed_df).collect(), [(DAY, 3, 1, -1.0, 1.0, 19.0, 21.0)]
    )


def test_outcome_summary_and_preview(scored):
    assert values(predictions.outcome_summary(scored)) == [
        (None, 3, 4.0),
        ("Correct - Caught Fraud", 2, 120.0),
        ("Correct - Normal", 1, 1.0),
        ("False Alarm", 1, 5.0),
    ]
    preview_df = predictions.preview(
        predictions.classify_outcomes(scored.union(scored)), 3
    )
    assert values(preview_df, "transaction_id", "fraud_prob_pct") == [
        ("a", 90.0),
        ("a", 90.0),
        ("b", 80.0),
    ]


def test_risk_summaries(scored):
    assert_same_rows(
        evaluation.risk_category_summary(scored).collect(),
        [
            ("high_risk", 1, 1, 1, 0.9, 100.0),
            ("medium_risk", 2, 1, 2, 0.8, 50.0),
            ("low_risk", 4, 1, 1, 0.8 / 3, 25.0),
        ],
    )
    assert values(predictions.high_risk_summary(predictions.high_risk(scored))) == [
        ("CRITICAL", 1, 100.0, 100.0),
        ("HIGH", 2, 12.5, 25.0),
        ("MEDIUM", 1, None, None),
    ]


def test_business_impact_threshold_is_inclusive(scored):
    assert_same_rows(
        evaluation.business_impact(scored, [0.1, 0.8, 0.9]).collect(),
        [
            (0.1, 120.0, 0.0, 6.0, 1.0, 1, 0),
            (0.8, 120.0, 0.0, 5.0, 1.0, 1, 0),
            (0.9, 100.0, 20.0, 0.0, 5 / 6, 0, 1),
        ],
    )


def test_calibration_bins_include_lower_bound(scored):
    assert_same_rows(
        evaluation.calibration_bins(scored, []).collect(),
        [
            (1, 1, 0, 0.1, 0.0, 0.01),
            (8, 2, 1, 0.8, 0.5, 0.34),
            (9, 1, 1, 0.9, 1.0, 0.01),
        ],
    )


def test_tied_scores_share_precision_recall_point_and_gains_bucket(scored):
    assert_same_rows(
        ranking.precision_recall_curve(scored).collect(),
        [
            (0.9, 1, 0, 1, 2, 1.0, 0.5, 2 / 3, 0.0),
            (0.8, 2, 1, 0, 1, 2 / 3, 1.0, 0.8, 0.5),
            (0.1, 2, 2, 0, 0, 0.5, 1.0, 2 / 3, 1.0),
        ],
    )
    assert_same_rows(
        ranking.gains_table(scored).collect(),
        [
            (1, 1, 1, 1, 1, 0.5, 2.0),
            (26, 2, 1, 3, 2, 1.0, 4 / 3),
            (76, 1, 0, 4, 2, 1.0, 1.0),
        ],
    )


def test_errors_by_segment_computes_age_in_calendar_years(spark, scored):
    cardholder_rows = [
        make_payment("t", dob=date(1990, 12, 31)),
        make_payment("t", cc_num=2, dob=date(1991, 1, 1), gender=None),
    ]
    assert values(
        evaluation.errors_by_segment(
            scored, profiles.cardholders(make_raw_df(spark, cardholder_rows))
        )
    ) == [
        ("F", "30_49", 1, 1, 0, 0, 1.0, 0.0),
        ("unknown", "under_30", 1, 0, 0, 0, None, 0.0),
        ("unknown", "unknown", 0, 0, 0, 1, 0.0, None),
    ]


def test_models_are_compared_only_where_both_have_predictions(spark):
    preds_by_model = {"x": [1, 1, 0, 1, 1], "y": [0, 0, 1, 1, None]}
    rows = [
        (model, str(n), 1, pred)
        for model, preds in preds_by_model.items()
        for n, pred in enumerate(preds)
    ]
    scores_df = table(
        spark,
        schemas.CANDIDATE_SCORES,
        "model_name transaction_id actual_fraud predicted_fraud",
        *rows * 2,
    )
    assert_same_rows(
        comparison.pairwise_disagreement(scores_df).collect(),
        [("x", "y", 4, 3, 2, 1, 1 / 3)],
    )


def test_label_summaries(spark):
    cutoff = datetime(2020, 10, 1)
    rows = [
        make_payment("fraud", is_fraud=1),
        *[make_payment("honest", cc_num=2)] * 3,
        make_payment("on the cutoff", cutoff, cc_num=None, is_fraud=1),
        make_payment("undated", None, is_fraud=None),
    ]
    staged_df = make_staged_df(spark, rows)
    assert values(load_summary(make_raw_df(spark, [*rows, make_payment(None)]))) == [
        (7, 33.333)
    ]
    assert values(profiles.merchant_profiles(staged_df)) == [
        ("Corner Shop", 6, 2, 5, 0.4, 1)
    ]
    class_balance_df = splits.class_balance(splits.training_rows(staged_df, cutoff))
    assert_same_rows(
        class_balance_df.collect(), [(0, 3, 75.0, 2 / 3), (1, 1, 25.0, 2.0)]
    )
    assert values(splits.split_summary(staged_df, cutoff, date(2030, 1, 1))) == [
        ("baseline_test", 0, 0, 0, None, None, None),
        ("test", 1, 1, 1, 100.0, cutoff, cutoff),
        ("train", 4, 4, 1, 25.0, NOON, NOON),
        ("undated", 1, 0, 0, None, None, None),
    ]


def test_velocity_acceleration_treats_inactive_days_as_zero(spark):
    rows = [
        make_payment(txn_id, after(days=day))
        for txn_id, day in zip("aabcdef", [0, 0, 1, 1, 1, 3, 9])
    ]
    assert [
        row[2:]
        for row in values(behaviour.velocity_acceleration(make_staged_df(spark, rows)))
    ] == [
        (1, 1, 1, 0, None),
        (3, 2, 1, 1, 21.0),
        (1, 1, 4, 4, 1.75),
        (1, 1, 1, 1, 7.0),
    ]


def test_merchant_distance_along_meridian(spark):
    rows = [
        make_payment(txn_id, merch_lat=latitude)
        for txn_id, latitude in zip("abcd", [30.0, 32.0, 999.0, None])
    ]
    actual = values(
        behaviour.merchant_distance(
            make_staged_df(spark, rows, *behaviour.MERCHANT_POINT)
        )
    )
    assert [row[-1] for row in actual] == [0.0, 2.0, None, None]
    assert actual[1][3:5] == pytest.approx((222.39, 111.19), abs=0.01)


def test_three_category_sequence_may_span_exactly_24_hours(spark):
    steps = [
        ("a", 0, 0),
        ("b", 1, 0),
        (None, 2, 0),
        ("c", 24, 1),
        ("c", 24, 0),
        ("d", 25.5, 1),
    ]
    rows = [
        make_payment(
            str(category), after(hours=hours), category=category, is_fraud=label
        )
        for category, hours, label in steps
    ]
    assert values(behaviour.category_sequences(make_staged_df(spark, rows))) == [
        ("a", "b", "c", 1, 1, 1, 1.0)
    ]


def test_leakage_is_measured_only_for_rows_with_history(spark):
    rows = [
        make_payment("a", is_fraud=1),
        make_payment("b", amt=20.0),
        make_payment("c", after(hours=1), amt=60.0),
    ]
    assert_same_rows(
        point_in_time.leakage_audit(make_staged_df(spark, rows))
        .drop("month_start")
        .collect(),
        [(0, 2, 1, 15.0, 1 / 3, 0.5), (1, 1, 0, None, None, None)],
    )


def test_distributions_and_correlations_skip_nulls_per_feature(spark):
    schema = schemas.build_schema(
        is_fraud=schemas.INT, x=schemas.DOUBLE, y=schemas.INT, flag=schemas.BOOLEAN
    )
    rows = [
        (0, 1.0, 1, True),
        (0, 2.0, 3, True),
        (0, 3.0, 2, True),
        (1, None, 2, False),
        (2, 9.0, 9, False),
    ]
    features_df = table(spark, schema, "is_fraud x y flag", *rows)
    assert_same_rows(
        monitoring.feature_distribution(features_df, ["x"]).collect(),
        [("x", 0, 3, 0, 2.0, 1.0, 1.0, 2.0, 3.0), ("x", 1, 0, 1, *[None] * 5)],
    )
    assert_same_rows(
        monitoring.input_correlations(features_df, ["y", "x", "flag"]).collect(),
        [("flag", "x", 3, None), ("flag", "y", 4, 0.0), ("x", "y", 3, 0.5)],
    )
    assert values(monitoring.input_correlations(features_df.limit(0), ["x", "y"])) == [
        ("x", "y", 0, None)
    ]


def test_monthly_drift_includes_empty_bins_in_psi(spark):
    rows = [
        make_payment("a"),
        make_payment("b", category=None),
        make_payment("c", datetime(2020, 10, 1, 12)),
    ]
    drift_df = monitoring.monthly_drift(
        make_staged_df(spark, rows), date(2020, 10, 1)
    ).filter("psi > 1e-9")
    psi = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert_same_rows(
        drift_df.collect(), [(date(2020, 10, 1), "merchant_category", 1, psi)]
    )


def test_fraud_cube_distinguishes_null_state_from_rollup_total(spark):
    rows = [
        make_payment("a", is_fraud=1),
        make_payment("b", state=None, is_fraud=2, amt=None),
        make_payment("undated", None),
    ]
    cube_df = monitoring.fraud_cube(make_staged_df(spark, rows)).filter(
        "rollup_level IN (5, 7)"
    )
    assert values(cube_df.drop("month_start", "category")) == [
        (5, None, 1, 1, 0, 0.0, 0.0, None),
        (5, "TX", 1, 1, 1, 10.0, 10.0, 1.0),
        (7, None, 2, 1, 1, 10.0, 10.0, 1.0),
    ]


def test_version_history_breaks_timestamp_ties_by_version_name(spark):
    entries = [
        ("m", "1", NOON, 0.5),
        ("m", "1", NOON, 0.5),
        ("m", "2", NOON, 0.75),
        ("m", "0", after(days=1), None),
    ]
    registry_df = table(
        spark,
        schemas.MODEL_REGISTRY,
        "model_name model_version training_date f1_score",
        *entries,
    )
    actual = values(
        version_history(registry_df), "recency_rank", "model_version", "f1_change"
    )
    assert actual == [(1, "0", None), (2, "2", 0.25), (3, "1", None)]


def test_transaction_is_matched_to_nearest_alert(spark):
    def make_row(
        txn_id: str, hours: float, probability: float | None = 0.1, **overrides
    ) -> dict:
        return verdict(
            txn_id, probability, transaction_timestamp=after(hours=hours), **overrides
        )

    rows = [
        *[
            make_row("B", 0, 0.9),
            make_row("A", 0, 0.2),
            make_row("A", 0, 0.95),
            make_row("C", 10, 1.0),
        ],
        *[
            make_row("beside", 0, None),
            make_row("between", 5),
            make_row("nearer", 6),
            make_row("a day before", -24),
            make_row("too far", 34.001),
        ],
        *[
            make_row("no card", 0, 0.9, customer_id=None),
            make_row("stranger", 0, customer_id=None),
            make_row("other", 0, customer_id=2),
        ],
    ]
    context_df = investigation.alert_context(make_scored_df(spark, rows))
    assert values(
        context_df, "transaction_id", "alert_transaction_id", "seconds_from_alert"
    ) == [
        *((txn_id, txn_id, 0.0) for txn_id in "ABC"),
        ("a day before", "A", -86_400.0),
        ("beside", "A", 0.0),
        ("between", "A", 18_000.0),
        ("nearer", "C", -14_400.0),
        ("no card", "no card", 0.0),
    ]

"""Tests for alert selection, message formatting, rate limiting and delivery tracking."""

from datetime import date, datetime

from cardsift import layout, schemas
from cardsift.operators import alerts
from cardsift.plans import alerting
from cardsift.sources.tables import from_records
from tests.support import after, make_scored_df, values, verdict


def make_critical_scores_df(spark, count: int):
    return make_scored_df(
        spark,
        [verdict(f"t{n:02d}", 0.99 - n / 1000) for n in range(count)]
        + [verdict("no", 0.8999)],
    )


def test_message_rounds_half_up_and_formats_null_amounts(spark):
    rows = [
        verdict(
            "a",
            1.0,
            transaction_amount=1234.505,
            transaction_timestamp=datetime(2021, 3, 14, 2, 30, 0, 999999),
        ),
        verdict("b", 0.97105, transaction_amount=-7.0),
        verdict("c", 0.9, transaction_amount=None),
    ]
    message = alerts.alert_message(
        alerts.top_critical(make_scored_df(spark, rows))
    ).first()
    assert message.header == "CRITICAL Fraud Alert: 3 transactions detected"
    assert (message.total_at_risk, message.footer) == ("$1,227.51", None)
    assert message.details.splitlines() == [
        "a | $1,234.51 | 100.00% | 2021-03-14 02:30:00",
        "b | $-7.00 | 97.11% | 2020-03-02 12:00:00",
        "c | n/a | 90.00% | 2020-03-02 12:00:00",
    ]


def test_send_critical_alert_is_idempotent(spark, warehouse):
    for _ in range(2):
        alert = alerting.send_critical_alert(
            warehouse, make_critical_scores_df(spark, 12), limit=7
        )
    assert values(alert.transactions, "alert_rank", "transaction_id") == [
        (n + 1, f"t{n:02d}") for n in range(7)
    ]
    (message,) = warehouse.outbox(layout.CRITICAL_ALERT_OUTBOX).read().collect()
    assert (
        message.alert_count,
        message.total_at_risk,
        len(message.details.splitlines()),
    ) == (7, "$70.00", 5)
    assert message.footer == "2 more high-risk transactions not shown"


def test_no_alert_is_sent_in_dry_run_or_without_critical_rows(spark, warehouse):
    assert (
        alerting.send_critical_alert(
            warehouse, make_critical_scores_df(spark, 1), dry_run=True
        ).message.alert_count
        == 1
    )
    assert (
        alerting.send_critical_alert(
            warehouse, make_critical_scores_df(spark, 0)
        ).message
        is None
    )
    assert not warehouse.outbox(layout.CRITICAL_ALERT_OUTBOX).exists()


def test_rate_limit_allows_two_daily_alerts_per_customer_and_exempts_null_customer_ids(
    spark,
):
    rows = [
        verdict("first", 0.9),
        verdict("first", 0.99),
        verdict("second", 0.95),
        verdict("third", 0.95, transaction_timestamp=after(hours=1)),
        verdict("next day", 0.9, transaction_timestamp=after(hours=12)),
        *(verdict(f"no card {n}", 0.9, customer_id=None) for n in range(3)),
    ]
    assert values(
        alerts.rate_limit(make_scored_df(spark, rows)),
        "transaction_id",
        "daily_rank",
        "decision",
    ) == [
        ("first", 1, "send"),
        ("next day", 1, "send"),
        *((f"no card {n}", 1, "send") for n in range(3)),
        ("second", 2, "send"),
        ("third", 3, "suppress"),
    ]


def test_apply_receipts_does_not_duplicate_rows_or_reset_alert_sent(spark, warehouse):
    predictions = [verdict("delivered", 0.9)] * 2 + [
        verdict("failed", 0.9),
        verdict("earlier", 0.9, alert_sent=True),
    ]
    warehouse.table(layout.PREDICTIONS).replace(make_scored_df(spark, predictions))
    attempts = [
        ("delivered", None),
        ("delivered", 299),
        ("delivered", 200),
        ("failed", 300),
        ("unknown", 200),
    ]
    receipts = [
        {
            "receipt_id": n,
            "transaction_id": transaction_id,
            "sent_at": after(minutes=n),
            "http_status": status,
        }
        for n, (transaction_id, status) in enumerate(attempts)
    ]
    for _ in range(2):
        updated_df = alerting.apply_receipts(
            warehouse, from_records(spark, receipts, schemas.ALERT_RECEIPTS)
        )
        assert values(
            updated_df, "transaction_id", "alert_sent", "attempts", "first_delivered_at"
        ) == [
            *[("delivered", True, 3, after(minutes=1))] * 2,
            ("earlier", True, 0, None),
            ("failed", False, 1, None),
        ]
    assert "merchant_category" in updated_df.columns


def test_sends_one_drift_alert_per_degraded_week(spark, warehouse):
    def make_week(
        week_offset: int, true_positives: int, false_negatives: int
    ) -> list[dict]:
        time = after(weeks=week_offset)
        return [
            verdict("t", p, 1, transaction_timestamp=time)
            for p in [0.9] * true_positives + [0.1] * false_negatives
        ]

    # The second week's F1 is exactly 90% of the first week's; the last week has no recent history as a baseline.
    scored_df = make_scored_df(
        spark,
        make_week(0, 5, 0)
        + make_week(1, 9, 2)
        + make_week(2, 1, 5)
        + make_week(7, 0, 5),
    )
    for _ in range(2):
        weekly_df = alerting.monitor_weekly_performance(warehouse, scored_df)
    assert [
        degraded for _, degraded in values(weekly_df, "week_start", "degraded")
    ] == [False, False, True, False]
    assert values(warehouse.outbox(layout.DRIFT_OUTBOX).read(), "week_start") == [
        (str(date(2020, 3, 16)),)
    ]

"""Tests for streaming jobs with late-arriving messages, corrections and mid-batch failures."""

import random
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cardsift import layout, schemas
from cardsift.plans.scoring import LIVE_MODEL
from cardsift.sources import daily_log, files
from cardsift.sources.daily_log import DailyLog
from cardsift.sources.tables import from_records
from cardsift.streaming import dispatch, feed, scores, scoring
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    make_feed_df,
    generate_learnable_payments,
    message,
    compute_pairwise_auc,
    make_payment,
    make_scored_df,
    make_staged_df,
    values,
    verdict,
)


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch) -> Callable[..., None]:
    """Return a runner that writes each batch (one DataFrame per input stream) and then runs the job.

    A failure is injected right after the job's first write in the last batch, and the job is then restarted.
    """

    def touch_then_fail(touch: Callable, *args) -> None:
        touch(*args)
        raise OSError("crashed")

    def run_job(job: Callable, *batches: DataFrame | Sequence[DataFrame]) -> None:
        input_batches = [
            [batch] if isinstance(batch, DataFrame) else batch for batch in batches
        ]
        source_schemas = {
            str(tmp_path / f"inbox {n}"): df.schema
            for n, df in enumerate(input_batches[0])
        }

        def process_available() -> None:
            streams = [
                spark.readStream.schema(schema).parquet(path)
                for path, schema in source_schemas.items()
            ]
            job(warehouse, *streams).trigger(
                availableNow=True
            ).start().awaitTermination()

        for batch_dfs in input_batches:
            for df, path in zip(batch_dfs, source_schemas):
                df.write.mode("append").parquet(path)
            if batch_dfs is input_batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(files, "touch", partial(touch_then_fail, files.touch))
                    process_available()
            process_available()

    return run_job


def test_ingest_deduplicates_message_versions(spark, warehouse, run):
    first_batch = [
        message(2, "a"),
        message(1, "a"),
        message(3, None),
        message(4, "undated", None, job=None),
    ]
    second_batch = [
        message(5, "a", arrived_at=after(days=90)),
        message(6, "a", amt=11.0, arrived_at=after(days=90)),
        message(7, "undated", None, job=None, arrived_at=after(days=90)),
        message(8, "on the limit", after(days=89), arrived_at=after(days=90)),
        message(9, None, arrived_at=after(days=90)),
    ]
    run(
        feed.ingest, make_feed_df(spark, first_batch), make_feed_df(spark, second_batch)
    )
    landed_df = warehouse.log(layout.LANDED_MESSAGES).read()
    assert values(landed_df, "feed_id", "is_late") == [
        (1, False),
        (4, False),
        (6, True),
        (8, False),
    ]
    assert values(warehouse.log(layout.UNLANDED_MESSAGES).read(), "feed_id") == [
        (3,),
        (9,),
    ]


def test_corrections_replace_original_values_in_profiles(spark, warehouse, run):
    originals = [
        message(1, "kept", amt=5.0),
        message(2, "lowered", amt=900.0),
        message(3, "moved", cc_num=2, amt=7.0),
        message(4, "untouched", cc_num=4, amt=None),
        message(5, "loses its card", cc_num=5),
    ]
    corrections = [
        message(6, "lowered", amt=5.0),
        message(7, "moved", None, cc_num=3),
        message(8, "loses its card", cc_num=None),
    ]
    run(
        feed.maintain_profiles,
        make_feed_df(spark, originals),
        make_feed_df(spark, corrections),
    )
    assert values(feed.profile_table(warehouse).read()) == [
        (1, 2, 5.0, 0.0, 5.0, NOON),
        (3, 1, 10.0, None, 10.0, None),
        (4, 1, None, None, None, NOON),
    ]


def test_velocity_is_computed_as_of_arrival(spark, warehouse, run):
    rng = random.Random(5)
    messages = [
        message(
            n,
            f"t{rng.randrange(150)}",
            after(hours=12 * rng.randrange(60)),
            cc_num=rng.choice([1, 1, 2, n]),
        )
        for n in range(180)
    ]
    seen, expected = {}, []
    for msg in messages:
        card, event_time = msg["cc_num"], msg["trans_date_trans_time"]
        if (card, msg["trans_num"]) not in seen:
            ages = [
                (event_time - t).total_seconds() / 60
                for (c, _), t in seen.items()
                if c == card and t <= event_time
            ]
            window_counts = [sum(age <= days * 1440 for age in ages) for days in (1, 7)]
            expected.append(
                (msg["feed_id"], *window_counts, int(min(ages)) if ages else None)
            )
            seen[card, msg["trans_num"]] = event_time

    run(
        feed.count_velocity,
        *(
            make_feed_df(spark, batch)
            for batch in (messages[:1], messages[1:100], messages[100:])
        ),
    )
    velocity_df = warehouse.log(layout.LIVE_VELOCITY).read()
    assert (
        values(
            velocity_df,
            "feed_id",
            "txns_last_24h",
            "txns_last_7d",
            "minutes_since_last_txn",
        )
        == expected
    )


def test_hourly_volume_keeps_late_messages_and_counts_them_separately(
    spark, warehouse, run
):
    on_time = [
        message(1, "a", is_fraud=1),
        message(2, "b", after(minutes=59), category=None, amt=None),
    ]
    late = [
        message(3, "a", arrived_at=after(days=1)),
        message(4, "c", is_fraud=1, arrived_at=after(days=200)),
    ]
    run(
        feed.track_hourly_volume,
        make_feed_df(spark, on_time),
        make_feed_df(spark, late),
    )
    assert values(feed.hourly_volume_table(warehouse).read()) == [
        (NOON, None, 1, 0, 0.0, 0),
        (NOON, "grocery", 2, 1, 20.0, 1),
    ]


def test_late_transaction_merges_adjacent_bursts(spark, warehouse, run):
    first_batch = [
        message(n, f"t{n}", after(minutes=minute))
        for n, minute in enumerate([0, 1, 2, 62, 63, 64, 95])
    ]
    other_card = [message(10 + n, f"t{n}", cc_num=2, amt=None) for n in range(3)]
    second_batch = [
        message(20, "bridge", after(minutes=32)),
        message(21, "t0", amt=15.0),
        message(22, "t1", after(minutes=1)),
    ]
    run(
        feed.detect_bursts,
        make_feed_df(spark, first_batch + other_card),
        make_feed_df(spark, second_batch),
    )
    assert values(feed.burst_table(warehouse).read()) == [
        (1, NOON, after(minutes=64), 7, 75.0),
        (2, NOON, NOON, 3, 0.0),
    ]


def test_enrichment_uses_only_historical_data(spark, warehouse, run):
    payments = [
        make_payment("h1", amt=10.0, is_fraud=1),
        make_payment("h2", amt=30.0),
        make_payment("h3", amt=20.0),
    ]
    history_df = make_staged_df(spark, payments)
    first_batch = [message(1, "big", amt=50.0, city="Elsewhere")]
    second_batch = [
        message(2, "smaller", amt=40.0),
        message(3, "stranger", cc_num=9, merchant=None),
        message(4, None),
    ]
    run(
        partial(scoring.enrich, history=history_df),
        make_feed_df(spark, first_batch),
        make_feed_df(spark, second_batch),
    )
    assert_same_rows(
        warehouse.log(layout.LIVE_ENRICHED)
        .read()
        .drop("transaction_id", "customer_id")
        .collect(),
        [
            (1, 50.0, True, 20.0, 3.0, 1 / 3, True, True),
            (2, 40.0, True, 20.0, 2.0, 1 / 3, False, True),
            (3, 10.0, False, None, 0.0, None, False, True),
        ],
    )


def test_live_scoring_is_accurate_and_writes_critical_scores_to_outbox(
    spark, warehouse, run
):
    history_df = make_staged_df(spark, generate_learnable_payments(800))
    messages = [
        {**message(n, None), **row}
        for n, row in enumerate(generate_learnable_payments(300, seed=9))
    ]
    unlabelled_copy = {**messages[0], "feed_id": 1000, "is_fraud": None}
    unknown = message(
        1001, "unknown", None, cc_num=None, amt=None, category="never seen"
    )
    batches = make_feed_df(spark, messages[:150]), make_feed_df(
        spark, [*messages[150:], unlabelled_copy, unknown]
    )
    run(partial(scoring.score, history=history_df), *batches)

    predictions_df = warehouse.log(layout.LIVE_PREDICTIONS).read()
    probability_by_id = dict(values(predictions_df, "feed_id", "fraud_probability"))
    assert predictions_df.count() == len(probability_by_id) == 302
    assert (
        probability_by_id[1000] == probability_by_id[0]
        and 0 <= probability_by_id[1001] <= 1
    )
    assert (
        compute_pairwise_auc(
            values(predictions_df, "actual_fraud", "fraud_probability")
        )
        > 0.95
    )
    critical_ids = [(feed_id,) for feed_id, p in probability_by_id.items() if p >= 0.9]
    assert (
        critical_ids
        and values(warehouse.outbox(layout.LIVE_SCORE_OUTBOX).read(), "feed_id")
        == critical_ids
    )
    assert len(warehouse.location(layout.model(LIVE_MODEL)).commits()) == 1


def test_rescored_transaction_triggers_one_notification(spark, warehouse, run):
    initial = [
        verdict("a", 0.9),
        verdict("a", 0.9),
        verdict("b", 0.5),
        verdict("known", 0.99, alert_sent=True),
    ]
    rescored = [
        verdict("a", 0.99, customer_id=None, transaction_timestamp=after(days=-99)),
        verdict("b", 0.95),
    ]
    run(
        scores.raise_alerts,
        make_scored_df(spark, initial),
        make_scored_df(spark, rescored),
    )
    notifications_df = warehouse.outbox(layout.LIVE_ALERT_OUTBOX).read()
    assert values(notifications_df, "transaction_id", "fraud_probability") == [
        ("a", 0.9),
        ("b", 0.95),
    ]
    assert values(scores.open_alert_table(warehouse).read()) == [
        ("a", 1, after(days=-99), 10.0, 0.99, 3),
        ("b", 1, NOON, 10.0, 0.95, 1),
    ]


def test_receipts_match_alerts_regardless_of_arrival_order(spark, warehouse, run):
    def make_receipts_df(*attempts: tuple[str, datetime, int | None]) -> DataFrame:
        records = [
            dict(zip(["transaction_id", "sent_at", "http_status"], attempt))
            for attempt in attempts
        ]
        return from_records(spark, records, schemas.ALERT_RECEIPTS)

    first_df = make_scored_df(
        spark,
        [
            verdict(txn_id, 0.9)
            for txn_id in ("just in time", "too late", "never tried")
        ],
    )
    second_df = make_scored_df(
        spark, [verdict("receipt first", 0.9), verdict("too late", 0.95)]
    )
    run(
        scores.track_deliveries,
        [
            first_df,
            make_receipts_df(
                ("receipt first", NOON, 204),
                ("too late", after(seconds=-1), 200),
                ("too late", NOON, None),
            ),
        ],
        [
            second_df,
            make_receipts_df(
                ("just in time", after(days=1), 200),
                ("too late", after(days=1, seconds=1), 200),
            ),
        ],
    )
    assert values(scores.undelivered_alert_table(warehouse).read()) == [
        ("never tried", NOON, 0.9, 0),
        ("too late", NOON, 0.95, 1),
    ]


def test_late_score_updates_all_seven_sliding_windows(spark, warehouse, run):
    late = verdict("late", 0.1, 1, transaction_timestamp=after(days=-6))
    run(
        scores.track_performance,
        make_scored_df(spark, [verdict("caught", 0.9, 1)]),
        make_scored_df(spark, [late]),
    )
    windows = values(
        scores.rolling_performance_table(warehouse).read(),
        "window_start",
        "row_count",
        "recall_score",
    )
    assert [row[1:] for row in windows] == [(1, 0.0)] * 6 + [(2, 0.5)] + [(1, 1.0)] * 6


def test_dispatch_deduplicates_transactions_and_limits_cards_to_two_daily_notifications(
    spark, warehouse, run
):
    def make_responses_df(start_id: int, *rows: dict) -> DataFrame:
        # Mock classifier responses; a missing probability makes the payload unparseable.
        payloads = [
            f'{{"probability": [0, {row["fraud_probability"]}]}}' for row in rows
        ]
        records = [
            {**row, "response_id": start_id + n, "prediction_result": payloads[n]}
            for n, row in enumerate(rows)
        ]
        return from_records(spark, records, schemas.CLASSIFIER_RESPONSES)

    first_df = make_responses_df(
        0, *map(verdict, ["known", "a", "b", "a", "c"], [0.99, 0.9, 0.89, 1.0, None])
    )
    second_df = make_responses_df(
        10,
        verdict("a", 0.95),
        verdict("b", 0.91),
        verdict("third", 1.0),
        verdict("late", 0.9, transaction_timestamp=after(days=-1)),
        *(verdict(f"no card {n}", 0.9, customer_id=None) for n in range(3)),
    )
    existing_df = make_scored_df(
        spark,
        [
            verdict("known", 0.1, alert_sent=True),
            verdict("known", 0.1),
            verdict("a", 0.1),
        ],
    )
    run(partial(dispatch.dispatch_alerts, predictions=existing_df), first_df, second_df)
    sent_ids = [1, 11, 13, 14, 15, 16]
    decisions = values(
        warehouse.log(layout.ALERT_DECISIONS).read(), "response_id", "decision"
    )
    assert decisions == sorted(
        [(0, "already_alerted"), (12, "suppress"), *((n, "send") for n in sent_ids)]
    )
    assert values(
        warehouse.outbox(layout.DISPATCH_OUTBOX).read(), "response_id"
    ) == list(zip(sent_ids))
    assert values(
        warehouse.log(layout.UNPARSEABLE_RESPONSES).read(), "transaction_id"
    ) == [("c",)]


def test_live_alerts_respect_daily_limit_and_use_rocksdb_state_store(
    spark, warehouse, run, tmp_path
):
    run(
        partial(scores.raise_alerts, per_day=1),
        make_scored_df(spark, [verdict("likely", 0.9), verdict("sure", 1.0)]),
    )
    assert values(
        warehouse.outbox(layout.LIVE_ALERT_OUTBOX).read(), "transaction_id"
    ) == [("sure",)]
    assert scores.open_alert_table(warehouse).read().count() == 2
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))


@pytest.mark.parametrize(
    "job",
    [
        feed.maintain_profiles,
        feed.count_velocity,
        feed.detect_bursts,
        scores.track_deliveries,
    ],
)
def test_history_rows_read_do_not_grow_with_batch_count(spark, run, monkeypatch, job):
    rows_read = []
    original_with_filed = DailyLog._with_filed

    def spy_with_filed(log: DailyLog, *args) -> DataFrame:
        df = original_with_filed(log, *args)
        rows_read.append(df.count())
        return df

    def make_batch(batch_id: int) -> list[DataFrame]:
        event_time = after(days=10 * batch_id)
        if job is scores.track_deliveries:
            alert = verdict("same id", 0.9, transaction_timestamp=event_time)
            return [
                make_scored_df(spark, [alert]),
                from_records(spark, [], schemas.ALERT_RECEIPTS),
            ]
        return [make_feed_df(spark, [message(batch_id, f"t{batch_id}", event_time)])]

    monkeypatch.setattr(DailyLog, "_with_filed", spy_with_filed)
    monkeypatch.setattr(daily_log, "COMPACT_AFTER", 1)
    run(job, *map(make_batch, range(3)))
    # Compacting a batch reads its own row; rows for the same card or ID from ten days earlier are never read.
    assert max(rows_read) == 1 and sum(rows_read) == (
        6 if job is feed.detect_bursts else 3
    )

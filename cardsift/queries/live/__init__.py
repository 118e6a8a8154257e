"""Queries that backfill streaming jobs from stored tables and return their final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardsift import layout
from cardsift.queries.inputs import staged_transactions
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse
from cardsift.streaming import dispatch, feed, scores, scoring
from cardsift.streaming.batches import ReplaySource, replay

# Sort column used to replay each table.
REPLAY_ORDER = {
    "transaction_feed": "arrived_at",
    "scored_transactions": "transaction_timestamp",
    "alert_receipts": "sent_at",
    "classifier_responses": "response_id",
}


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *tables: str
) -> Warehouse:
    warehouse = Warehouse.transient(spark)
    replay_sources = [
        ReplaySource(read_table(spark, data_dir, name), REPLAY_ORDER[name])
        for name in tables
    ]
    replay(partial(job, warehouse), *replay_sources)
    return warehouse


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once, deduplicating redeliveries and flagging late messages."""
    return (
        _backfill(spark, data_dir, feed.ingest, "transaction_feed")
        .log(layout.LANDED_MESSAGES)
        .read()
    )


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update spending profiles from the feed, with corrections superseding the original transactions."""
    return feed.profile_table(
        _backfill(spark, data_dir, feed.maintain_profiles, "transaction_feed")
    ).read()


def stream_velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's velocity features from the data available at arrival time."""
    return (
        _backfill(spark, data_dir, feed.count_velocity, "transaction_feed")
        .log(layout.LIVE_VELOCITY)
        .read()
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly volume per category for a live dashboard, counting late messages separately."""
    return feed.hourly_volume_table(
        _backfill(spark, data_dir, feed.track_hourly_volume, "transaction_feed")
    ).read()


def stream_spending_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more purchases in quick succession on one card."""
    return feed.burst_table(
        _backfill(spark, data_dir, feed.detect_bursts, "transaction_feed")
    ).read()


def stream_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming transactions with historical card and merchant statistics."""
    job = partial(scoring.enrich, history=staged_transactions(spark, data_dir))
    return (
        _backfill(spark, data_dir, job, "transaction_feed")
        .log(layout.LIVE_ENRICHED)
        .read()
    )


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming transactions with a saved baseline model, also writing critical ones to an outbox."""
    job = partial(scoring.score, history=staged_transactions(spark, data_dir))
    return (
        _backfill(spark, data_dir, job, "transaction_feed")
        .log(layout.LIVE_PREDICTIONS)
        .read()
    )


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open one alert per critical transaction, deduplicating rescored and redelivered records."""
    return scores.open_alert_table(
        _backfill(spark, data_dir, scores.raise_alerts, "scored_transactions")
    ).read()


def stream_alert_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch decision for each transaction's first critical classifier response.

    An alert is sent, suppressed by the rate limit of two per card per day, or marked as already known.
    """
    job = partial(
        dispatch.dispatch_alerts,
        predictions=read_table(spark, data_dir, "scored_transactions"),
    )
    return (
        _backfill(spark, data_dir, job, "classifier_responses")
        .log(layout.ALERT_DECISIONS)
        .read()
    )


def stream_undelivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts with no receipt confirming delivery within 24 hours."""
    warehouse = _backfill(
        spark,
        data_dir,
        scores.track_deliveries,
        "scored_transactions",
        "alert_receipts",
    )
    return scores.undelivered_alert_table(warehouse).read()


def stream_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the deployed model's precision, recall and mean score over sliding seven-day windows."""
    warehouse = _backfill(
        spark, data_dir, scores.track_performance, "scored_transactions"
    )
    return scores.rolling_performance_table(warehouse).read()

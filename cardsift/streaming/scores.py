"""Streaming jobs for scored transactions (``schemas.SCORED_TRANSACTIONS``), which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnull,
)
from pyspark.sql.streaming import DataStreamWriter

from cardsift import layout
from cardsift.functions import clock, risk
from cardsift.functions.metrics import confusion_counts, rates
from cardsift.operators.alerts import delivery_status
from cardsift.operators.lookup import lookup
from cardsift.schemas import TRANSACTION_COLUMNS
from cardsift.sources.daily_log import DailyLog
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import Warehouse
from cardsift.streaming.batches import (
    for_each_batch,
    for_each_update,
    is_new_key,
    with_batch_time,
)
from cardsift.streaming.dispatch import AlertLimiter

_ALERT_KEY = ["transaction_id", "transaction_timestamp"]


def _filter_pending_alerts(scores: DataFrame) -> DataFrame:
    return scores.filter(risk.is_critical() & ~col("alert_sent"))


def open_alert_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable.named(warehouse, layout.OPEN_ALERTS)


def raise_alerts(
    warehouse: Warehouse, scores: DataFrame, per_day: int | None = None
) -> DataStreamWriter:
    """Send one notification per critical transaction, even if it is rescored, and maintain ``open_alert_table``.

    If set, ``per_day`` caps daily notifications per card, prioritising by fraud probability within a batch.
    """
    alerts_df = (
        with_batch_time(_filter_pending_alerts(scores))
        .groupBy("transaction_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("transaction_timestamp").alias("transaction_timestamp"),
            F.max("transaction_amount").alias("transaction_amount"),
            F.max("fraud_probability").alias("fraud_probability"),
            count("*").alias("trigger_count"),
            is_new_key().alias("is_new"),
        )
    )

    def publish_alerts(batch_df: DataFrame, tag: str) -> None:
        notifications_df = batch_df.filter("is_new").select(
            *TRANSACTION_COLUMNS, "fraud_probability"
        )
        if per_day is not None:
            order_by = [-col("fraud_probability"), "transaction_id"]
            notifications_df = AlertLimiter(warehouse, "alerts", per_day).admitted(
                notifications_df, order_by, tag
            )
        warehouse.outbox(layout.LIVE_ALERT_OUTBOX).append(notifications_df, tag)
        open_alert_table(warehouse).upsert(batch_df.drop("is_new"), tag)

    return for_each_update(warehouse, "alerts", alerts_df, publish_alerts)


def undelivered_alert_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable.named(warehouse, layout.UNDELIVERED_ALERTS)


def track_deliveries(
    warehouse: Warehouse, scores: DataFrame, receipts: DataFrame
) -> DataStreamWriter:
    """Track alerts with no successful delivery in their first 24 hours in ``undelivered_alert_table``.

    A stream-stream outer join would emit an alert only after the watermark had passed it, and would
    drop late data. Instead, each alert is inserted immediately and deleted when its receipt arrives.
    """
    events_df = (
        _filter_pending_alerts(scores)
        .select(*_ALERT_KEY, "fraud_probability")
        .unionByName(
            receipts.select("transaction_id", "sent_at", "http_status"),
            allowMissingColumns=True,
        )
        .withColumn("time", coalesce("sent_at", "transaction_timestamp"))
    )
    event_log = DailyLog(
        warehouse,
        layout.stream_state_path("deliveries", "events"),
        events_df.schema,
        "time",
    )

    def upsert_undelivered_alerts(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(batch_df)
        # A receipt can match alerts from the same or previous day, and those alerts can have receipts a day later.
        alert_days = event_log.days_of(batch_df, (-1, 0))
        history_df = event_log.read(alert_days | {day + 1 for day in alert_days})
        affected_df = lookup(
            history_df,
            batch_df.select("transaction_id").distinct(),
            ["transaction_id"],
            "semi",
        ).unionByName(batch_df)
        is_affected_alert = isnull("sent_at") & clock.day_number("time").isin(
            list(alert_days)
        )
        max_probability = F.max("fraud_probability").alias("fraud_probability")
        alerts_df = (
            affected_df.filter(is_affected_alert)
            .groupBy(_ALERT_KEY)
            .agg(max_probability)
        )
        status_df = delivery_status(
            alerts_df, affected_df.filter("sent_at IS NOT NULL")
        )
        undelivered_df = status_df.filter("deliveries = 0").select(
            *alerts_df.columns, col("attempts").alias("failed_attempts")
        )
        undelivered_alert_table(warehouse).upsert(
            undelivered_df, tag, replacing=status_df
        )
        event_log.append(batch_df, tag)

    return for_each_batch(warehouse, "deliveries", events_df, upsert_undelivered_alerts)


def rolling_performance_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable.named(warehouse, layout.ROLLING_PERFORMANCE)


def track_performance(
    warehouse: Warehouse, scores: DataFrame, window_days: int = 7
) -> DataStreamWriter:
    """Maintain model metrics in ``rolling_performance_table`` over sliding windows that start each midnight."""
    event_date = clock.to_date("transaction_timestamp")
    metrics_df = (
        scores.withColumn(
            "window_start",
            explode(
                array([date_sub(event_date, offset) for offset in range(window_days)])
            ),
        )
        .groupBy("window_start")
        .agg(
            count("*").alias("row_count"),
            *confusion_counts(),
            avg("fraud_probability").alias("mean")
        )
        .withColumns(
            {**rates("precision_score", "recall_score"), "avg_probability": col("mean")}
        )
        .drop("mean")
    )
    return for_each_update(
        warehouse,
        "performance",
        metrics_df,
        rolling_performance_table(warehouse).upsert,
    )

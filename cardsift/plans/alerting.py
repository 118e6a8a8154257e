"""Write alerts and notifications to outboxes and track their delivery status."""

import hashlib
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, format_string, struct

from cardsift import layout
from cardsift.operators import alerts, investigation, monitoring
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Alert(NamedTuple):
    """The selected transactions and their alert message. ``message`` is None if none were selected."""

    transactions: DataFrame
    message: Row | None


def send_critical_alert(
    warehouse: Warehouse,
    scored: DataFrame,
    limit: int = alerts.DEFAULT_ALERT_LIMIT,
    dry_run: bool = False,
) -> Alert:
    """Write one alert covering the highest-scoring critical transactions to the outbox.

    The message's content hash is its idempotency key, so the same alert is never sent twice.
    """
    spark = warehouse.spark
    critical_df = alerts.top_critical(scored, limit)
    selected_df = from_records(
        spark, [row.asDict() for row in critical_df.collect()], critical_df.schema
    )
    message_df = alerts.alert_message(selected_df)
    message = message_df.first()
    if message is None:
        logger.info("No transaction is critical; nothing to send")
    elif dry_run:
        logger.info("Dry run; not sending: %s", message.asDict())
    else:
        idempotency_key = hashlib.sha256(repr(tuple(message)).encode()).hexdigest()[:24]
        outbox = warehouse.outbox(layout.CRITICAL_ALERT_OUTBOX)
        outbox.append(
            from_records(spark, [message.asDict()], message_df.schema), idempotency_key
        )
        logger.info("%s, %s at risk", message.header, message.total_at_risk)
    return Alert(selected_df, message)


def mark_alerted(warehouse: Warehouse, alert: Alert) -> None:
    """Set ``alert_sent`` in the predictions table for the alert's transactions."""
    if alert.message is not None:
        _update_predictions(
            warehouse,
            lambda df: alerts.mark_alerted(df, alert.transactions),
            ["alert_sent"],
        )


def apply_receipts(warehouse: Warehouse, receipts: DataFrame) -> DataFrame:
    """Update the predictions table with each alert's delivery status, first delivery time and attempt count."""
    columns = ["alert_sent", "attempts", "first_delivered_at"]
    return _update_predictions(
        warehouse, lambda df: alerts.apply_receipts(df, receipts), columns
    )


def publish_investigation_context(warehouse: Warehouse, scored: DataFrame) -> DataFrame:
    """Overwrite the context table used to investigate alerts."""
    return warehouse.table(layout.INVESTIGATION).replace(
        investigation.alert_context(scored)
    )


def monitor_weekly_performance(warehouse: Warehouse, scored: DataFrame) -> DataFrame:
    """Compute weekly metrics and append a notification for each degraded week not already in the outbox."""
    metrics_df = materialize(monitoring.weekly_performance(scored))
    text = format_string(
        "F1 fell to %.4f in the week of %s, from %.4f in the weeks before",
        "f1_score",
        col("week_start").cast("string"),
        "reference_f1",
    )
    notifications = metrics_df.filter("degraded").select(
        "week_start", "f1_score", "reference_f1", text.alias("text")
    )
    outbox = warehouse.outbox(layout.DRIFT_OUTBOX, notifications.schema)
    unsent_df = notifications.join(outbox.read(), "week_start", "anti")
    if not unsent_df.isEmpty():
        outbox.append(unsent_df)
    return metrics_df


def _update_predictions(
    warehouse: Warehouse,
    update_fn: Callable[[DataFrame], DataFrame],
    columns: list[str],
) -> DataFrame:
    """Overwrite the month partitions where ``update_fn`` changes any of ``columns``, or all if it adds one."""
    table = warehouse.table(layout.PREDICTIONS)
    existing_df = table.read()
    if not set(columns) <= set(existing_df.columns):
        return table.replace(update_fn(existing_df))
    updated_df = update_fn(existing_df.withColumn("_before", struct(columns)))
    months = table.periods_of(updated_df.filter(col("_before") != struct(columns)))
    return (
        table.replace_periods(update_fn(table.read_periods(months)), months)
        if months
        else existing_df
    )

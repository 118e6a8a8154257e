"""Alert selection, message formatting and delivery tracking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cardsift.functions import clock, display, risk
from cardsift.functions.metrics import sum_or_zero
from cardsift.operators.history import Preceding, Trailing, with_history
from cardsift.operators.lookup import lookup
from cardsift.operators.measures import Count
from cardsift.schemas import TRANSACTION_COLUMNS
from cardsift.sources.scratch import materialize

DEFAULT_ALERT_LIMIT = 10
DETAIL_LINES = 5
ALERTS_PER_DAY = 2


def top_critical(scored_df: DataFrame, limit: int = DEFAULT_ALERT_LIMIT) -> DataFrame:
    """Return the top ``limit`` critical transactions by fraud probability, with their ``alert_rank``."""
    tiebreak_cols = [
        "transaction_id",
        "transaction_timestamp",
        "transaction_amount",
        "customer_id",
    ]
    order_by = [desc("fraud_probability"), *map(asc_nulls_last, tiebreak_cols)]
    top_df = scored_df.filter(risk.is_critical()).orderBy(order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(order_by)).alias("alert_rank"),
        *TRANSACTION_COLUMNS,
        "fraud_probability",
        risk.risk_category().alias("risk_category"),
    )


def alert_message(alerts_df: DataFrame) -> DataFrame:
    """Format the ``top_critical`` output as one message with its ``transaction_ids``. Empty if there are no alerts."""
    detail_line = concat_ws(
        " | ",
        "transaction_id",
        display.format_currency("transaction_amount"),
        display.percent("fraud_probability"),
        display.format_timestamp("transaction_timestamp"),
    )
    entry = struct("alert_rank", "transaction_id", detail_line.alias("line"))
    summary_df = alerts_df.agg(
        count("*").cast("int").alias("alert_count"),
        # Remove floating-point summation error, which could change how an exact half cent rounds.
        F.round(sum_or_zero("transaction_amount"), 8).alias("total"),
        sort_array(collect_list(entry)).alias("entries"),
    )
    alert_count = col("alert_count")
    footer = format_string(
        "%d more high-risk transactions not shown", alert_count - DETAIL_LINES
    )
    return summary_df.filter(alert_count > 0).select(
        alert_count,
        format_string(
            "CRITICAL Fraud Alert: %d transactions detected", alert_count
        ).alias("header"),
        display.format_currency("total").alias("total_at_risk"),
        array_join(F.slice("entries.line", 1, DETAIL_LINES), "\n").alias("details"),
        when(alert_count > DETAIL_LINES, footer).alias("footer"),
        col("entries.transaction_id").alias("transaction_ids"),
    )


def rate_limit(scored_df: DataFrame, per_day: int = ALERTS_PER_DAY) -> DataFrame:
    """Deduplicate critical transactions and decide whether to send or suppress each alert.

    Each card is limited to its top ``per_day`` alerts per day by fraud probability. Transactions with a
    null ``customer_id`` are unrelated to each other and are never rate limited.
    """
    dedup_priority = struct(
        (-col("fraud_probability")).alias("doubt"),
        "transaction_timestamp",
        col("customer_id").isNull().alias("lacks_card"),
        "customer_id",
    )
    candidates_df = materialize(
        scored_df.filter(risk.is_critical())
        .groupBy("transaction_id")
        .agg(F.min(dedup_priority).alias("best"))
        .select("transaction_id", "best.*")
        .withColumn("alert_date", clock.to_date("transaction_timestamp"))
    )
    order_by = ["doubt", clock.epoch_micros("transaction_timestamp"), "transaction_id"]
    ranked_df = with_history(
        candidates_df,
        ["customer_id", "alert_date"],
        order_by,
        {"ahead": Preceding(Count())},
    )
    daily_rank = when(col("lacks_card"), 1).otherwise(col("ahead") + 1).cast("int")
    return ranked_df.select(
        "transaction_id",
        "customer_id",
        "alert_date",
        (-col("doubt")).alias("fraud_probability"),
        daily_rank.alias("daily_rank"),
        when(daily_rank <= per_day, "send").otherwise("suppress").alias("decision"),
    )


def is_delivered() -> Column:
    """Check whether a receipt has a 2xx HTTP status. Null for timeouts, which have no status."""
    return col("http_status").between(200, 299)


def delivery_report(receipts_df: DataFrame) -> DataFrame:
    """Aggregate delivery attempts, their outcomes and delivered alerts by day.

    ``delivered_alerts`` counts first deliveries; ``repeated_alerts`` counts alerts redelivered, whenever first delivered.
    """
    status = col("http_status")
    agg_exprs = {
        "attempts": count("*"),
        "deliveries": count_if(is_delivered()),
        "refusals": count_if(~is_delivered()),
        "timeouts": count_if(status.isNull()),
    }
    daily_alerts_df = receipts_df.groupBy(
        clock.to_date("sent_at").alias("day"), "transaction_id"
    ).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    # Window partitions stay small: at most one row per calendar day.
    first_delivery_day = F.min(when(col("deliveries") > 0, col("day"))).over(
        Window.partitionBy("transaction_id")
    )
    daily_alerts_df = daily_alerts_df.withColumn(
        "is_first", col("day").eqNullSafe(first_delivery_day)
    )
    return daily_alerts_df.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in agg_exprs),
        count("*").alias("alerts"),
        count_if("is_first").alias("delivered_alerts"),
        count_if(col("deliveries") > col("is_first").cast("int")).alias(
            "repeated_alerts"
        ),
    )


def mark_alerted(predictions: DataFrame, alerted_df: DataFrame) -> DataFrame:
    """Set ``alert_sent`` on every row whose ``transaction_id`` is in ``alerted_df``."""
    alerted_ids_df = (
        alerted_df.select("transaction_id").distinct().withColumn("_alerted", lit(True))
    )
    joined_df = lookup(predictions, alerted_ids_df, ["transaction_id"])
    return joined_df.withColumn(
        "alert_sent", coalesce("_alerted", "alert_sent")
    ).select(predictions.columns)


def apply_receipts(predictions: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Set ``alert_sent`` where an alert was delivered, and add ``attempts`` and ``first_delivered_at``.

    ``receipts_df`` is the full receipt log, so the operation is idempotent.
    """
    deliveries_df = receipts_df.groupBy("transaction_id").agg(
        count("*").alias("attempts"),
        F.min(when(is_delivered(), col("sent_at"))).alias("first_delivered_at"),
    )
    base_df = predictions.drop("attempts", "first_delivered_at")
    updates = {
        "alert_sent": col("alert_sent") | col("first_delivered_at").isNotNull(),
        "attempts": coalesce("attempts", lit(0)),
    }
    joined_df = lookup(base_df, deliveries_df, ["transaction_id"])
    return joined_df.withColumns(updates).select(
        *base_df.columns, "attempts", "first_delivered_at"
    )


def delivery_status(
    alerts_df: DataFrame, receipts_df: DataFrame, deadline: int = clock.DAY
) -> DataFrame:
    """Count each alert's ``attempts`` and ``deliveries`` from its timestamp until ``deadline`` later.

    Alerts and receipts are unioned and sorted in reverse time order per ID, which turns the deadline into a
    trailing window. A join would produce the Cartesian product of each ID's alerts and receipts.
    """
    attempts_df = receipts_df.select(
        "transaction_id", "http_status", col("sent_at").alias("transaction_timestamp")
    )
    events_df = alerts_df.withColumn("_is_alert", lit(True)).unionByName(
        attempts_df.withColumn("_is_alert", lit(False)), allowMissingColumns=True
    )
    frames = {
        "attempts": Trailing(Count(~col("_is_alert")), deadline),
        "deliveries": Trailing(Count(is_delivered()), deadline),
    }
    reverse_time_order = [-clock.epoch_micros("transaction_timestamp")]
    counts_df = with_history(
        materialize(events_df), ["transaction_id"], reverse_time_order, frames
    )
    return counts_df.filter("_is_alert").select(*alerts_df.columns, *frames)

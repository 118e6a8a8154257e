"""Burst detection: sessionize each card's purchases into runs using a maximum inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from cardsift.functions import clock
from cardsift.schemas import BIGINT, DOUBLE, TIME, build_schema

MAX_GAP = 30 * clock.MINUTE
MIN_PURCHASES = 3

RUNS_SCHEMA = build_schema(
    customer_id=BIGINT, first_time=TIME, last_time=TIME, purchases=BIGINT, amount=DOUBLE
)

_TIME = "transaction_timestamp"
_TOTALS = ("purchases", "amount")


def period_number(gap: int = MAX_GAP) -> Column:
    """Bucket timestamps into periods of length ``gap``. A card's purchases in one period always share a run."""
    return clock.time_bucket(clock.epoch_micros(_TIME), gap)


def compute_purchase_deltas(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return the purchase count and amount that ``messages`` add to ``history``, as one run per card and period.

    Messages are deduplicated by transaction id, card and timestamp, keeping the highest amount.
    """
    is_past = col("is_past")
    amount = col("transaction_amount")
    amount_delta = coalesce(F.max(amount), lit(0)) - coalesce(
        F.max(when(is_past, amount)), lit(0)
    )
    return (
        messages.withColumn("is_past", lit(False))
        .unionByName(history.withColumn("is_past", lit(True)))
        .groupBy("customer_id", "transaction_id", _TIME)
        .agg((~bool_or(is_past)).alias("is_new"), amount_delta.alias("amount"))
        .filter("is_new OR amount != 0")
        .groupBy("customer_id", period_number().alias("period"))
        .agg(
            F.min(_TIME).alias("first_time"),
            F.max(_TIME).alias("last_time"),
            count_if("is_new").alias("purchases"),
            F.sum("amount").alias("amount"),
        )
        .drop("period")
    )


def retract_runs(runs: DataFrame) -> DataFrame:
    """Return ledger entries that retract ``runs`` by negating their totals."""
    return runs.withColumns({name: -col(name) for name in _TOTALS})


def get_active_runs(ledger: DataFrame) -> DataFrame:
    """Sum the ledger entries and return the runs that have not been retracted."""
    totals = (F.sum(name).alias(name) for name in _TOTALS)
    return (
        ledger.groupBy("customer_id", "first_time", "last_time")
        .agg(*totals)
        .filter("purchases > 0")
    )


def with_run_number(periods: DataFrame, gap: int) -> DataFrame:
    """Add ``run``, a per-card session number that increments after inactivity longer than ``gap``.

    ``periods`` must have ``first_time`` and ``last_time``, with one or two rows per card and ``period_number``.
    """
    # Partition size is bounded by the number of periods, regardless of transaction volume.
    card_window = Window.partitionBy("customer_id").orderBy("first_time")
    max_prior_end = F.max(clock.epoch_micros("last_time")).over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_periods = periods.withColumn(
        "_opens_run", clock.epoch_micros("first_time") - max_prior_end > gap
    )
    return flagged_periods.withColumn(
        "run", count_if("_opens_run").over(card_window)
    ).drop("_opens_run")


def merge_runs(runs: DataFrame, gap: int = MAX_GAP) -> DataFrame:
    """Merge each card's runs that overlap or are at most ``gap`` apart (inclusive)."""
    time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    totals = (F.sum(name).alias(name) for name in _TOTALS)
    return (
        with_run_number(runs, gap)
        .groupBy("customer_id", "run")
        .agg(*time_bounds, *totals)
        .drop("run")
    )


def select_bursts(runs: DataFrame, min_purchases: int = MIN_PURCHASES) -> DataFrame:
    return runs.filter(col("purchases") >= min_purchases).selectExpr(
        "customer_id",
        "first_time AS burst_start",
        "last_time AS burst_end",
        "purchases AS purchase_count",
        "amount AS total_amount",
    )

"""Backfill scheduled runs. Each run scores the feed messages that arrived since the previous run."""

import logging
import time
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    date_add,
    expr,
    flatten,
    get,
    least,
    lit,
    sort_array,
)

from cardsift import layout, schemas
from cardsift.functions import clock
from cardsift.operators import quality
from cardsift.operators.staging import stage_transactions
from cardsift.periods import RUN_HOUR, utc_now
from cardsift.plans.daily import FAILED, SUCCESS
from cardsift.plans.features import check_predictions, warn_on_duplicate_ids
from cardsift.plans.scoring import ArrivalScorer
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_QUARANTINE_REASONS = {
    reason: quality.QUARANTINE_REASONS[reason]
    for reason in ("null_id", *quality.GATE_REASONS)
}
_COUNT_COLUMNS = [
    "message_count",
    "quarantined_rows",
    "scored_rows",
    "flagged_rows",
    "duplicate_rows",
]
_RUNS_SCHEMA = schemas.build_schema(
    run_date=schemas.DATE,
    **dict.fromkeys(_COUNT_COLUMNS, schemas.BIGINT),
    duplicate_warning=schemas.BOOLEAN,
    unique_violations=schemas.BIGINT,
    tests_passed=schemas.BOOLEAN,
)


def run_date() -> Column:
    """Return the date of the first scheduled run strictly after a message's arrival time."""
    return date_add(expr(f"CAST(arrived_at - INTERVAL {RUN_HOUR} HOURS AS DATE)"), 1)


def backfill_runs(
    warehouse: Warehouse,
    feed: DataFrame,
    history: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Backfill runs from ``start_date`` to ``end_date`` inclusive and return one summary row per run.

    The range defaults to the whole feed. All dates are processed in one pass and each overwrites only its
    own rows, so dates can be run individually, batched or rerun. Messages with a missing ID or card, or a
    negative amount, are quarantined. If no model is stored, one is trained on the staged ``history``.
    Duplicate IDs are reported but do not fail the run.
    """
    messages_df = feed.withColumn("run_date", run_date())
    if not (start_date and end_date):
        min_date, max_date = messages_df.agg(
            F.min("run_date"), F.max("run_date")
        ).first()
        start_date, end_date = start_date or min_date, end_date or max_date
    run_dates = (
        [
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        if start_date and end_date
        else []
    )

    start_time, run_statuses = time.monotonic(), {
        day: (FAILED, None) for day in run_dates
    }
    try:
        runs = (
            _run_backfill(warehouse, messages_df, history, run_dates)
            if run_dates
            else []
        )
        run_statuses = {
            run["run_date"]: (
                SUCCESS,
                f"{run['unique_violations']} ids are stored twice",
            )
            for run in runs
        }
    finally:
        seconds_per_run = (time.monotonic() - start_time) / max(len(run_dates), 1)
        now = utc_now()
        log_entries = [
            (f"scheduled_{day:%Y%m%d}", now, status, seconds_per_run, note)
            for day, (status, note) in run_statuses.items()
        ]
        records = (dict(zip(schemas.RUN_LOG.names, entry)) for entry in log_entries)
        warehouse.log(layout.RUN_LOG).append(
            from_records(warehouse.spark, records, schemas.RUN_LOG)
        )
    return from_records(warehouse.spark, runs, _RUNS_SCHEMA)


def _run_backfill(
    warehouse: Warehouse,
    messages_df: DataFrame,
    history: DataFrame,
    run_dates: list[date],
) -> list[dict]:
    in_range = col("run_date").between(run_dates[0], run_dates[-1])
    epoch_days = [(day - clock.EPOCH_DATE).days for day in run_dates]
    valid_df, invalid_df = quality.quarantine(
        messages_df.filter(in_range), _QUARANTINE_REASONS
    )
    scored_df = ArrivalScorer(warehouse, history).score(
        stage_transactions(valid_df, "feed_id", "run_date"), "feed_id", "run_date"
    )
    quarantined_df = warehouse.table(layout.RUN_QUARANTINE).replace_periods(
        invalid_df, epoch_days
    )
    predictions_df = warehouse.table(layout.RUN_PREDICTIONS).replace_periods(
        scored_df, epoch_days
    )

    cumulative_df = predictions_df.filter(col("run_date") <= run_dates[-1])
    check_predictions(warehouse, cumulative_df)
    quarantined_counts = Counter(
        dict(quarantined_df.filter(in_range).groupBy("run_date").count().collect())
    )
    scored_counts, flagged_counts, distinct_id_counts, new_violation_counts = (
        _count_by_run_date(cumulative_df)
    )
    violation_count = sum(
        count for day, count in new_violation_counts.items() if day < run_dates[0]
    )
    runs = []
    for day in run_dates:
        violation_count += new_violation_counts[day]
        duplicate_count = scored_counts[day] - distinct_id_counts[day]
        counts = (
            quarantined_counts[day] + scored_counts[day],
            quarantined_counts[day],
            scored_counts[day],
            flagged_counts[day],
            duplicate_count,
        )
        runs.append(
            dict(
                zip(
                    _RUNS_SCHEMA.names,
                    (
                        day,
                        *counts,
                        duplicate_count > 0,
                        violation_count,
                        violation_count == 0,
                    ),
                )
            )
        )
    warn_on_duplicate_ids(sum(run["duplicate_rows"] for run in runs))
    return runs


def _count_by_run_date(predictions: DataFrame) -> list[Counter[date]]:
    """Count total rows, flagged rows, distinct IDs and newly duplicated IDs for each run date."""
    id_counts_df = materialize(
        predictions.groupBy("transaction_id", "run_date").agg(
            F.count("*").alias("rows"), F.sum("predicted_fraud").alias("flagged")
        )
    )
    totals = (
        id_counts_df.groupBy("run_date")
        .agg(F.sum("rows"), F.sum("flagged"), F.count("*"))
        .collect()
    )
    # Cap each ID at two entries per calendar day, which bounds the collected array.
    occurrence_dates = array_repeat("run_date", least("rows", lit(2)).cast("int"))
    first_duplicate_date = get(
        sort_array(flatten(collect_list(occurrence_dates))), 1
    ).alias("run_date")
    new_violation_counts = (
        id_counts_df.groupBy("transaction_id")
        .agg(first_duplicate_date)
        .dropna()
        .groupBy("run_date")
        .count()
        .collect()
    )
    return [
        *(Counter({row[0]: row[index] for row in totals}) for index in (1, 2, 3)),
        Counter(dict(new_violation_counts)),
    ]

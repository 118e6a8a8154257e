"""Streaming jobs for the transaction feed (``schemas.TRANSACTION_FEED``). Batches must be in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cardsift import layout, schemas
from cardsift.functions import clock
from cardsift.functions.hashing import fingerprint
from cardsift.functions.metrics import sum_or_zero
from cardsift.operators import bursts
from cardsift.operators.arrival import MAX_LOOKBACK, update_pauses, velocity_on_arrival
from cardsift.operators.lookup import Lookup
from cardsift.operators.merge import ARRIVAL_ORDER, get_latest_per_key
from cardsift.operators.profiles import daily_spending, profiles_from_daily_totals
from cardsift.operators.staging import (
    card_timeline,
    stage_transactions,
    filter_not_null,
)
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

LATENESS_THRESHOLD = clock.DAY

_EVENT_TIME_COLUMN = "transaction_timestamp"


def is_late() -> Column:
    """Flag messages that arrived more than ``LATENESS_THRESHOLD`` after their event time; false if that is null."""
    delay = clock.epoch_micros("arrived_at") - clock.epoch_micros(
        "trans_date_trans_time"
    )
    return coalesce(delay > LATENESS_THRESHOLD, lit(False))


def ingest(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Deduplicate the feed, appending the first delivery of each transaction version to the landing table.

    Messages without a transaction ID are quarantined. ``dropDuplicates`` would keep an arbitrary delivery
    within a batch, so an aggregation selects the first. Its state holds a hash per version rather than the
    full message; the messages are unioned with its output in the same stream.
    """
    first_deliveries_df = (
        with_batch_time(filter_not_null(feed, "trans_num"))
        .groupBy(fingerprint(schemas.RAW_TRANSACTIONS).alias("version"))
        .agg(
            F.min(struct(*ARRIVAL_ORDER))["feed_id"].alias("first_delivery"),
            is_new_key().alias("is_new"),
        )
        .filter("is_new")
        .select("first_delivery")
    )

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        messages_df = filter_not_null(batch_df, "feed_id").select(feed.columns)
        warehouse.log(layout.UNLANDED_MESSAGES).append(
            messages_df.filter("trans_num IS NULL"), tag
        )
        new_versions_df = messages_df.join(
            batch_df.selectExpr("first_delivery AS feed_id"), "feed_id", "semi"
        )
        warehouse.log(layout.LANDED_MESSAGES).append(
            new_versions_df.withColumn("is_late", is_late()), tag
        )

    return for_each_update(
        warehouse,
        "ingest",
        feed.unionByName(first_deliveries_df, allowMissingColumns=True),
        ingest_batch,
    )


def profile_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable.named(warehouse, layout.LIVE_PROFILES)


def maintain_profiles(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Maintain per-card spending in ``profile_table``, using the latest message for each transaction ID.

    A correction can retract a card's maximum amount or move a transaction to another card, which running
    aggregates cannot undo. The state therefore holds each ID's latest message and every (card, day) key it
    has had. Each batch recomputes only those keys and merges them with the card's other daily totals.
    """
    card_day = struct("customer_id", clock.to_date(_EVENT_TIME_COLUMN).alias("day"))
    transaction_state_df = (
        stage_transactions(feed, *ARRIVAL_ORDER)
        .groupBy("transaction_id")
        .agg(
            F.max(
                struct(
                    *ARRIVAL_ORDER,
                    "customer_id",
                    _EVENT_TIME_COLUMN,
                    "transaction_amount"
                )
            ).alias("last"),
            collect_set(card_day).alias("named"),
        )
    )
    # Under a former (card, day) key, the latest message acts as a tombstone for the transaction.
    entries_df = transaction_state_df.select(
        "transaction_id", "last.*", explode("named").alias("card_day")
    )
    entries_df = entries_df.filter("card_day.customer_id IS NOT NULL")
    entry_log = DailyLog(
        warehouse,
        layout.stream_state_path("profiles", "entries"),
        entries_df.schema,
        "card_day.day",
    )
    summary_table = KeyedTable(
        warehouse, layout.stream_state_path("profiles", "cards"), ["customer_id"]
    )

    def upsert_profiles(batch_df: DataFrame, tag: str) -> None:
        card_day_lookup = Lookup(batch_df.select("card_day").distinct(), ["card_day"])
        customer_lookup = Lookup.of_stored(
            card_day_lookup.table.select("card_day.customer_id").distinct(),
            ["customer_id"],
        )
        affected_df = card_day_lookup.join(
            entry_log.read(entry_log.days_of(batch_df)), "semi"
        ).unionByName(batch_df)
        latest_df = get_latest_per_key(
            affected_df, ["card_day", "transaction_id"], ARRIVAL_ORDER
        )
        daily_totals_df = daily_spending(
            latest_df.filter(col("card_day") == card_day)
        ).drop("day")
        if summary_table.exists():
            stored_totals_df = summary_table.read(only=customer_lookup).select(
                "customer_id", explode("days").alias("totals")
            )
            keyed_totals_df = stored_totals_df.withColumn(
                "card_day", struct("customer_id", "totals.day")
            )
            daily_totals_df = daily_totals_df.unionByName(
                keyed_totals_df.join(card_day_lookup.table, "card_day", "anti").drop(
                    "card_day"
                )
            )
        # The array is bounded: at most one element per calendar day, regardless of transaction volume.
        summaries_df = materialize(
            daily_totals_df.groupBy("customer_id").agg(
                sort_array(collect_list("totals")).alias("days")
            )
        )
        profile_table(warehouse).upsert(
            profiles_from_daily_totals(summaries_df),
            tag,
            replacing=customer_lookup.table,
        )
        summary_table.upsert(summaries_df, tag, replacing=customer_lookup.table)
        entry_log.append(batch_df, tag)

    return for_each_update(warehouse, "profiles", entries_df, upsert_profiles)


def count_velocity(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Append velocity features, as of arrival time, for the first message per card and transaction ID."""
    first_messages_df = (
        with_batch_time(card_timeline(stage_transactions(feed, *ARRIVAL_ORDER)))
        .groupBy("customer_id", "transaction_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "transaction_timestamp")).alias("first"),
            is_new_key().alias("is_new"),
        )
        .filter("is_new")
        .select("customer_id", "transaction_id", "first.*")
    )
    output_table = warehouse.log(layout.LIVE_VELOCITY)
    history_schema = schemas.build_schema(
        customer_id=schemas.BIGINT, transaction_timestamp=schemas.TIME
    )
    history_log = DailyLog(
        warehouse,
        layout.stream_state_path("velocity", "counted"),
        history_schema,
        _EVENT_TIME_COLUMN,
    )
    summary_table = KeyedTable(
        warehouse, layout.stream_state_path("velocity", "cards"), ["customer_id"]
    )

    def append_velocity(batch_df: DataFrame, tag: str) -> None:
        pauses_df = batch_df.selectExpr("customer_id", "array(0L) AS paused_at").limit(
            0
        )
        if summary_table.exists():
            pauses_df = materialize(
                summary_table.read(only=_build_customer_lookup(batch_df))
            )
        # Write the output first, before the state tables include this batch.
        if not output_table.tagged(tag):
            history_df = history_log.read(
                history_log.days_of(batch_df, range(-MAX_LOOKBACK // clock.DAY, 1))
            )
            output_table.append(
                velocity_on_arrival(batch_df, history_df, pauses_df), tag
            )
        summary_table.upsert(update_pauses(pauses_df, batch_df), tag)
        history_log.append(batch_df, tag)

    return for_each_update(warehouse, "velocity", first_messages_df, append_velocity)


def hourly_volume_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable.named(warehouse, layout.HOURLY_VOLUME)


def track_hourly_volume(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Maintain message volume per hour and category in ``hourly_volume_table``, counting late messages separately."""
    late_flag = col("is_late")
    hourly_volume_df = (
        filter_not_null(feed, "trans_num", "trans_date_trans_time")
        .withColumn("is_late", is_late())
        .groupBy(
            clock.hour_start("trans_date_trans_time").alias("hour_start"), "category"
        )
        .agg(
            count_if(~late_flag).alias("on_time_messages"),
            count_if(late_flag).alias("late_messages"),
            sum_or_zero(when(~late_flag, col("amt"))).alias("on_time_amount"),
            count_if(~late_flag & (col("is_fraud") == 1)).alias("on_time_frauds"),
        )
    )
    return for_each_update(
        warehouse,
        "hourly_volume",
        hourly_volume_df,
        hourly_volume_table(warehouse).upsert,
    )


def burst_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable.named(warehouse, layout.SPENDING_BURSTS)


def detect_bursts(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Maintain spending bursts in ``burst_table``. A late purchase may extend a burst or merge two.

    ``session_window`` would need a watermark to emit, and would send a high-volume card to a single task.
    Instead, each batch computes deltas per half-hour bucket and merges them into its cards' stored runs. Runs
    are partitioned by end date, so those that ended before the batch's purchases are pruned.
    """
    purchases_df = card_timeline(stage_transactions(feed)).select(TRANSACTION_COLUMNS)
    message_log = DailyLog(
        warehouse,
        layout.stream_state_path("bursts", "messages"),
        purchases_df.schema,
        _EVENT_TIME_COLUMN,
    )
    run_changelog = DailyLog(
        warehouse,
        layout.stream_state_path("bursts", "runs"),
        bursts.RUNS_SCHEMA,
        "last_time",
    )

    def upsert_bursts(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(batch_df)
        customer_lookup = _build_customer_lookup(batch_df)
        days = message_log.days_of(batch_df)
        deltas_df = bursts.compute_purchase_deltas(
            batch_df, customer_lookup.join(message_log.read(days), "semi")
        )
        candidate_runs_df = (
            run_changelog.read_since(min(days) - 1)
            if days
            else run_changelog.read(days)
        )
        existing_runs_df = materialize(
            bursts.get_active_runs(customer_lookup.join(candidate_runs_df, "semi"))
        )
        merged_runs_df = materialize(
            bursts.merge_runs(existing_runs_df.unionByName(deltas_df))
        )
        added_df = merged_runs_df.subtract(existing_runs_df)
        removed_df = existing_runs_df.subtract(merged_runs_df)
        # Order matters: each write depends only on tables written after it, so retries are idempotent.
        burst_table(warehouse).upsert(
            bursts.select_bursts(added_df),
            tag,
            replacing=bursts.select_bursts(removed_df),
        )
        run_changelog.append(added_df.unionByName(bursts.retract_runs(removed_df)), tag)
        message_log.append(batch_df, tag)

    return for_each_batch(warehouse, "bursts", purchases_df, upsert_bursts)


def _build_customer_lookup(batch_df: DataFrame) -> Lookup:
    return Lookup(batch_df.select("customer_id").distinct(), ["customer_id"])

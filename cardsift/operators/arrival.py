"""Point-in-time velocity features as of message arrival, which differs from event-time order for late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    get,
    isnull,
    lit,
    log2,
    sequence,
    shiftright,
    sort_array,
    when,
)

from cardsift.functions import clock
from cardsift.operators.features import VELOCITY_SPANS
from cardsift.operators.history import Overall, Preceding, Trailing, with_history
from cardsift.operators.lookup import lookup
from cardsift.operators.measures import Count, Max, Sum
from cardsift.sources.scratch import materialize

MAX_LOOKBACK = max(VELOCITY_SPANS.values())

_TIME = "transaction_timestamp"
_PAST_LEVEL = -1


def velocity_on_arrival(
    arrivals_df: DataFrame, history_df: DataFrame, gaps_df: DataFrame
) -> DataFrame:
    """Compute each arrival's velocity features from the card's rows in ``history_df`` and its earlier arrivals.

    "Arrived earlier and has no later event time" needs two sort orders, but a window has only one. So each
    card's arrivals are numbered and, at level k, split into blocks of 2^(k+1): rows in the second half of a
    block count those in the first half by event time alone. Every earlier arrival is compared at exactly one level,
    and ``history_df`` is one extra level. This yields n log n rows for a card with n arrivals, versus n^2 for a self-join.

    ``history_df`` only needs to cover ``MAX_LOOKBACK`` before each arrival; ``gaps_df`` supplies older timestamps.
    """
    position_frames = {"position": Preceding(Count()), "arrivals": Overall(Count())}
    numbered_df = materialize(
        with_history(
            arrivals_df,
            ["customer_id"],
            [clock.epoch_micros("arrived_at"), "feed_id"],
            position_frames,
        ).withColumn("micros", clock.epoch_micros(_TIME))
    )
    level = col("level")
    half_index = expr("shiftright(position, level)")
    is_query_row = (level == _PAST_LEVEL) | (half_index.bitwiseAND(1) == 1)
    has_second_half = expr(
        "shiftleft(shiftright(position, level) + 1, level) < arrivals"
    )
    blocks_df = (
        numbered_df.withColumn(
            "level",
            explode(sequence(lit(_PAST_LEVEL), floor(log2("arrivals")).cast("int"))),
        )
        .filter(is_query_row | has_second_half)
        .select(
            "customer_id",
            "level",
            when(level != _PAST_LEVEL, shiftright(half_index, 1)).alias("block"),
            "micros",
            when(is_query_row, col("feed_id")).alias("feed_id"),
            (~is_query_row).cast("long").alias("weight"),
        )
    )
    events_df = materialize(
        blocks_df.unionByName(
            _get_relevant_history(numbered_df, history_df, gaps_df),
            allowMissingColumns=True,
        )
    )

    frames = {
        "latest": Preceding(Max(when(isnull("feed_id"), col("micros")))),
        **{
            name: Trailing(Sum("weight"), span) for name, span in VELOCITY_SPANS.items()
        },
    }
    # On timestamp ties, the rows being counted have a null feed_id and so sort before the query rows.
    velocity_df = (
        with_history(
            events_df, ["customer_id", "level", "block"], ["micros", "feed_id"], frames
        )
        .filter("feed_id IS NOT NULL")
        .groupBy("feed_id")
        .agg(
            F.max("latest").alias("latest"),
            *(F.sum(name).alias(name) for name in VELOCITY_SPANS)
        )
    )
    minutes_since_last = clock.minutes_between(col("latest"), col("micros"))
    return numbered_df.join(velocity_df, "feed_id").select(
        "feed_id",
        "transaction_id",
        "customer_id",
        _TIME,
        *VELOCITY_SPANS,
        minutes_since_last.alias("minutes_since_last_txn")
    )


def update_pauses(gaps_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Update each card's ``paused_at``: the timestamps that may start an inactivity gap longer than ``MAX_LOOKBACK``.

    Only these can be the previous transaction time of a message with an empty lookback window. There is at most one per week.
    """
    daily_latest_df = arrivals_df.groupBy("customer_id", clock.to_date(_TIME)).agg(
        F.max(clock.epoch_micros(_TIME)).alias("micros")
    )
    candidates_df = daily_latest_df.select("customer_id", "micros").union(
        gaps_df.select("customer_id", explode("paused_at"))
    )
    timestamps_df = candidates_df.groupBy("customer_id").agg(
        sort_array(collect_set("micros")).alias("times")
    )
    gap_starts = F.filter(
        "times",
        lambda ts, i: coalesce(get("times", i + 1) - ts > MAX_LOOKBACK, lit(True)),
    )
    return timestamps_df.select("customer_id", gap_starts.alias("paused_at"))


def _get_relevant_history(
    arrivals_df: DataFrame, history_df: DataFrame, gaps_df: DataFrame
) -> DataFrame:
    """Return the arriving cards' history, one row per card and timestamp. Gap starts add a timestamp with zero weight."""
    weighted_df = history_df.select(
        "customer_id", clock.epoch_micros(_TIME).alias("micros"), lit(1).alias("weight")
    )
    return (
        lookup(
            weighted_df,
            arrivals_df.select("customer_id").distinct(),
            ["customer_id"],
            "semi",
        )
        .union(gaps_df.select("customer_id", explode("paused_at"), lit(0)))
        .groupBy("customer_id", "micros")
        .agg(F.sum("weight").alias("weight"), lit(_PAST_LEVEL).alias("level"))
    )

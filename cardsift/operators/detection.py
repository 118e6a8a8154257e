"""Operational fraud detection metrics, measured per card and per episode rather than per transaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
    try_divide,
    when,
)

from cardsift.functions import clock
from cardsift.functions.metrics import is_binary, sum_or_zero
from cardsift.operators.bursts import period_number, with_run_number
from cardsift.operators.staging import card_timeline, filter_not_null

# Maximum gap between a card's consecutive fraudulent transactions within one episode.
EPISODE_GAP = 2 * clock.DAY
CARDS_CHECKED_PER_DAY = 10

_TIME = "transaction_timestamp"


def daily_card_precision(
    scored: DataFrame, top_k: int = CARDS_CHECKED_PER_DAY
) -> DataFrame:
    """Compute daily precision and recall for the ``top_k`` highest-scoring cards (Dal Pozzolo et al., 2018).

    Analysts can call a limited number of cardholders per day, and one call covers all of a card's payments.
    Cards are ranked by their maximum fraud probability; ties go to the lower card number.
    Labels do not affect the ranking. Selected cards without a valid label are counted in ``unknown_cards``
    and excluded from precision.
    """
    label = when(is_binary("actual_fraud"), col("actual_fraud"))
    card_scores = (
        card_timeline(filter_not_null(scored, "fraud_probability"))
        .groupBy(clock.to_date(_TIME).alias("day"), "customer_id")
        .agg(
            F.max("fraud_probability").alias("suspicion"),
            F.max(label).alias("defrauded"),
        )
    )
    fraud_count = sum_or_zero("defrauded")
    unknown_count = count_if(isnull("defrauded"))
    daily_totals = card_scores.groupBy("day").agg(
        count("*").alias("active_cards"), fraud_count.alias("defrauded_cards")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives a whole high-volume day.
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("suspicion"), "customer_id")
    )
    top_k_totals = (
        card_scores.withColumn("rank", rank)
        .filter(col("rank") <= top_k)
        .groupBy("day")
        .agg(
            count("*").alias("checked_cards"),
            fraud_count.alias("found_cards"),
            unknown_count.alias("unknown_cards"),
        )
    )
    return daily_totals.join(top_k_totals, "day").withColumns(
        {
            "card_precision": try_divide(
                "found_cards", col("checked_cards") - col("unknown_cards")
            ),
            "card_recall": try_divide("found_cards", "defrauded_cards"),
        }
    )


def fraud_episodes(scored: DataFrame, gap: int = EPISODE_GAP) -> DataFrame:
    """Sessionize each card's fraud into episodes and report their totals, missed amount and time to detection.

    Rows are deduplicated by card, transaction id and timestamp, keeping the highest amount. A transaction
    counts as flagged if any of its rows is. ``minutes_to_detection`` is null if the episode was never flagged.
    """
    frauds = (
        card_timeline(scored)
        .filter("actual_fraud = 1")
        .groupBy("customer_id", "transaction_id", _TIME)
        .agg(
            F.max("transaction_amount").alias("amount"),
            (count_if(expr("predicted_fraud = 1")) > 0).alias("hit"),
        )
    )
    is_flagged = col("hit")
    aggregates = {
        "frauds": count("*"),
        "flagged_frauds": count_if(is_flagged),
        "fraud_amount": sum_or_zero("amount"),
        "missed_amount": sum_or_zero(when(~is_flagged, col("amount"))),
    }
    periods = frauds.groupBy("customer_id", period_number(gap).alias("period")).agg(
        F.min(_TIME).alias("first_time"),
        F.max(_TIME).alias("last_time"),
        F.min(when(is_flagged, col(_TIME))).alias("first_hit"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    delay = clock.minutes_between(
        F.min(clock.epoch_micros("first_time")), F.min(clock.epoch_micros("first_hit"))
    )
    return (
        with_run_number(periods, gap)
        .groupBy("customer_id", "run")
        .agg(
            F.min("first_time").alias("episode_start"),
            F.max("last_time").alias("episode_end"),
            *(F.sum(name).alias(name) for name in aggregates),
            delay.alias("minutes_to_detection"),
        )
        .drop("run")
    )

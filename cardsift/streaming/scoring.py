"""Streaming jobs that enrich and score the transaction feed using batch-computed profiles and models."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsift import layout
from cardsift.functions import risk
from cardsift.operators.profiles import Enricher
from cardsift.operators.staging import stage_transactions
from cardsift.plans.scoring import ArrivalScorer
from cardsift.sources.warehouse import Warehouse
from cardsift.streaming.batches import for_each_batch
from cardsift.streaming.dispatch import AlertLimiter

ENRICHED_COLUMNS = [
    "feed_id",
    "transaction_id",
    "customer_id",
    "transaction_amount",
    "known_customer",
    "customer_avg_amount",
    "amount_z_score",
    "merchant_fraud_rate",
    "is_different_city",
    "is_new_max_amount",
]


def enrich(
    warehouse: Warehouse, feed: DataFrame, history: DataFrame
) -> DataStreamWriter:
    """Enrich each message with card and merchant features from the staged ``history`` and append the result."""
    enricher = Enricher(history)

    def enrich_batch(batch_df: DataFrame, tag: str) -> None:
        warehouse.log(layout.LIVE_ENRICHED).append(
            enricher.enrich(batch_df).select(ENRICHED_COLUMNS), tag
        )

    return for_each_batch(
        warehouse, "enrich", stage_transactions(feed, "feed_id"), enrich_batch
    )


def score(
    warehouse: Warehouse,
    feed: DataFrame,
    history: DataFrame,
    per_day: int | None = None,
) -> DataStreamWriter:
    """Append an ``ArrivalScorer`` prediction for each message, and copy critical predictions to an outbox.

    If ``per_day`` is set, only the first ``per_day`` alerts per card and day are written to the outbox.
    """
    scorer = ArrivalScorer(warehouse, history)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        predictions_df = warehouse.log(layout.LIVE_PREDICTIONS).append(
            scorer.score(batch_df, "feed_id"), tag
        )
        notifications_df = predictions_df.filter(risk.is_critical())
        if per_day is not None:
            notifications_df = AlertLimiter(warehouse, "score", per_day).admitted(
                notifications_df, ["feed_id"], tag
            )
        warehouse.outbox(layout.LIVE_SCORE_OUTBOX).append(notifications_df, tag)

    return for_each_batch(
        warehouse, "score", stage_transactions(feed, "feed_id"), score_batch
    )

"""Turn an external classifier's streaming responses into rate-limited notifications for analysts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cardsift import layout, schemas
from cardsift.functions import clock, risk
from cardsift.operators.alerts import ALERTS_PER_DAY
from cardsift.operators.history import Preceding, with_history
from cardsift.operators.lookup import Lookup, lookup
from cardsift.operators.measures import Count
from cardsift.sources.daily_log import DailyLog
from cardsift.sources.responses import parse_responses
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import Warehouse
from cardsift.streaming.batches import for_each_update, is_new_key, with_batch_time

SEND = "send"
SUPPRESS = "suppress"
ALREADY_ALERTED = "already_alerted"

_EVENT_TIME_COLUMN = "transaction_timestamp"


class AlertLimiter:
    """Rate limiter that allows the first ``per_day`` alerts per card and transaction date, across a job's batches.

    A late alert counts against its transaction date. Alerts without a card are unrelated and are never limited.
    """

    def __init__(self, warehouse: Warehouse, job: str, per_day: int):
        self._per_day = per_day
        self._decisions = warehouse.log(layout.stream_state_path(job, "decisions"))
        sent_schema = schemas.build_schema(
            customer_id=schemas.BIGINT, transaction_timestamp=schemas.TIME
        )
        self._sent = DailyLog(
            warehouse,
            layout.stream_state_path(job, "sent"),
            sent_schema,
            _EVENT_TIME_COLUMN,
        )

    def decide(
        self, alerts_df: DataFrame, order_by: Sequence[Column | str], tag: str
    ) -> DataFrame:
        """Add a ``decision`` column to a batch of alerts, prioritised by ``order_by``. Idempotent on retry."""
        card_day_keys = ["customer_id", "day"]
        day_col = clock.day_number(_EVENT_TIME_COLUMN)
        alerts_df = materialize(alerts_df)
        sent_counts_df = (
            self._sent.read(self._sent.days_of(alerts_df))
            .withColumn("day", day_col)
            .groupBy(card_day_keys)
            .count()
        )
        ranked_df = with_history(
            alerts_df.withColumn("day", day_col),
            card_day_keys,
            order_by,
            {"ahead": Preceding(Count())},
        )
        is_allowed = col("customer_id").isNull() | (
            coalesce("count", lit(0)) + col("ahead") < self._per_day
        )
        decision = when(is_allowed, SEND).otherwise(SUPPRESS).alias("decision")
        decisions_df = self._decisions.append(
            lookup(ranked_df, sent_counts_df, card_day_keys).select(
                *alerts_df.columns, decision
            ),
            tag,
        )
        self._sent.append(decisions_df.filter(col("decision") == SEND), tag)
        return decisions_df

    def admitted(
        self, alerts_df: DataFrame, order_by: Sequence[Column | str], tag: str
    ) -> DataFrame:
        return (
            self.decide(alerts_df, order_by, tag)
            .filter(col("decision") == SEND)
            .drop("decision")
        )


def dispatch_alerts(
    warehouse: Warehouse,
    responses: DataFrame,
    predictions: DataFrame,
    per_day: int = ALERTS_PER_DAY,
) -> DataStreamWriter:
    """Record one decision per transaction, on its first critical response, and write allowed alerts to the outbox.

    Batches must arrive in ``response_id`` order. Transactions marked as alerted in ``predictions`` are not
    resent and don't count towards the card's ``per_day`` limit. Responses without a probability are quarantined.
    """
    alerted_df = predictions.filter("alert_sent").select(
        "transaction_id", lit(ALREADY_ALERTED).alias("decision")
    )
    alerted_lookup = Lookup(alerted_df.distinct(), ["transaction_id"])
    limiter = AlertLimiter(warehouse, "dispatch", per_day)
    columns = ["response_id", *schemas.TRANSACTION_COLUMNS, "fraud_probability"]

    def dispatch_batch(batch_df: DataFrame, tag: str) -> None:
        warehouse.log(layout.UNPARSEABLE_RESPONSES).append(
            batch_df.filter("unread IS NOT NULL").select("unread.*"), tag
        )
        critical_df = alerted_lookup.join(
            batch_df.filter("first IS NOT NULL").select("first.*")
        )
        rate_limited_df = limiter.decide(
            critical_df.filter("decision IS NULL").drop("decision"),
            ["response_id"],
            tag,
        )
        decisions_df = rate_limited_df.unionByName(
            critical_df.filter("decision IS NOT NULL")
        ).select(*columns, "decision")
        stored_df = warehouse.log(layout.ALERT_DECISIONS).append(decisions_df, tag)
        warehouse.outbox(layout.DISPATCH_OUTBOX).append(
            stored_df.filter(col("decision") == SEND).select(columns), tag
        )

    parsed_df = parse_responses(responses)
    first_responses_df = (
        with_batch_time(parsed_df.filter(risk.is_critical()))
        .groupBy("transaction_id")
        .agg(
            min_by(struct(columns), "response_id").alias("first"),
            is_new_key().alias("is_new"),
        )
        .filter("is_new")
        .select("first")
    )
    unparseable_df = parsed_df.filter("fraud_probability IS NULL").select(
        struct(responses.columns).alias("unread")
    )
    return for_each_update(
        warehouse,
        "dispatch",
        first_responses_df.unionByName(unparseable_df, allowMissingColumns=True),
        dispatch_batch,
    )

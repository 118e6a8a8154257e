"""Card activity surrounding each critical transaction, for alert investigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct, when

from cardsift.functions import clock, risk
from cardsift.operators.history import Preceding, with_history
from cardsift.operators.lookup import lookup
from cardsift.operators.measures import Min
from cardsift.sources.scratch import materialize

_TIME = "transaction_timestamp"


def alert_context(scored: DataFrame, max_gap: int = clock.DAY) -> DataFrame:
    """Return critical transactions and same-card transactions within ``max_gap`` microseconds, each with its alert.

    Rows are deduplicated by id, card and timestamp, keeping the maximum amount and probability. A critical
    transaction is its own alert. Any other is matched to its card's nearest alert, with ties broken by
    earliest timestamp, then lowest id.

    A join would pair every row of a high-volume card with every one of its alerts. Instead the nearest alert is
    forward- and backward-filled along the card's timeline, and only in the time buckets around an alert.
    """
    micros = clock.epoch_micros(_TIME)
    # Rows with a null card are unrelated, so they are keyed by transaction id instead.
    fallback_key = when(col("customer_id").isNull(), col("transaction_id"))
    df = scored.withColumns(
        {
            "owner": struct("customer_id", fallback_key),
            "span": clock.time_bucket(micros, max_gap),
        }
    )
    buckets = explode(sequence(col("span") - 1, col("span") + 1)).alias("span")
    nearby_df = lookup(
        df,
        df.filter(risk.is_critical()).select("owner", buckets).distinct(),
        ["owner", "span"],
        "semi",
    )
    deduplicated_df = materialize(
        nearby_df.groupBy("transaction_id", "customer_id", _TIME)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("transaction_amount", "fraud_probability")
            )
        )
        .withColumn("is_critical", coalesce(risk.is_critical(), lit(False)))
    )

    def with_nearest_alert(
        timeline_df: DataFrame, output_col: str, direction: int
    ) -> DataFrame:
        alert = when(
            col("is_critical"),
            struct(-direction * micros, micros.alias("micros"), "transaction_id"),
        )
        order_by = [direction * micros, (~col("is_critical")).cast("int")]
        return with_history(
            timeline_df, ["customer_id"], order_by, {output_col: Preceding(Min(alert))}
        )

    forward_filled_df = materialize(
        with_nearest_alert(
            deduplicated_df.filter("customer_id IS NOT NULL"), "earlier", 1
        )
    )
    is_later_nearer = col("later.micros") - micros < micros - col("earlier.micros")
    alert = when(col("earlier").isNull() | is_later_nearer, col("later")).otherwise(
        col("earlier")
    )
    context_df = (
        with_nearest_alert(forward_filled_df, "later", -1)
        .filter(~col("is_critical") & (F.abs(micros - alert["micros"]) <= max_gap))
        .select(
            *deduplicated_df.columns,
            alert["transaction_id"],
            (micros - alert["micros"]) / clock.SECOND
        )
    )
    alerts_df = deduplicated_df.filter("is_critical")
    return alerts_df.selectExpr(
        "*", "transaction_id AS alert_transaction_id", "0D AS seconds_from_alert"
    ).union(context_df)

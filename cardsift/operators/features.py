"""Build the feature table: transactions enriched with card profile, merchant risk and velocity features.

Card and merchant statistics cover the full history, including future rows. This data leakage inflates
the metrics of a model trained on them. ``point_in_time`` provides the same inputs without leakage.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    hour,
    isnull,
    lit,
    nullif,
    struct,
    unix_date,
    xxhash64,
)

from cardsift.functions import clock
from cardsift.functions.hashing import null_mask
from cardsift.functions.spending import is_away_from_home, is_new_maximum, z_score
from cardsift.layout import PARTITION_COLUMN
from cardsift.operators.history import Preceding, Trailing, with_history
from cardsift.operators.lookup import Lookup, lookup
from cardsift.operators.measures import Count, Max
from cardsift.operators.profiles import customer_profiles, merchant_fraud_rates
from cardsift.sources.scratch import materialize

COPIED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_timestamp",
    "transaction_amount",
    "merchant_name",
    "merchant_category",
    "transaction_city",
    "transaction_state",
    "transaction_lat",
    "transaction_long",
    "customer_dob",
    "is_fraud",
]
PROFILE_COLUMNS = [
    "customer_avg_amount",
    "customer_stddev_amount",
    "customer_home_city",
    "first_transaction_date",
]
FEATURE_COLUMNS = [
    *COPIED_COLUMNS,
    *PROFILE_COLUMNS,
    "merchant_fraud_rate",
    "txns_last_24h",
    "txns_last_7d",
    "previous_transaction_timestamp",
    "previous_max_amount",
    "amount_z_score",
    "minutes_since_last_txn",
    "hour_of_day",
    "is_weekend",
    "customer_age",
    "is_different_city",
    "is_new_max_amount",
    "is_late_night",
    "account_age_days",
]

VELOCITY_SPANS = {"txns_last_24h": clock.DAY, "txns_last_7d": 7 * clock.DAY}

# Null timestamps map to a far-future value, so those rows sort last and share time windows only with each other.
_NULL_TIME_SENTINEL = 1 << 62
_TIME = "transaction_timestamp"


def build_features(staged: DataFrame) -> DataFrame:
    """Return one row of ``FEATURE_COLUMNS`` per staged row. Duplicate ids are preserved without join fan-out."""
    df = staged.select(COPIED_COLUMNS)
    features = lookup(
        _with_card_features(df),
        merchant_fraud_rates(df),
        ["merchant_name"],
        keys_like=df,
    )
    return features.select(FEATURE_COLUMNS)


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the features derived from each row's timestamp and date of birth."""
    return df.withColumns(
        {
            "hour_of_day": hour(_TIME),
            "is_weekend": clock.is_weekend(_TIME),
            "is_late_night": clock.is_late_night(_TIME),
            "customer_age": clock.years_between("customer_dob", _TIME),
        }
    )


class FeatureChanges(NamedTuple):
    """Change set of an incremental refresh: affected ``cards``, all their ``rows`` and updated merchant ``rates``.

    Cards and rates are wrapped in structs. This makes card joins null-safe, consistent with window
    partitioning, and distinguishes a rate updated to null from a rate that was not updated.
    """

    cards: DataFrame
    rows: DataFrame
    rates: DataFrame

    def after(self, earlier: "FeatureChanges") -> "FeatureChanges":
        """Merge with an earlier change set, giving this one precedence."""
        retained_rows = lookup(
            _with_card_key(earlier.rows), self.cards, ["_card"], "anti"
        ).drop("_card")
        retained_rates = earlier.rates.join(self.rates, "merchant_name", "anti")
        cards = self.cards.union(earlier.cards).distinct()
        return FeatureChanges(
            cards,
            self.rows.unionByName(retained_rows),
            self.rates.unionByName(retained_rates),
        )


def find_changes(features: DataFrame, transactions: DataFrame) -> FeatureChanges:
    """Compute the change set for upserting ``transactions`` into ``features`` by transaction id.

    ``transactions`` holds one staged row per new or corrected id. Window features and fraud rates are
    recomputed only for cards and merchants that gain or lose a row. The table is joined to the full set of
    incoming ids only once; later steps use just the replaced rows found by that join.
    """
    upserts = Lookup(transactions.select(COPIED_COLUMNS), ["transaction_id"])
    existing = _with_card_key(features)
    incoming = _with_card_key(upserts.table)
    replaced = materialize(
        upserts.join(existing, "semi").select(
            "transaction_id", "_card", "merchant_name", "is_fraud"
        )
    )
    replaced_ids = Lookup.of_stored(
        replaced.select("transaction_id").distinct(), ["transaction_id"]
    )
    affected = replaced.unionByName(incoming.select(replaced.columns))
    cards, merchants = (
        Lookup.of_stored(affected.select(key).distinct(), [key])
        for key in ("_card", "merchant_name")
    )

    retained = replaced_ids.join(
        cards.join(existing, "semi"), "anti", keys_like=existing
    )
    merged = retained.unionByName(incoming, allowMissingColumns=True).select(
        *COPIED_COLUMNS, "merchant_fraud_rate"
    )
    recomputed = _with_card_features(materialize(merged))

    # Spark pushes a broadcast semi join below the aggregate. A larger merchant list is joined after aggregation.
    all_rates = merchant_fraud_rates(
        existing.unionByName(incoming, allowMissingColumns=True), without=replaced
    )
    updated_rates = merchants.join(all_rates, "semi", keys_like=merchants.table)
    rate_structs = updated_rates.select(
        "merchant_name", struct("merchant_fraud_rate").alias("_new")
    )
    return FeatureChanges(cards.table, recomputed.select(FEATURE_COLUMNS), rate_structs)


def apply_changes(features: DataFrame, changes: FeatureChanges) -> DataFrame:
    """Apply stored ``changes``, giving the same result as a full rebuild with ``build_features``.

    The monthly ``PARTITION_COLUMN`` is preserved if present.
    """
    unaffected = Lookup.of_stored(changes.cards, ["_card"]).join(
        _with_card_key(features), "anti"
    )
    recomputed = changes.rows.withColumn(PARTITION_COLUMN, clock.month_number(_TIME))
    merged = unaffected.select(features.columns).union(
        recomputed.select(features.columns)
    )
    with_rates = Lookup.of_stored(changes.rates, ["merchant_name"]).join(
        merged, keys_like=features
    )
    rate = coalesce("_new", struct("merchant_fraud_rate"))["merchant_fraud_rate"]
    return with_rates.withColumn("merchant_fraud_rate", rate).select(features.columns)


def _with_card_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_card", struct("customer_id"))


def _with_card_features(df: DataFrame) -> DataFrame:
    """Add all features except the merchant fraud rate, shuffling ``df`` once."""
    micros = clock.epoch_micros(_TIME)
    order_by = [
        coalesce(micros, lit(_NULL_TIME_SENTINEL)),
        "transaction_id",
        coalesce("transaction_amount", lit(math.inf)),
        # Break ties between duplicates by label, merchant, city and date of birth, nulls last.
        coalesce(col("is_fraud").cast("double"), lit(math.inf)),
        isnull("merchant_name").cast("int"),
        "merchant_name",
        isnull("transaction_city").cast("int"),
        "transaction_city",
        coalesce(unix_date("customer_dob").cast("double"), lit(math.inf)),
        # Then sort more complete rows first, with a hash to keep the order deterministic.
        null_mask(COPIED_COLUMNS),
        xxhash64(*COPIED_COLUMNS),
    ]
    frames = {
        "_previous_micros": Preceding(Max(order_by[0])),
        "previous_max_amount": Preceding(Max("transaction_amount")),
        **{name: Trailing(Count(), span) for name, span in VELOCITY_SPANS.items()},
    }
    profiles = customer_profiles(df).select("customer_id", *PROFILE_COLUMNS)
    history = with_history(df, ["customer_id"], order_by, frames, per_group=profiles)

    previous_micros = nullif("_previous_micros", lit(_NULL_TIME_SENTINEL))
    derived_columns = {
        **{name: col(name) - 1 for name in VELOCITY_SPANS},
        "previous_transaction_timestamp": clock.from_epoch_micros(previous_micros),
        "minutes_since_last_txn": clock.minutes_between(previous_micros, micros),
        "amount_z_score": z_score(
            "transaction_amount", "customer_avg_amount", "customer_stddev_amount"
        ),
        "is_different_city": is_away_from_home(
            "transaction_city", "customer_home_city"
        ),
        "is_new_max_amount": is_new_maximum(
            "transaction_amount", "previous_max_amount"
        ),
        "account_age_days": date_diff(
            clock.to_date(_TIME), clock.to_date("first_transaction_date")
        ),
    }
    return with_calendar_features(history.withColumns(derived_columns)).drop(
        "_previous_micros"
    )

"""Point-in-time features, using only data from before each transaction or before the training cutoff."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expr,
    hour,
    lit,
    struct,
    try_divide,
    when,
)

from cardsift.functions import clock
from cardsift.functions.metrics import is_binary
from cardsift.functions.spending import is_away_from_home, is_new_maximum, z_score
from cardsift.operators.features import VELOCITY_SPANS, with_calendar_features
from cardsift.operators.history import (
    Earlier,
    Frame,
    Overall,
    Preceding,
    Trailing,
    with_history,
)
from cardsift.operators.lookup import Lookup, lookup
from cardsift.operators.measures import Count, Max, Min, Moments
from cardsift.operators.profiles import spending_profiles
from cardsift.operators.splits import is_before, split_name
from cardsift.operators.staging import card_timeline, filter_not_null
from cardsift.schemas import TRANSACTION_COLUMNS
from cardsift.sources.scratch import materialize

_TIME = "transaction_timestamp"
_RATE = "merchant_fraud_rate"


def prior_customer_features(staged: DataFrame) -> DataFrame:
    """Return each transaction with the count, amount statistics and home city of its card's strictly earlier rows."""
    df = card_timeline(staged).select(*TRANSACTION_COLUMNS, "transaction_city")
    return _with_card_history(df).select(
        *TRANSACTION_COLUMNS,
        "prior_count",
        "prior_avg_amount",
        "prior_stddev_amount",
        "prior_max_amount",
        "amount_z_score",
        "prior_home_city",
        "is_different_city",
    )


def prior_merchant_rate(staged: DataFrame) -> DataFrame:
    """Return each timestamped transaction with its merchant's fraud rate over strictly earlier labels."""
    df = filter_not_null(staged, _TIME).select(
        "transaction_id", "merchant_name", _TIME, "is_fraud"
    )
    return _with_merchant_history(df, usable={"": lit(True)}).drop("is_fraud")


def leak_free_features(staged: DataFrame, label_cutoff: date) -> DataFrame:
    """Compute the full model's features, under their standard column names, from strictly earlier rows only.

    Merchant fraud rates also exclude labels on or after ``label_cutoff``, because in production a
    label arrives long after its transaction.
    """
    return _build_leak_free_features(staged, {"": is_before(label_cutoff)})


def leak_free_versions(
    staged: DataFrame, label_cutoffs: Sequence[date]
) -> dict[date, DataFrame]:
    """Compute ``leak_free_features`` per label cutoff. Versions differ in only one column, so they share one table."""
    suffixes = {day: f"_{day:%Y%m%d}" for day in label_cutoffs}
    wide_df = materialize(
        _build_leak_free_features(
            staged, {suffix: is_before(day) for day, suffix in suffixes.items()}
        )
    )

    def select_version(suffix: str) -> DataFrame:
        return wide_df.withColumnRenamed(_RATE + suffix, _RATE).drop(
            *(_RATE + other for other in suffixes.values())
        )

    return {day: select_version(suffix) for day, suffix in suffixes.items()}


def _build_leak_free_features(
    staged: DataFrame, usable: Mapping[str, Column]
) -> DataFrame:
    rate_cols = [_RATE + suffix for suffix in usable]
    passthrough_cols = [
        *TRANSACTION_COLUMNS,
        "merchant_category",
        "customer_dob",
        "transaction_city",
        "is_fraud",
    ]
    df = filter_not_null(staged, _TIME).select(*passthrough_cols, "merchant_name")
    with_rates_df = materialize(
        _with_merchant_history(df, usable).select(*passthrough_cols, *rate_cols)
    )

    micros = clock.epoch_micros(_TIME)
    history_df = _with_card_history(
        with_rates_df.filter("customer_id IS NOT NULL"),
        _first_time=Earlier(Min(_TIME)),
        _previous_micros=Earlier(Max(micros)),
        _same_instant=Trailing(Count(), 0),
        **{name: Trailing(Count(), span) for name, span in VELOCITY_SPANS.items()},
    )
    # A row with a null card has no history, so it is treated like a card's first transaction.
    combined_df = history_df.unionByName(
        with_rates_df.filter("customer_id IS NULL"), allowMissingColumns=True
    )
    derived_cols = {
        **{
            name: coalesce(col(name) - col("_same_instant"), lit(0))
            for name in VELOCITY_SPANS
        },
        "customer_avg_amount": col("prior_avg_amount"),
        "amount_z_score": coalesce("amount_z_score", lit(0.0)),
        "minutes_since_last_txn": clock.minutes_between(
            col("_previous_micros"), micros
        ),
        "is_different_city": coalesce("is_different_city", lit(False)),
        "is_new_max_amount": is_new_maximum("transaction_amount", "prior_max_amount"),
        "account_age_days": coalesce(
            date_diff(clock.to_date(_TIME), clock.to_date("_first_time")), lit(0)
        ),
    }
    features_df = combined_df.withColumns(derived_cols).select(
        *passthrough_cols, *rate_cols, *derived_cols
    )
    return with_calendar_features(features_df).drop("customer_dob", "transaction_city")


class FrozenCardStatistics:
    """Adds the baseline features to transactions, using card statistics from a fixed history."""

    def __init__(self, history: DataFrame):
        stats_df = spending_profiles(history).select(
            "customer_id", "customer_avg_amount", "customer_stddev_amount"
        )
        self._cards = Lookup(stats_df, ["customer_id"])

    def apply(self, staged: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        amount_z_score = z_score(
            "transaction_amount", "customer_avg_amount", "customer_stddev_amount"
        )
        joined_df = self._cards.join(staged, keys_like=keys_like)
        return joined_df.withColumns(
            {"amount_z_score": amount_z_score, "hour_of_day": hour(_TIME)}
        )


def training_window_features(staged: DataFrame, cutoff: date) -> DataFrame:
    """Compute card and merchant statistics from before ``cutoff`` and join them to the rows of both splits.

    The merchant fraud rate is leave-one-out: it excludes labels with the row's own transaction id.
    """
    df = filter_not_null(staged, _TIME).select(
        *TRANSACTION_COLUMNS, "merchant_name", "is_fraud"
    )
    has_train_label = is_before(cutoff) & is_binary("is_fraud")
    is_train_fraud = is_before(cutoff) & (col("is_fraud") == 1)

    frames = {
        "_own_labelled": Overall(Count(has_train_label)),
        "_own_frauds": Overall(Count(is_train_fraud)),
    }
    own_counts_df = with_history(
        df, ["merchant_name", "transaction_id"], [clock.epoch_micros(_TIME)], frames
    )
    merchant_counts_df = df.groupBy("merchant_name").agg(
        count_if(has_train_label).alias("_labelled"),
        count_if(is_train_fraud).alias("_frauds"),
    )
    joined_df = lookup(
        own_counts_df, merchant_counts_df, ["merchant_name"], keys_like=df
    )
    return (
        FrozenCardStatistics(df.filter(is_before(cutoff)))
        .apply(joined_df, keys_like=df)
        .select(
            *TRANSACTION_COLUMNS,
            split_name(cutoff).alias("split_name"),
            "customer_avg_amount",
            "amount_z_score",
            expr("try_divide(_frauds - _own_frauds, _labelled - _own_labelled)").alias(
                "merchant_fraud_rate"
            ),
        )
    )


def leakage_audit(staged: DataFrame) -> DataFrame:
    """Compare full-history statistics with their point-in-time values, per month and label."""
    required_cols = [
        "customer_id",
        "merchant_name",
        _TIME,
        "transaction_amount",
        "is_fraud",
    ]
    labelled_df = (
        filter_not_null(staged, *required_cols)
        .filter(is_binary("is_fraud"))
        .select(required_cols)
    )

    def with_means(df: DataFrame, key: str, value_col: str) -> DataFrame:
        frames = {
            "whole": Overall(Moments(value_col)),
            "prior": Earlier(Moments(value_col)),
        }
        return with_history(df, [key], [clock.epoch_micros(_TIME)], frames)

    customer_gap_df = with_means(
        labelled_df, "customer_id", "transaction_amount"
    ).select(
        "merchant_name",
        _TIME,
        "is_fraud",
        F.abs(col("whole.mean") - col("prior.mean")).alias("customer_gap"),
    )
    is_comparable = col("customer_gap").isNotNull() & (col("prior.n") > 0)

    def avg_if_comparable(column: str) -> Column:
        return avg(when(is_comparable, col(column)))

    return (
        with_means(materialize(customer_gap_df), "merchant_name", "is_fraud")
        .groupBy(clock.month_start(_TIME).alias("month_start"), "is_fraud")
        .agg(
            count("*").alias("row_count"),
            count_if(is_comparable).alias("comparable_rows"),
            avg_if_comparable("customer_gap").alias("avg_customer_gap"),
            avg_if_comparable("whole.mean").alias("avg_whole_merchant_rate"),
            avg_if_comparable("prior.mean").alias("avg_prior_merchant_rate"),
        )
    )


def _with_card_history(df: DataFrame, **extra_frames: Frame) -> DataFrame:
    """Add the ``prior_`` statistics of each row's card, and features that compare the row with them.

    A city's count never decreases, so the most frequent city so far is the one with the highest running
    count so far. This reduces a running mode to a running count and a running minimum.
    """
    order_by = [clock.epoch_micros(_TIME)]
    city_counts_df = with_history(
        df,
        ["customer_id", "transaction_city"],
        order_by,
        {"_visits": Preceding(Count())},
    )
    city_sort_key = struct(
        (-col("_visits")).alias("rarity"), col("transaction_city").alias("city")
    )
    frames = {
        "prior_count": Earlier(Count()),
        "_amounts": Earlier(Moments("transaction_amount")),
        "_min_amount": Earlier(Min("transaction_amount")),
        "prior_max_amount": Earlier(Max("transaction_amount")),
        "_home": Earlier(Min(when(col("transaction_city").isNotNull(), city_sort_key))),
        **extra_frames,
    }
    is_constant = (col("_amounts.n") > 1) & (
        col("_min_amount") == col("prior_max_amount")
    )
    stat_cols = {
        "prior_avg_amount": col("_amounts.mean"),
        "prior_stddev_amount": when(is_constant, 0.0).otherwise(
            Moments.sample_deviation("_amounts")
        ),
        "prior_home_city": col("_home.city"),
    }
    comparison_cols = {
        "amount_z_score": z_score(
            "transaction_amount", "prior_avg_amount", "prior_stddev_amount"
        ),
        "is_different_city": is_away_from_home("transaction_city", "prior_home_city"),
    }
    history_df = with_history(
        materialize(city_counts_df), ["customer_id"], order_by, frames
    )
    return history_df.withColumns(stat_cols).withColumns(comparison_cols)


def _with_merchant_history(df: DataFrame, usable: Mapping[str, Column]) -> DataFrame:
    """Add the merchant's prior label count, fraud count and fraud rate for each label filter.

    ``usable`` maps each output column suffix to its label filter.
    """
    frames, rate_cols = {}, {}
    for suffix, condition in usable.items():
        is_eligible = condition & col("merchant_name").isNotNull()
        label_count_col = f"prior_labelled{suffix}"
        fraud_count_col = f"prior_frauds{suffix}"
        frames[label_count_col] = Earlier(Count(is_eligible & is_binary("is_fraud")))
        frames[fraud_count_col] = Earlier(Count(is_eligible & (col("is_fraud") == 1)))
        rate_cols[_RATE + suffix] = try_divide(fraud_count_col, label_count_col)
    return with_history(
        df, ["merchant_name"], [clock.epoch_micros(_TIME)], frames
    ).withColumns(rate_cols)

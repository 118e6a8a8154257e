"""Time-based train/test splits and their summary statistics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct, when

from cardsift.functions import clock
from cardsift.functions.metrics import is_binary, sum_or_zero
from cardsift.layout import PARTITION_COLUMN

_TIME = "transaction_timestamp"


def is_before(cutoff: date) -> Column:
    return col(_TIME) < clock.timestamp_literal(cutoff)


def is_on_or_after(start: date) -> Column:
    return col(_TIME) >= clock.timestamp_literal(start)


def filter_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Return rows before ``cutoff``, pruning later partitions if the partition column is present."""
    if PARTITION_COLUMN in df.columns:
        df = df.filter(
            col(PARTITION_COLUMN) <= _month_number(cutoff - timedelta(days=1))
        )
    return df.filter(is_before(cutoff))


def filter_since(df: DataFrame, start: date) -> DataFrame:
    """Return rows on or after ``start``, pruning earlier partitions if the partition column is present."""
    if PARTITION_COLUMN in df.columns:
        df = df.filter(col(PARTITION_COLUMN) >= _month_number(start))
    return df.filter(is_on_or_after(start))


def split_name(cutoff: date) -> Column:
    return when(is_before(cutoff), "train").when(is_on_or_after(cutoff), "test")


def training_rows(df: DataFrame, cutoff: date) -> DataFrame:
    """Return rows before ``cutoff`` with a non-null label. Label values are not validated."""
    return filter_before(df, cutoff).filter(col("is_fraud").isNotNull())


def period_summary(
    df: DataFrame, periods: dict[str, Column], label: str = "is_fraud"
) -> DataFrame:
    """Return the row count, fraud rate and date range of each named period. Periods may overlap or be empty."""

    def build_summary(name: str, in_period: Column) -> Column:
        labels = when(in_period, col(label))
        timestamps = when(in_period, col(_TIME))
        return struct(
            lit(name).alias("split_name"),
            count_if(in_period).alias("total_records"),
            F.count(labels).alias("labelled_records"),
            sum_or_zero(labels).alias("fraud_count"),
            F.round(100 * F.sum(labels) / F.count(labels), 3).alias("fraud_rate_pct"),
            F.min(timestamps).alias("earliest_date"),
            F.max(timestamps).alias("latest_date"),
        )

    summaries = array(
        [build_summary(name, in_period) for name, in_period in periods.items()]
    )
    return df.agg(summaries.alias("periods")).select(inline("periods"))


def split_summary(df: DataFrame, cutoff: date, baseline_test_start: date) -> DataFrame:
    """Return the ``period_summary`` of the training period, both test periods and rows with a null timestamp."""
    periods = {
        "train": is_before(cutoff),
        "test": is_on_or_after(cutoff),
        "baseline_test": is_on_or_after(baseline_test_start),
        "undated": col(_TIME).isNull(),
    }
    return period_summary(df, periods)


def training_statistics(train_df: DataFrame) -> DataFrame:
    """Return one row with the training set size and fraud rate for the model registry."""
    return train_df.agg(
        F.count("*").alias("training_rows"),
        sum_or_zero("is_fraud").alias("training_frauds"),
        F.round(avg("is_fraud"), 6).alias("training_fraud_rate"),
    )


def class_balance(train_df: DataFrame) -> DataFrame:
    """Return each label's row count and percentage, with balanced class weights for labels 0 and 1."""
    label_counts = train_df.groupBy("is_fraud").agg(F.count("*").alias("row_count"))
    count = col("row_count")
    is_valid = is_binary("is_fraud")
    totals = label_counts.agg(
        struct(F.sum(count).alias("rows"), F.sum(when(is_valid, count)).alias("usable"))
    )
    return label_counts.withColumn("total", totals.scalar()).select(
        "is_fraud",
        "row_count",
        (100 * count / col("total.rows")).alias("percentage"),
        when(is_valid, col("total.usable") / (2 * count)).alias("class_weight"),
    )


def _month_number(day: date) -> int:
    return 100 * day.year + day.month

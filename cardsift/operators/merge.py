"""Upserts of new and corrected rows into a table that may contain duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, struct, when

from cardsift.operators.staging import filter_not_null
from cardsift.schemas import RAW_COLUMNS

ARRIVAL_ORDER = ("arrived_at", "feed_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Uses an aggregate to reduce skewed keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def get_latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the feed's latest raw row for each transaction id."""
    return get_latest_per_key(
        filter_not_null(feed_df, "trans_num"), ["trans_num"], ARRIVAL_ORDER
    ).select(RAW_COLUMNS)


def build_upsert_rows(
    changes_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return ``changes_df``, one row per key, with values inherited from the existing rows it replaces.

    Each non-key column of ``existing_df`` takes its maximum across the existing and incoming rows, so a flag
    that was true stays true. ``origin`` is set to 'updated' or 'inserted'.
    """
    inherited_cols = [name for name in existing_df.columns if name != key]
    existing_agg = struct(
        count("*"), *(F.max(name).alias(name) for name in inherited_cols)
    ).alias("_before")
    merged_cols = {name: col("_before")[name] for name in inherited_cols}
    merged_cols |= {
        name: greatest(name, merged_cols[name])
        for name in inherited_cols
        if name in changes_df.columns
    }
    change_type = when(col("_before").isNull(), "inserted").otherwise("updated")
    joined_df = changes_df.join(existing_df.groupBy(key).agg(existing_agg), key, "left")
    return joined_df.withColumns({**merged_cols, "origin": change_type}).drop("_before")

"""Deterministic hash-based sampling, independent of row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    least,
    lit,
    log,
    sequence,
    when,
)

from cardsift.functions.hashing import row_hash, uniform

DEFAULT_SEED = 42


def sample_rows(df: DataFrame, size: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Each row draws an exponential arrival time and the earliest are selected. Duplicate rows share a hash
    but need independent draws, so a group of n duplicates generates the order statistics of n draws: the
    spacing before the k-th is exponential with rate n - k (Renyi, 1953). Only hashes are shuffled.
    """

    def draw_spacing(k: Column) -> Column:
        return -log(uniform(seed, "_hash", k.cast("long"))) / (col("count") - k)

    hashed = df.withColumn("_hash", row_hash(df.columns))
    top_hashes = (
        hashed.groupBy("_hash")
        .count()
        .orderBy(draw_spacing(lit(0)), "_hash")
        .limit(size)
        .select("_hash")
    )
    groups = (
        hashed.join(broadcast(top_hashes), "_hash", "semi")
        .groupBy(hashed.columns)
        .count()
    )
    candidates = groups.withColumn(
        "_copy", explode(sequence(lit(0), least("count", lit(size)) - 1))
    )
    arrival_time = aggregate(
        sequence(lit(0), "_copy"), lit(0.0), lambda acc, k: acc + draw_spacing(k)
    )
    return (
        candidates.withColumn("_wait", arrival_time)
        .orderBy("_wait", "_hash")
        .limit(size)
        .select(df.columns)
    )


def downsample_negatives(
    df: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all fraud rows and a ``fraction`` of non-fraud ids, adding an inverse-probability ``sample_weight``."""
    is_fraud = col("is_fraud") == 1
    is_sampled = (col("is_fraud") == 0) & (uniform(seed, "transaction_id") < fraction)
    return df.filter(is_fraud | is_sampled).withColumn(
        "sample_weight", when(is_fraud, 1.0).otherwise(1 / fraction)
    )

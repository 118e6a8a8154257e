"""Joins between a large table and a lookup table with one row per key, such as merchant statistics.

The lookup table grows with the data, so it is materialized and its size is checked first. It is broadcast
if it fits the session's broadcast threshold. Otherwise both sides are shuffled, and skewed keys with too
many rows for one task are salted.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cardsift.operators.segments import group_hash, find_skewed_groups
from cardsift.sources import files
from cardsift.sources.scratch import materialize

_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_SALT = "_salt"


class Lookup:
    """A lookup table with one row per join key, materialized once and reused across joins.

    ``known_small`` skips materialization, for a table no larger than one already known to be broadcastable.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, known_small: bool = False
    ):
        self.keys = list(keys)
        self.table = table if known_small else materialize(table)
        self.is_small = known_small or files.fits_size_threshold(
            self.table, _BROADCAST_LIMIT
        )

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from a table no larger than its source files, skipping materialization if they are small."""
        return cls(
            table, keys, known_small=files.fits_size_threshold(table, _BROADCAST_LIMIT)
        )

    def join(
        self, df: DataFrame, how: str = "left", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table: ``left``, ``inner``, ``semi`` or ``anti``. Null join keys never match.

        Skewed keys are detected by sampling ``df``. If that is expensive to compute, pass a cheaper
        DataFrame with the same key distribution as ``keys_like``.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        salts_per_key = find_skewed_groups(
            df if keys_like is None else keys_like, self.keys
        )
        if not salts_per_key:
            return df.join(self.table, self.keys, how)

        key_hash = group_hash(self.keys)
        salt_count_map = create_map(
            [lit(x).cast("long") for x in chain(*salts_per_key.items())]
        )
        num_salts = when(
            key_hash.isin(list(salts_per_key)), salt_count_map[key_hash]
        ).otherwise(1)
        salted_df = df.withColumn(_SALT, pmod(_deterministic_salt(df), num_salts))
        replicated_df = self.table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, _SALT], how).drop(_SALT)


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``Lookup``."""
    return Lookup(table, keys).join(df, how, keys_like)


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that varies across a key's rows and, unlike a random one, is stable across task retries.

    The timestamp distributes a skewed key's rows, and the input partition id distributes even identical rows.
    """
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return xxhash64(spark_partition_id(), *timestamp_cols[:1])

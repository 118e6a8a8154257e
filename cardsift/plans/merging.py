"""Upsert into a table, rewriting only the affected monthly partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cardsift.operators.lookup import Lookup
from cardsift.operators.merge import build_upsert_rows
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import PartitionedTable


def merge_into(
    table: PartitionedTable,
    source_df: DataFrame,
    merge_key: str,
    preserved_flags: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source_df``, which must have one row per key, replacing all target rows with a matching key.

    Returns the merged table with each row's ``origin``: 'updated', 'inserted' or 'kept' (also used for null keys).
    For unaffected partitions, the merge reads only the key, time and preserved columns.
    """
    target_df = table.read()
    source_lookup = Lookup(
        source_df.select(
            [name for name in target_df.columns if name in source_df.columns]
        ),
        [merge_key],
    )
    preserved_columns = [
        *preserved_flags,
        *(name for name in target_df.columns if name not in source_df.columns),
    ]
    matched_df = materialize(
        source_lookup.join(
            target_df.select(merge_key, table.time, *preserved_columns), "semi"
        )
    )
    upserts_df = materialize(
        build_upsert_rows(source_lookup.table, matched_df.drop(table.time), merge_key)
    )

    affected_months = table.periods_of(
        matched_df.select(table.time).union(upserts_df.select(table.time))
    )
    affected_df = table.read_periods(affected_months)
    unaffected_df = table.read_periods(table.periods() - affected_months)
    unmatched_df = source_lookup.join(affected_df, "anti")
    table.replace_periods(
        unmatched_df.unionByName(upserts_df.drop("origin")).select(target_df.columns),
        affected_months,
    )

    # Writes leave old files in place, so build the result from the DataFrames above, whose origin is known.
    # Updates are usually a small fraction of the source. Broadcasting their keys, if possible, avoids another shuffle.
    updated_keys = Lookup.of_stored(
        matched_df.select(merge_key).distinct(), [merge_key]
    )
    retained_df = (
        updated_keys.join(affected_df, "anti")
        if updated_keys.is_small
        else unmatched_df
    )
    merged_df = unaffected_df.unionByName(retained_df).unionByName(
        upserts_df, allowMissingColumns=True
    )
    origin = coalesce(when(col(merge_key).isNotNull(), col("origin")), lit("kept"))
    return merged_df.select(*target_df.columns, origin.alias("origin"))

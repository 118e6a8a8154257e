"""Shared streaming utilities: micro-batch handling and replay of stored tables."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from cardsift import layout
from cardsift.functions import clock
from cardsift.sources import scratch
from cardsift.sources.warehouse import Warehouse

# Without watermarks, state is never evicted, so store it on disk. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_TIME = "_batch_time"

BatchHandler = Callable[[DataFrame, str], None]


def for_each_batch(
    warehouse: Warehouse, job: str, stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch of a stateless stream and its commit tag."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(warehouse.spark):
            handler(batch_df, f"batch-{batch_id}")

    checkpoint_path = warehouse.path(layout.stream_state_path(job, "checkpoint"))
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def for_each_update(
    warehouse: Warehouse, job: str, aggregated_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``for_each_batch``, for streaming aggregations: ``handler`` receives the groups each batch updated."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Persist and count so the batch is computed, and its state committed, exactly once, even if
        # ``handler`` reads it several times or skips it because it was written before a restart.
        try:
            batch_df.persist().count()
            handler(batch_df, tag)
        finally:
            batch_df.unpersist()

    for key, default in STATE_SETTINGS.items():
        warehouse.spark.conf.set(key, warehouse.spark.conf.get(key, default))
    return for_each_batch(warehouse, job, aggregated_df, process_batch)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the batch timestamp required by ``is_new_key``. Spark checkpoints it and reuses it on retry."""
    return stream_df.withColumn(_BATCH_TIME, current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate expression that is true if the group's key first appeared in the current batch."""
    return F.min(_BATCH_TIME) == F.max(_BATCH_TIME)


class ReplaySource(NamedTuple):
    """A stored table to replay, ordered by a non-null timestamp or integer column."""

    rows: DataFrame
    order: str


def replay(
    job: Callable[..., DataStreamWriter], *sources: ReplaySource, num_batches: int = 3
) -> None:
    """Backfill by running ``job``, which takes one stream per source, over all rows of the stored tables.

    Each table is written to an input directory in ``num_batches`` consecutive ranges of roughly equal
    size. The job runs after each round of writes, as it would under a scheduler.
    """
    spark = sources[0].rows.sparkSession
    input_dirs = [scratch.create_scratch_folder(spark) for _ in sources]
    streams = [
        spark.readStream.schema(source.rows.schema).parquet(input_dir)
        for source, input_dir in zip(sources, input_dirs)
    ]
    writer = job(*streams).trigger(availableNow=True)
    for batch_dfs in zip(
        *(_split_into_periods(source, num_batches) for source in sources)
    ):
        for batch_df, input_dir in zip(batch_dfs, input_dirs):
            batch_df.write.mode("append").parquet(input_dir)
        writer.start().awaitTermination()


def _split_into_periods(source: ReplaySource, num_periods: int) -> Sequence[DataFrame]:
    is_timestamp = dict(source.rows.dtypes)[source.order] == "timestamp_ntz"
    sort_key = clock.epoch_micros(source.order) if is_timestamp else col(source.order)
    quantiles = [i / num_periods for i in range(num_periods)]
    _, *boundaries = (
        source.rows.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        or [0] * num_periods
    )
    boundary_filters = [
        lit(True),
        *(sort_key >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        source.rows.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_filters)
    ]

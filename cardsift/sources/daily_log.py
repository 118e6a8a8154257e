"""Streaming history, partitioned by day so that each micro-batch reads only the days it can affect."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardsift.functions import clock
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Commit, PartitionedTable, Warehouse

# Number of pending batches that triggers compaction into daily partitions.
COMPACT_AFTER = 8


class DailyLog:
    """An append-only log partitioned by the ``clock.day_number`` of the ``time`` column.

    Each batch is written to its own folder. Batches are periodically compacted into daily partitions.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, time: str):
        self._spark = warehouse.spark
        self._schema = schema
        self._day = clock.day_number(time)
        self._batches = warehouse.log(f"{name}/batches", schema)
        self._days = PartitionedTable(
            warehouse.spark, warehouse.path(f"{name}/days"), time, clock.day_number
        )

    def days_of(self, df: DataFrame, shifts: Iterable[int] = (0,)) -> set[int]:
        """Return the day numbers in ``df``, offset by each of ``shifts``. ``df`` must have the log's time column."""
        days = self._days.periods_of(df)
        return {day + shift for shift in shifts for day in days}

    def read(self, days: Collection[int]) -> DataFrame:
        return self._with_filed(
            self._load(self._unfiled()).filter(self._day.isin(list(days))), days
        )

    def read_since(self, start_day: int) -> DataFrame:
        days = [day for day in self._days.periods() if day >= start_day]
        return self._with_filed(
            self._load(self._unfiled()).filter(self._day >= start_day), days
        )

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df`` and compact if needed. Idempotent per ``tag``."""
        self._batches.append(df.select(self._schema.names), tag)
        if len(pending_batches := self._unfiled()) >= COMPACT_AFTER:
            pending_df = self._load(pending_batches)
            days = self.days_of(pending_df)
            self._days.replace_periods(
                self._with_filed(pending_df, days),
                days,
                str(pending_batches[-1].sequence),
            )

    def _unfiled(self) -> list[Commit]:
        last_compacted_sequence = (
            int(self._days.latest().tag) if self._days.exists() else 0
        )
        return [
            commit
            for commit in self._batches.commits()
            if commit.sequence > last_compacted_sequence
        ]

    def _load(self, batches: list[Commit]) -> DataFrame:
        if not batches:
            return from_records(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(batch.path for batch in batches)
        )

    def _with_filed(self, recent: DataFrame, days: Collection[int]) -> DataFrame:
        return (
            recent.unionByName(self._days.read_periods(days))
            if self._days.exists()
            else recent
        )

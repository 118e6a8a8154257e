"""Versioned table storage: plain Parquet directories under one root, with atomic commits.

Each write goes to a new directory, ``<root>/<name>/<sequence>.<tag>.<nonce>``, and is committed by
creating a marker file next to it. Readers ignore uncommitted directories, so they see the previous
version until the new one is complete, and a job can safely replace a table it is reading. The tag
identifies the run or batch, which lets a restarted job skip completed writes. Files are never
overwritten or deleted. Each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift import layout
from cardsift.errors import NotStoredError
from cardsift.functions import clock
from cardsift.layout import PARTITION_COLUMN
from cardsift.sources import files, scratch
from cardsift.sources.tables import from_records

_COMMIT_MARKER = ".committed"
_UNTAGGED = "any"
_MANIFEST_FILE = "_contents.json"


class Commit(NamedTuple):
    sequence: int
    tag: str
    path: str


@dataclass(frozen=True)
class CommitLog:
    """The committed writes under one path, oldest first."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        names = files.list_names(self.spark, self.path)
        committed_names = {
            name.removesuffix(_COMMIT_MARKER)
            for name in names
            if name.endswith(_COMMIT_MARKER)
        }
        commits = []
        for name in sorted(committed_names.intersection(names)):
            sequence, tag, _ = name.split(".")
            commits.append(Commit(int(sequence), tag, f"{self.path}/{name}"))
        return commits

    def exists(self) -> bool:
        return bool(self.commits())

    def latest(self) -> Commit:
        commits = self.commits()
        if not commits:
            raise NotStoredError(f"Nothing is stored at {self.path}")
        return commits[-1]

    def tagged(self, tag: str) -> Commit | None:
        return next(
            (commit for commit in reversed(self.commits()) if commit.tag == tag), None
        )

    def next_sequence(self) -> int:
        return 1 + max((commit.sequence for commit in self.commits()), default=0)

    def commit(self, write_fn: Callable[[str], None], tag: str | None = None) -> Commit:
        """Call ``write_fn`` with a new directory path, then mark that directory as committed."""
        tag = tag or _UNTAGGED
        if not re.fullmatch(r"[A-Za-z0-9_-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        sequence = self.next_sequence()
        commit_path = f"{self.path}/{sequence:010d}.{tag}.{uuid.uuid4().hex[:8]}"
        write_fn(commit_path)
        files.touch(self.spark, commit_path + _COMMIT_MARKER)
        return Commit(sequence, tag, commit_path)


class Table(CommitLog):
    """A table in which each commit is a full snapshot."""

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, defaulting to the latest."""
        return self.spark.read.parquet((commit or self.latest()).path)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Commit ``df`` as the new snapshot and return it as read back from storage."""
        commit = self.commit(df.write.parquet, tag)
        return self.spark.read.schema(df.schema).parquet(commit.path)

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(from_records(self.spark, [], schema))

    def superseded(self) -> list[str]:
        """Return the paths of old snapshots, which a retention policy may expire."""
        return [commit.path for commit in self.commits()[:-1]]


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by the period of its ``time`` column, with partition-level overwrite.

    Each commit's manifest maps every partition to the commit holding its data. Unchanged partitions are not rewritten.
    """

    time: str
    period_number: Callable[[str], Column]

    def read(
        self, commit: Commit | None = None, with_period: bool = False
    ) -> DataFrame:
        """Like ``Table.read``. Set ``with_period`` to keep ``PARTITION_COLUMN`` for partition pruning."""
        df = self._load(*self._contents(commit or self.latest()))
        return df if with_period else df.drop(PARTITION_COLUMN)

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        schema, commit_dirs = self._contents(self.latest())
        return self._load(
            schema,
            {
                period: commit_dirs[period]
                for period in periods
                if period in commit_dirs
            },
        ).drop(PARTITION_COLUMN)

    def periods(self) -> set[int]:
        """Return the periods of all non-empty partitions."""
        return set(self._contents(self.latest())[1]) if self.exists() else set()

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods in ``df``. Safe to collect, as the date range bounds their number."""
        return {
            period
            for (period,) in df.select(self.period_number(self.time))
            .distinct()
            .collect()
        }

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        return self._write(
            df.withColumn(PARTITION_COLUMN, self.period_number(self.time)), {}, tag
        )

    def replace_periods(
        self, df: DataFrame, periods: Collection[int], tag: str | None = None
    ) -> DataFrame:
        """Overwrite the given partitions and return the whole table. All rows of ``df`` must fall in ``periods``."""
        commit_dirs = self._contents(self.latest())[1] if self.exists() else {}
        unchanged_partitions = {
            period: commit_dirs[period] for period in commit_dirs.keys() - set(periods)
        }
        # Rebalance so that repeated updates don't produce ever smaller files.
        rebalanced_df = df.withColumn(
            PARTITION_COLUMN, self.period_number(self.time)
        ).hint("rebalance", PARTITION_COLUMN)
        return self._write(rebalanced_df, unchanged_partitions, tag)

    def superseded(self) -> list[str]:
        referenced_paths = {
            f"{self.path}/{commit_dir}"
            for commit_dir in self._contents(self.latest())[1].values()
        }
        return [path for path in super().superseded() if path not in referenced_paths]

    def _write(
        self, df: DataFrame, unchanged_partitions: dict[int, str], tag: str | None
    ) -> DataFrame:
        def write_with_manifest(commit_path: str) -> None:
            df.write.partitionBy(PARTITION_COLUMN).parquet(commit_path)
            name_parts = (
                name.partition("=")
                for name in files.list_names(self.spark, commit_path)
            )
            new_partitions = {
                int(period): commit_path.rpartition("/")[2]
                for column, _, period in name_parts
                if column == PARTITION_COLUMN
            }
            manifest = {
                "schema": df.schema.jsonValue(),
                "holders": unchanged_partitions | new_partitions,
            }
            files.write_text(
                self.spark, f"{commit_path}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

        return self.read(self.commit(write_with_manifest, tag))

    def _contents(self, commit: Commit) -> tuple[StructType, dict[int, str]]:
        manifest = json.loads(
            files.read_text(self.spark, f"{commit.path}/{_MANIFEST_FILE}")
        )
        commit_dirs = {
            int(period): commit_dir
            for period, commit_dir in manifest["holders"].items()
        }
        return StructType.fromJson(manifest["schema"]), commit_dirs

    def _load(self, schema: StructType, commit_dirs: dict[int, str]) -> DataFrame:
        def read_partitions(commit_dir: str) -> DataFrame:
            base_path = f"{self.path}/{commit_dir}"
            paths = [
                f"{base_path}/{PARTITION_COLUMN}={period}"
                for period in commit_dirs
                if commit_dirs[period] == commit_dir
            ]
            return (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )

        if not commit_dirs:
            return from_records(self.spark, [], schema)
        return reduce(
            DataFrame.union, map(read_partitions, sorted(set(commit_dirs.values())))
        )


@dataclass(frozen=True)
class AppendOnlyTable(CommitLog):
    """A table in which each commit appends rows."""

    schema: StructType | None = None
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all committed rows. A table with a schema but no commits reads as empty."""
        if commits := self.commits():
            return self._load(commits, self.schema)
        if self.schema is None:
            raise NotStoredError(f"Nothing is stored at {self.path}")
        return from_records(self.spark, [], self.schema)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` unless ``tag`` is already committed, and return that commit's rows."""
        commit = (tag and self.tagged(tag)) or self.commit(
            df.write.format(self.file_format).save, tag
        )
        return self._load([commit], df.schema)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.append(self.read())

    def _load(self, commits: Sequence[Commit], schema: StructType | None) -> DataFrame:
        return self.spark.read.load(
            [commit.path for commit in commits], self.file_format, schema
        )


@dataclass(frozen=True)
class Warehouse:
    """The root directory for all job output and state."""

    spark: SparkSession
    root: str

    @classmethod
    def transient(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage for the lifetime of the application."""
        return cls(spark, scratch.create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def location(self, name: str) -> CommitLog:
        return CommitLog(self.spark, self.path(name))

    def table(self, name: str) -> Table | PartitionedTable:
        """Return the named table, partitioned as configured in ``layout``."""
        for time_columns, period_number in (
            (layout.MONTHLY_PARTITIONED_TABLES, clock.month_number),
            (layout.DAILY_PARTITIONED_TABLES, clock.day_number),
        ):
            if name in time_columns:
                return PartitionedTable(
                    self.spark, self.path(name), time_columns[name], period_number
                )
        return Table(self.spark, self.path(name))

    def log(self, name: str, schema: StructType | None = None) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name), schema)

    def outbox(self, name: str, schema: StructType | None = None) -> AppendOnlyTable:
        """Return a JSON Lines outbox for downstream delivery to chat, email or pager."""
        return AppendOnlyTable(self.spark, self.path(name), schema, file_format="json")

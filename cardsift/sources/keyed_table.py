"""A table that supports upserts by primary key, with cost proportional to change size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsift import layout
from cardsift.operators.lookup import Lookup
from cardsift.operators.merge import get_latest_per_key
from cardsift.sources.warehouse import Commit, Warehouse

# Number of change sets that can accumulate before compaction into a snapshot.
COMPACT_AFTER = 16

_SNAPSHOT = "snapshot"
_SEQUENCE = "_sequence"
_PRESENT = "_present"


class KeyedTable:
    """A merge-on-read table. Upserts write only changed rows, and reads return the latest row per key."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self._location = warehouse.location(name)
        self._keys = list(keys)

    @classmethod
    def named(cls, warehouse: Warehouse, name: str) -> "KeyedTable":
        """Return the named table, using the keys declared in ``layout.PRIMARY_KEYS``."""
        return cls(warehouse, name, layout.PRIMARY_KEYS[name])

    def exists(self) -> bool:
        return self._location.exists()

    def upsert(
        self, df: DataFrame, tag: str, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete keys in ``replacing`` that are absent from ``df``. Idempotent per ``tag``."""
        commits = self._location.commits()
        if any(commit.tag == tag for commit in commits):
            return
        changes_df = df.withColumn(_PRESENT, lit(True))
        if replacing is not None:
            tombstones_df = replacing.select(*self._keys, lit(False).alias(_PRESENT))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, tag)
        if len(_commits_since_snapshot(commits)) >= COMPACT_AFTER:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot so that readers can skip earlier commits."""
        self._write(self.read().withColumn(_PRESENT, lit(True)), _SNAPSHOT)

    def read(self, only: Lookup | None = None) -> DataFrame:
        """Return the current rows. ``only`` filters by semi join on a subset of the keys before any shuffle."""
        commits = _commits_since_snapshot(self._location.commits()) or [
            self._location.latest()
        ]
        changes_df = self._location.spark.read.parquet(
            *(commit.path for commit in commits)
        )
        columns = [
            name for name in changes_df.columns if name not in (_SEQUENCE, _PRESENT)
        ]
        if only is not None:
            changes_df = only.join(changes_df, "semi")
        return (
            get_latest_per_key(changes_df, self._keys, [_SEQUENCE, _PRESENT])
            .filter(_PRESENT)
            .select(columns)
        )

    def superseded(self) -> list[str]:
        """Return commit paths superseded by a snapshot, except the latest, whose tag keeps job restarts idempotent."""
        commits = self._location.commits()
        return [
            commit.path
            for commit in commits[: -len(_commits_since_snapshot(commits)) - 1]
        ]

    def _write(self, changes_df: DataFrame, tag: str) -> None:
        sequence = lit(self._location.next_sequence()).cast("long")
        self._location.commit(
            changes_df.withColumn(_SEQUENCE, sequence).write.parquet, tag
        )


def _commits_since_snapshot(commits: list[Commit]) -> list[Commit]:
    start = max(
        (
            position
            for position, commit in enumerate(commits)
            if commit.tag == _SNAPSHOT
        ),
        default=0,
    )
    return commits[start:]

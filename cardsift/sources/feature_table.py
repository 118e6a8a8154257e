"""Feature table storage: the latest full build plus incremental card and merchant updates."""

from pyspark.sql import DataFrame

from cardsift import layout
from cardsift.operators.features import FeatureChanges, apply_changes, find_changes
from cardsift.sources import files
from cardsift.sources.warehouse import Commit, Warehouse

# Compact once pending changes exceed this fraction of the base table's size on disk.
COMPACT_AT = 0.25


class FeatureTable:
    """A merge-on-read feature table.

    A transaction affects every row for its card and merchant, across all months. To avoid rewriting the base
    table, a refresh stores the affected card rows and merchant rates separately, and they are merged on read.
    """

    def __init__(self, warehouse: Warehouse):
        self._built = warehouse.table(layout.FEATURES)
        self._changes = warehouse.location(layout.FEATURE_CHANGES)

    def read(self, with_month: bool = False) -> DataFrame:
        """Return the current rows. ``with_month`` includes the month column so that ``splits`` can prune partitions."""
        base_df = self._built.read(with_period=with_month)
        pending_commit = self._pending()
        return (
            apply_changes(base_df, self._load(pending_commit))
            if pending_commit
            else base_df
        )

    def refresh(self, transactions_df: DataFrame) -> None:
        """Update features incrementally. ``transactions_df`` must have one staged row per new or corrected ID."""
        if (pending_commit := self._pending()) and self._is_large(
            self._load(pending_commit)
        ):
            self._built.replace(self.read())
            pending_commit = None
        changes = find_changes(self.read(), transactions_df)
        if pending_commit:
            changes = changes.after(self._load(pending_commit))

        def write_changes(folder: str) -> None:
            for name, df in changes._asdict().items():
                df.write.parquet(f"{folder}/{name}")

        self._changes.commit(write_changes, self._tag())

    def superseded(self) -> list[str]:
        pending_commit = self._pending()
        return [
            *self._built.superseded(),
            *(
                commit.path
                for commit in self._changes.commits()
                if commit != pending_commit
            ),
        ]

    def _tag(self) -> str:
        """Return the tag that ties changes to the current build, so that a rebuild invalidates them."""
        return f"since-{self._built.latest().sequence}"

    def _pending(self) -> Commit | None:
        return self._changes.tagged(self._tag())

    def _load(self, commit: Commit) -> FeatureChanges:
        return FeatureChanges(
            *(
                self._built.spark.read.parquet(f"{commit.path}/{n}")
                for n in FeatureChanges._fields
            )
        )

    def _is_large(self, changes: FeatureChanges) -> bool:
        return files.size_on_disk(changes.rows) > COMPACT_AT * files.size_on_disk(
            self._built.read()
        )

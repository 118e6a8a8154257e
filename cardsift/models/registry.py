"""Append-only registry of model versions and their evaluation metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, lead, row_number

from cardsift import layout, schemas
from cardsift.functions.risk import DECISION_THRESHOLD
from cardsift.periods import utc_now, version_stamp
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse


class ModelRegistry:
    def __init__(self, warehouse: Warehouse):
        self._log = warehouse.log(layout.MODEL_REGISTRY, schemas.MODEL_REGISTRY)

    def create_if_absent(self) -> None:
        self._log.create_if_absent()

    def adopt(self, legacy_entries_df: DataFrame) -> None:
        """Run a one-time import of entries from an external registry."""
        self._log.append(
            schemas.conform_to_schema(legacy_entries_df, schemas.MODEL_REGISTRY),
            "adopted",
        )

    def register(self, model_name: str, **fields: float | str | None) -> None:
        """Append one entry. The version and training date default to the current time unless set in ``fields``."""
        now = utc_now()
        defaults = {
            "model_version": version_stamp(now),
            "training_date": now,
            "threshold_used": DECISION_THRESHOLD,
        }
        entry = {"model_name": model_name, **defaults, **fields}
        self._log.append(from_records(self._log.spark, [entry], schemas.MODEL_REGISTRY))

    def entries(self) -> DataFrame:
        return self._log.read()


def version_history(entries_df: DataFrame) -> DataFrame:
    """Rank each model's versions, newest first, and add the change in F1 from the previous version."""
    version_cols = ["model_version", "training_date", "f1_score"]
    # Window partitions stay small: one row per training run of a model.
    recency_window = Window.partitionBy("model_name").orderBy(
        desc("training_date"), desc("model_version"), desc_nulls_last("f1_score")
    )
    return (
        entries_df.select("model_name", *version_cols)
        .distinct()
        .select(
            "model_name",
            row_number().over(recency_window).alias("recency_rank"),
            *version_cols,
            (col("f1_score") - lead("f1_score").over(recency_window)).alias(
                "f1_change"
            ),
        )
    )

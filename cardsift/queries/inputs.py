"""Input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import layout
from cardsift.models.feature_sets import FULL, LABEL
from cardsift.operators.features import build_features
from cardsift.operators.point_in_time import FrozenCardStatistics
from cardsift.operators.staging import stage_transactions
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def staged_transactions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return stage_transactions(
        read_table(spark, data_dir, "card_transactions"), *extra_columns
    )


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmaterialized features, for single-pass jobs that benefit from column pruning."""
    return build_features(staged_transactions(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature columns the models need, for jobs that read them multiple times."""
    return materialize(
        feature_rows(spark, data_dir).select(*FULL.identifiers, *FULL.inputs, LABEL)
    )


def monthly_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ``model_inputs`` columns partitioned by month, for jobs that read each period separately."""
    table = Warehouse.transient(spark).table(layout.FEATURES)
    table.replace(
        feature_rows(spark, data_dir).select(*FULL.identifiers, *FULL.inputs, LABEL)
    )
    return table.read(with_period=True)


def baseline_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's features. They need no window functions, which avoids a sort."""
    staged_df = staged_transactions(spark, data_dir)
    return FrozenCardStatistics(staged_df).apply(staged_df)

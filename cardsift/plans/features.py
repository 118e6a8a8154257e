"""Build, refresh and validate the feature table."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsift import layout, schemas
from cardsift.operators import quality
from cardsift.operators.features import build_features
from cardsift.operators.merge import get_latest_messages
from cardsift.operators.staging import stage_transactions
from cardsift.sources.feature_table import FeatureTable
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGED_VIEW = "staged_transactions"


def publish_staged_view(raw_df: DataFrame) -> DataFrame:
    """Register the staged transactions as a session-scoped temporary view. No data is copied."""
    staged_df = stage_transactions(raw_df)
    staged_df.createOrReplaceTempView(STAGED_VIEW)
    return staged_df


def build_feature_table(
    warehouse: Warehouse, raw_df: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite the feature table and ensure the prediction table exists for downstream readers."""
    warehouse.table(layout.PREDICTIONS).create_if_absent(schemas.PREDICTIONS)
    return warehouse.table(layout.FEATURES).replace(
        build_features(stage_transactions(raw_df)), tag
    )


def refresh_feature_table(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update the feature table with new, late-arriving and corrected transactions."""
    table = FeatureTable(warehouse)
    table.refresh(stage_transactions(get_latest_messages(feed)))
    return table.read()


def data_test_report(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``quality.DATA_TESTS`` for each given layer. Failures are reported, not raised."""
    report_dfs = [
        quality.rule_report(df, quality.DATA_TESTS[layer]).select(
            lit(layer).alias("layer"), "*"
        )
        for layer, df in layers.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def check_predictions(
    warehouse: Warehouse, predictions: DataFrame, tag: str | None = None
) -> None:
    """Run the prediction layer's data tests, write the results and log a warning for each failure."""
    results_df = data_test_report({"predictions": predictions})
    for failure in (
        warehouse.table(layout.PREDICTION_TEST_RESULTS)
        .replace(results_df, tag)
        .filter("NOT passed")
        .collect()
    ):
        logger.warning(
            "Predictions: %s violations of '%s' on %s",
            failure.violations,
            failure.rule,
            failure.column_name,
        )


def warn_on_duplicate_ids(duplicate_count: int) -> None:
    if duplicate_count:
        logger.warning("%s rows repeat a transaction id", duplicate_count)

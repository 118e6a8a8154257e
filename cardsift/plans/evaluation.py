"""Evaluate and compare models, and record the results."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from cardsift import layout
from cardsift.functions.metrics import CONFUSION_CELLS, PRIMARY_METRICS
from cardsift.models.feature_sets import FEATURE_SETS, FULL, FeatureSet
from cardsift.models.registry import ModelRegistry
from cardsift.models.validation import run_in_parallel, union_predictions
from cardsift.operators import comparison, evaluation, splits
from cardsift.periods import TRAINING_CUTOFF
from cardsift.plans.training import load_or_train_model
from cardsift.schemas import (
    BIGINT,
    STRING,
    TRANSACTION_COLUMNS,
    PREDICTION_COLUMNS,
    build_schema,
)
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def evaluate_and_register(
    warehouse: Warehouse,
    scored_df: DataFrame,
    training_df: DataFrame,
    skip_registry: bool = False,
) -> DataFrame:
    """Return one row with training statistics, metrics for ``scored_df`` and the resulting registry row count."""
    report_dfs = [
        splits.training_statistics(training_df),
        evaluation.evaluation_report(scored_df),
    ]
    report = {
        name: value for df in report_dfs for name, value in df.first().asDict().items()
    }
    logger.info("Evaluation: %s", report)

    registry = ModelRegistry(warehouse)
    if not skip_registry:
        registry.register(
            FULL.model_name,
            training_data_size=report["training_rows"],
            fraud_rate=report["training_fraud_rate"],
            notes=f"{report['precision_reading']} precision, {report['recall_reading'].lower()} recall",
            **{name: report[name] for name in PRIMARY_METRICS},
        )
    schema = build_schema(
        **{field.name: field.dataType for df in report_dfs for field in df.schema},
        registry_rows=BIGINT,
    )
    return from_records(
        warehouse.spark,
        [{**report, "registry_rows": registry.entries().count()}],
        schema,
    )


def compare_trained_models(
    warehouse: Warehouse, features_df: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Evaluate each feature set's model on rows from ``cutoff`` onward and recommend a model and threshold."""
    spark = warehouse.spark
    test_df = splits.filter_since(features_df, cutoff)

    def predict(feature_set: FeatureSet) -> DataFrame:
        scored_df = load_or_train_model(
            warehouse, features_df, feature_set, cutoff
        ).score(test_df)
        table = warehouse.table(
            layout.experiment_predictions_table(feature_set.experiment_id)
        )
        return table.replace(
            scored_df.select(*TRANSACTION_COLUMNS, *PREDICTION_COLUMNS)
        )

    titles = [feature_set.title for feature_set in FEATURE_SETS]
    predictions_by_model = dict(
        zip(titles, run_in_parallel(spark, predict, FEATURE_SETS))
    )
    # A placeholder row with a null prediction keeps each model in the comparison even if the test period is empty.
    placeholders_df = from_records(
        spark,
        [{"model_name": title} for title in titles],
        build_schema(model_name=STRING),
    )
    predictions_df = union_predictions(predictions_by_model).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    summary_df = comparison.compare_models(predictions_df, titles).select(
        col("model_name").alias("experiment"),
        expr("tp + fp + fn + tn").alias("test_rows"),
        expr("tp + fn").alias("test_frauds"),
        *CONFUSION_CELLS,
        *PRIMARY_METRICS,
        "accuracy",
        "best_f1",
        "best_recall",
        when(col("best_f1"), col("best_threshold")).alias("best_threshold"),
    )
    model_results = sorted(
        summary_df.collect(), key=lambda row: titles.index(row.experiment)
    )

    best_result = next(row for row in model_results if row.best_f1)
    logger.info(
        "Recommended: %s, predicting fraud from probability %s on",
        best_result.experiment,
        best_result.best_threshold,
    )
    sweep_df = evaluation.threshold_sweep(
        predictions_by_model[best_result.experiment]
    ).withColumn("experiment", lit(best_result.experiment))
    for row in warehouse.table(layout.THRESHOLD_ANALYSIS).replace(sweep_df).collect():
        logger.info("Threshold analysis: %s", row.asDict())
    return from_records(
        spark, [row.asDict() for row in model_results], summary_df.schema
    )

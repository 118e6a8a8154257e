"""Retrain on newer data and deploy the new model only if it outperforms the serving model."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from cardsift import layout
from cardsift.functions.metrics import CONFUSION_CELLS, PRIMARY_METRICS, is_binary
from cardsift.models.classifier import fit
from cardsift.models.feature_sets import BASELINE, LABEL
from cardsift.models.registry import ModelRegistry
from cardsift.models.validation import measure
from cardsift.operators.splits import (
    filter_before,
    is_before,
    period_summary,
    filter_since,
)
from cardsift.periods import (
    BASELINE_TEST_START,
    TRAINING_CUTOFF,
    utc_now,
    version_stamp,
)
from cardsift.plans.service import ModelVersion, in_service, deploy_model
from cardsift.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, build_schema
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SERVING_MODEL = "FRAUD_MODEL_SERVING"

_COMPARISON_SCHEMA = build_schema(
    model_role=STRING,
    **dict.fromkeys(
        ["train_rows", "test_rows", "test_frauds", *CONFUSION_CELLS], BIGINT
    ),
    f1_score=DOUBLE,
    in_service=BOOLEAN,
    registry_rows=BIGINT,
)


def retrain_and_promote(
    warehouse: Warehouse,
    staged_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    initial_cutoff: date = BASELINE_TEST_START,
) -> DataFrame:
    """Train a challenger on rows before ``cutoff`` and promote it if it beats the champion's F1 on the rest.

    The champion is the serving model. If none exists, one is trained on rows before ``initial_cutoff``.
    Promotion is the last write, so an earlier failure leaves the champion deployed.
    """
    labeled_df = staged_df.filter(is_binary(LABEL))
    versions = {
        "champion": _get_or_train_champion(warehouse, labeled_df, initial_cutoff),
        "challenger": _train(warehouse, labeled_df, cutoff),
    }
    predictions_by_role = {
        role: version.load(warehouse).score(
            filter_since(version.inputs(labeled_df), cutoff)
        )
        for role, version in versions.items()
    }
    metrics_by_role = measure(predictions_by_role)
    training_filters = {
        role: is_before(version.trained_before) for role, version in versions.items()
    }
    training_stats = {
        row.split_name: row
        for row in period_summary(labeled_df, training_filters).collect()
    }

    should_promote = (
        metrics_by_role["challenger"]["f1_score"]
        > metrics_by_role["champion"]["f1_score"]
    )
    comparison_note = f"{'Better' if should_promote else 'No better'} than version {versions['champion'].model_version}"
    logger.info(
        "Challenger %s: %s", versions["challenger"].model_version, comparison_note
    )
    registry = ModelRegistry(warehouse)
    registry.register(
        SERVING_MODEL,
        model_version=versions["challenger"].model_version,
        training_data_size=training_stats["challenger"].total_records,
        fraud_rate=training_stats["challenger"].fraud_count
        / training_stats["challenger"].total_records,
        notes=comparison_note,
        **{
            name: metrics_by_role["challenger"][name]
            for name in (*PRIMARY_METRICS, "auc_roc")
        },
    )
    if should_promote:
        deploy_model(warehouse, versions["challenger"])

    registry_row_count = registry.entries().count()
    records = [
        {
            **metrics,
            "model_role": role,
            "train_rows": training_stats[role].total_records,
            "test_rows": sum(metrics[cell] for cell in CONFUSION_CELLS),
            "test_frauds": metrics["tp"] + metrics["fn"],
            "in_service": should_promote == (role == "challenger"),
            "registry_rows": registry_row_count,
        }
        for role, metrics in metrics_by_role.items()
    ]
    return from_records(warehouse.spark, records, _COMPARISON_SCHEMA)


def _get_or_train_champion(
    warehouse: Warehouse, labeled_df: DataFrame, initial_cutoff: date
) -> ModelVersion:
    if not warehouse.table(layout.ACTIVE_MODEL).exists():
        deploy_model(warehouse, _train(warehouse, labeled_df, initial_cutoff))
    return in_service(warehouse)


def _train(warehouse: Warehouse, labeled_df: DataFrame, cutoff: date) -> ModelVersion:
    version = ModelVersion(SERVING_MODEL, version_stamp(utc_now()), cutoff)
    version.save(
        warehouse,
        fit(filter_before(version.inputs(labeled_df), cutoff), BASELINE.inputs),
    )
    return version

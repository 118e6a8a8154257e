"""Jobs that write training tables and train and save models."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardsift import layout, schemas
from cardsift.functions.metrics import PRIMARY_METRICS
from cardsift.models import scaling
from cardsift.models.classifier import (
    DEFAULT_HYPERPARAMETERS,
    FraudModel,
    Hyperparameters,
    fit,
)
from cardsift.models.feature_sets import (
    FEATURE_SETS,
    FULL,
    LABEL,
    SCALED_INPUTS,
    FeatureSet,
)
from cardsift.models.registry import ModelRegistry
from cardsift.models.validation import Holdout, split_holdout, run_in_parallel, measure
from cardsift.operators import splits
from cardsift.operators.evaluation import confusion_matrix, per_class_metrics
from cardsift.operators.point_in_time import leak_free_features, leak_free_versions
from cardsift.operators.sampling import downsample_negatives
from cardsift.periods import TRAINING_CUTOFF, utc_now
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LEAK_FREE_MODEL = "FRAUD_MODEL_LEAK_FREE"


class Training(NamedTuple):
    """A trained model and its holdout split."""

    model: FraudModel
    holdout: Holdout

    def held_out_scores(self) -> DataFrame:
        return self.model.score(self.holdout.held_out)

    def class_report(self) -> DataFrame:
        """Return one row per class with its training row count and holdout precision, recall and F1."""
        class_count = when(col("label") == 1, self.holdout.frauds).otherwise(
            self.holdout.honest
        )
        return per_class_metrics(confusion_matrix(self.held_out_scores())).select(
            "label",
            class_count.cast("long").alias("class_rows"),
            col("actual_rows").alias("holdout_rows"),
            "predicted_rows",
            "correct_rows",
            *PRIMARY_METRICS,
        )


def write_training_table(
    warehouse: Warehouse,
    features_df: DataFrame,
    feature_set: FeatureSet,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Overwrite a feature set's training table with the labelled rows before ``cutoff``."""
    train_df = splits.training_rows(features_df, cutoff).select(
        *feature_set.identifiers, *feature_set.inputs, LABEL
    )
    return warehouse.table(layout.training_table(feature_set.experiment_id)).replace(
        train_df
    )


def write_training_tables(
    warehouse: Warehouse, features_df: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> dict[FeatureSet, DataFrame]:
    """Write a training table for every feature set. The smaller tables are projections of the full one."""
    full_df = write_training_table(warehouse, features_df, FULL, cutoff)
    subsets = [fs for fs in FEATURE_SETS if fs != FULL]
    tables = run_in_parallel(
        warehouse.spark,
        lambda fs: write_training_table(warehouse, full_df, fs, cutoff),
        subsets,
    )
    return {**dict(zip(subsets, tables)), FULL: full_df}


def write_training_sample(
    warehouse: Warehouse, df: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Overwrite the downsampled, weighted training table used for quick experiments."""
    return warehouse.table(layout.TRAINING_SAMPLE).replace(
        downsample_negatives(splits.training_rows(df, cutoff))
    )


def train_model(
    warehouse: Warehouse,
    features_df: DataFrame,
    feature_set: FeatureSet,
    cutoff: date = TRAINING_CUTOFF,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> Training:
    """Write the feature set's training table and train a model on it with ``train_on_table``."""
    train_df = write_training_table(warehouse, features_df, feature_set, cutoff)
    return train_on_table(warehouse, train_df, feature_set, cutoff, params)


def train_on_table(
    warehouse: Warehouse,
    train_df: DataFrame,
    feature_set: FeatureSet,
    cutoff: date,
    params: Hyperparameters,
) -> Training:
    """Fit a model on 80% of a training table ending at ``cutoff`` and save it under the feature set's model name."""
    holdout = split_holdout(train_df)
    logger.info(
        "Training %s on %s honest and %s fraudulent rows (%.3f%% fraud)",
        feature_set.model_name,
        holdout.honest,
        holdout.frauds,
        100 * holdout.frauds / (holdout.honest + holdout.frauds),
    )
    model = fit(holdout.fit_rows, feature_set.inputs, params)
    model.save(
        warehouse.location(layout.model(feature_set.model_name)), _period_tag(cutoff)
    )
    return Training(model, holdout)


def train_and_report(
    warehouse: Warehouse,
    features_df: DataFrame,
    feature_set: FeatureSet,
    cutoff: date = TRAINING_CUTOFF,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Log a training period summary, train and save one model, and return its per-class holdout metrics."""
    summary = splits.period_summary(
        features_df, {"train": splits.is_before(cutoff)}
    ).first()
    logger.info("Training period: %s", summary.asDict())
    ModelRegistry(warehouse).create_if_absent()
    return train_model(
        warehouse, features_df, feature_set, cutoff, params
    ).class_report()


def load_model(warehouse: Warehouse, name: str) -> FraudModel:
    """Load the latest model saved under ``name``."""
    return FraudModel.load(warehouse.location(layout.model(name)).latest())


def load_or_train_model(
    warehouse: Warehouse,
    features_df: DataFrame,
    feature_set: FeatureSet,
    cutoff: date = TRAINING_CUTOFF,
) -> FraudModel:
    """Load the feature set's latest model for ``cutoff``, or train and save one if none exists.

    Models with a different cutoff are not reused, as they may have been trained on the rows to be scored.
    """
    model_path = warehouse.location(layout.model(feature_set.model_name)).tagged(
        _period_tag(cutoff)
    )
    return (
        FraudModel.load(model_path)
        if model_path
        else train_model(warehouse, features_df, feature_set, cutoff).model
    )


def run_experiments(
    warehouse: Warehouse,
    features_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Train a model per feature set, evaluate all on the same holdout set, and return the new log entries."""
    spark = warehouse.spark
    tables = write_training_tables(warehouse, features_df, cutoff)
    runs = run_in_parallel(
        spark,
        lambda fs: train_on_table(warehouse, tables[fs], fs, cutoff, params),
        FEATURE_SETS,
    )
    metrics = measure(
        {fs: run.held_out_scores() for fs, run in zip(FEATURE_SETS, runs)}
    )

    holdout, now = runs[0].holdout, utc_now()
    entries = [
        {
            "experiment_id": fs.experiment_id,
            "experiment_date": now,
            "model_name": fs.model_name,
            "feature_set": ", ".join(fs.inputs),
            "num_features": len(fs.inputs),
            "training_rows": holdout.honest + holdout.frauds,
            "fraud_rate": holdout.frauds / (holdout.honest + holdout.frauds),
            "holdout_auc": metrics[fs]["auc_roc"],
            "notes": f"{fs.title}, rows before {cutoff}, {params}",
        }
        for fs in FEATURE_SETS
    ]
    experiment_log = warehouse.log(layout.EXPERIMENT_LOG, schemas.EXPERIMENT_LOG)
    return experiment_log.append(from_records(spark, entries, schemas.EXPERIMENT_LOG))


def build_leak_free_table(
    warehouse: Warehouse, staged_df: DataFrame, label_cutoff: date
) -> DataFrame:
    """Overwrite the point-in-time feature table."""
    return warehouse.table(layout.LEAK_FREE_FEATURES).replace(
        leak_free_features(staged_df, label_cutoff)
    )


def build_leak_free_versions(
    warehouse: Warehouse, staged_df: DataFrame, cutoffs: Sequence[date]
) -> dict[date, DataFrame]:
    """Build point-in-time features for each label cutoff and overwrite the table with the latest version."""
    versions = leak_free_versions(staged_df, cutoffs)
    latest_cutoff = max(cutoffs)
    return versions | {
        latest_cutoff: warehouse.table(layout.LEAK_FREE_FEATURES).replace(
            versions[latest_cutoff]
        )
    }


def train_leak_free(
    warehouse: Warehouse,
    staged_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Train and save the full model on point-in-time features, then write and return its test predictions."""
    features_df = build_leak_free_table(warehouse, staged_df, cutoff)
    model = fit(splits.filter_before(features_df, cutoff), FULL.inputs, params)
    model.save(warehouse.location(layout.model(LEAK_FREE_MODEL)))
    scored_df = model.score(splits.filter_since(features_df, cutoff))
    predictions_df = scored_df.select(
        *schemas.TRANSACTION_COLUMNS, *schemas.PREDICTION_COLUMNS
    )
    return warehouse.table(layout.LEAK_FREE_PREDICTIONS).replace(predictions_df)


def fit_encoding(
    warehouse: Warehouse, features_df: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> scaling.InputEncoding:
    """Fit scaling parameters and category codes on the rows before ``cutoff`` and save them."""
    train_df = splits.filter_before(features_df, cutoff)
    return scaling.InputEncoding(
        warehouse.table(layout.INPUT_SCALES).replace(
            scaling.fit_scales(train_df, SCALED_INPUTS)
        ),
        warehouse.table(layout.CATEGORY_CODES).replace(
            scaling.fit_category_codes(train_df)
        ),
    )


def load_encoding(warehouse: Warehouse) -> scaling.InputEncoding:
    """Load the encoding saved by ``fit_encoding`` so new transactions are encoded consistently."""
    return scaling.InputEncoding(
        warehouse.table(layout.INPUT_SCALES).read(),
        warehouse.table(layout.CATEGORY_CODES).read(),
    )


def _period_tag(cutoff: date) -> str:
    return f"before-{cutoff:%Y-%m-%d}"

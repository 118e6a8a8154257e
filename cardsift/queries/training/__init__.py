"""Queries for training data preparation, model training and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.models import explain, logistic
from cardsift.models.feature_sets import (
    BASELINE,
    FULL,
    LABEL,
    LINEAR_INPUTS,
    SCALED_INPUTS,
)
from cardsift.models.registry import ModelRegistry
from cardsift.operators import splits
from cardsift.operators.staging import filter_not_null
from cardsift.periods import BASELINE_TEST_START, TRAINING_CUTOFF, VALIDATION_START
from cardsift.plans import promotion, studies, training
from cardsift.queries.inputs import (
    baseline_inputs,
    feature_rows,
    model_inputs,
    staged_transactions,
)
from cardsift.schemas import TRANSACTION_COLUMNS
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraud rate and date range of the training and test periods."""
    return splits.split_summary(
        staged_transactions(spark, data_dir), TRAINING_CUTOFF, BASELINE_TEST_START
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and balanced class weights of the training set."""
    return splits.class_balance(
        splits.training_rows(staged_transactions(spark, data_dir), TRAINING_CUTOFF)
    )


def export_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training tables for all four feature sets and return the one for the full set."""
    return training.write_training_tables(
        Warehouse.transient(spark), feature_rows(spark, data_dir)
    )[FULL]


def stratified_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified training sample: all fraudulent transactions and a weighted 10% of legitimate ones."""
    labeled_df = staged_transactions(spark, data_dir).select(
        *TRANSACTION_COLUMNS, LABEL
    )
    return training.write_training_sample(Warehouse.transient(spark), labeled_df)


def standardize_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null standardised features, with scaling and category encoding fitted on the training period."""
    timestamped_df = filter_not_null(
        model_inputs(spark, data_dir), "transaction_timestamp"
    )
    encoded_df = training.fit_encoding(
        Warehouse.transient(spark), timestamped_df
    ).apply(timestamped_df)
    return encoded_df.select(
        "transaction_id",
        splits.split_name(TRAINING_CUTOFF).alias("split_name"),
        LABEL,
        *(f"scaled_{name}" for name in SCALED_INPUTS),
        "minutes_missing",
        "category_code",
    )


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five-feature baseline model and return per-class holdout metrics."""
    return training.train_and_report(
        Warehouse.transient(spark), baseline_inputs(spark, data_dir), BASELINE
    )


def train_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full fifteen-feature model and return per-class holdout metrics."""
    return training.train_and_report(
        Warehouse.transient(spark), feature_rows(spark, data_dir), FULL
    )


def train_feature_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four progressively larger feature sets and return the logged experiments with holdout ROC AUC."""
    return training.run_experiments(
        Warehouse.transient(spark), feature_rows(spark, data_dir)
    ).selectExpr(
        "experiment_id",
        "model_name",
        "num_features AS input_count",
        "training_rows",
        "fraud_rate",
        "holdout_auc",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full model's fifteen features by importance."""
    model = training.load_or_train_model(
        Warehouse.transient(spark), feature_rows(spark, data_dir), FULL
    )
    return explain.rank_feature_importances(spark, model)


def standardized_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients on standardised features as an interpretable benchmark."""
    train_df = splits.training_rows(feature_rows(spark, data_dir), TRAINING_CUTOFF)
    return logistic.fit_balanced_logistic(train_df, LINEAR_INPUTS)


def train_leak_free_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full model on point-in-time features and return test predictions for leakage-free evaluation."""
    return training.train_leak_free(
        Warehouse.transient(spark), staged_transactions(spark, data_dir)
    )


def rolling_fold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline model on each quarter of 2020, training on all earlier data."""
    return studies.backtest(staged_transactions(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's test metrics with each feature group removed in turn."""
    return studies.ablate(model_inputs(spark, data_dir))


def tune_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters on point-in-time features; return validation metrics and the best model's test metrics."""
    warehouse = Warehouse.transient(spark)
    staged_df = staged_transactions(spark, data_dir)
    features_by_cutoff = training.build_leak_free_versions(
        warehouse, staged_df, [VALIDATION_START, TRAINING_CUTOFF]
    )
    return studies.tune(warehouse, features_by_cutoff.get)


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eliminate point-in-time features until validation metrics degrade, and flag the simplest acceptable model."""
    warehouse = Warehouse.transient(spark)
    features_df = training.build_leak_free_table(
        warehouse, staged_transactions(spark, data_dir), VALIDATION_START
    )
    return studies.eliminate_inputs(features_df)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion model with a challenger retrained on newer data and report which is now in production."""
    warehouse = Warehouse.transient(spark)
    ModelRegistry(warehouse).adopt(read_table(spark, data_dir, "model_registry"))
    return promotion.retrain_and_promote(
        warehouse, staged_transactions(spark, data_dir)
    )

"""Evaluation queries for the deployed and candidate models."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.models import logistic, registry
from cardsift.models.feature_sets import FEATURE_SETS
from cardsift.operators import (
    comparison,
    detection,
    evaluation,
    profiles,
    ranking,
    splits,
)
from cardsift.periods import TRAINING_CUTOFF
from cardsift.plans import evaluation as evaluation_jobs
from cardsift.queries.inputs import model_inputs, staged_transactions
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def evaluate_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored predictions, append the report to the model registry and return it."""
    warehouse = Warehouse.transient(spark)
    registry.ModelRegistry(warehouse).adopt(
        read_table(spark, data_dir, "model_registry")
    )
    train_df = splits.training_rows(
        staged_transactions(spark, data_dir), TRAINING_CUTOFF
    )
    scored_df = read_table(spark, data_dir, "scored_transactions")
    return evaluation_jobs.evaluate_and_register(warehouse, scored_df, train_df)


def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four feature sets on the same test period, flagging the best model and its best threshold."""
    return evaluation_jobs.compare_trained_models(
        Warehouse.transient(spark), model_inputs(spark, data_dir)
    )


def registry_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's registered versions, newest first, with the change in F1."""
    return registry.version_history(read_table(spark, data_dir, "model_registry"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and five classification metrics, overall and per merchant category."""
    return evaluation.metrics_with_total(
        read_table(spark, data_dir, "scored_transactions"), "merchant_category"
    )


def risk_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and actual frauds per risk category."""
    return evaluation.risk_category_summary(
        read_table(spark, data_dir, "scored_transactions")
    )


def probability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the predicted probabilities for each label."""
    return evaluation.probability_distribution(
        read_table(spark, data_dir, "scored_transactions")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at nine thresholds and flag the best one."""
    return evaluation.threshold_sweep(
        read_table(spark, data_dir, "scored_transactions")
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate at every possible threshold."""
    return ranking.precision_recall_curve(
        read_table(spark, data_dir, "scored_transactions")
    )


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of fraud captured in the top score percentiles."""
    return ranking.gains_table(read_table(spark, data_dir, "scored_transactions"))


def business_impact_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud amounts detected and missed, and legitimate payments and customers flagged, per threshold."""
    return evaluation.business_impact(
        read_table(spark, data_dir, "scored_transactions")
    )


def cheapest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes detected fraud amount net of review costs, at $1 to $100 per review."""
    return ranking.cost_optimal_thresholds(
        read_table(spark, data_dir, "scored_transactions")
    )


def errors_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false positives and false negatives by cardholder gender and age."""
    cardholders_df = profiles.cardholders(
        read_table(spark, data_dir, "card_transactions")
    )
    return evaluation.errors_by_segment(
        read_table(spark, data_dir, "scored_transactions"), cardholders_df
    )


def daily_card_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily card precision over the ten highest-scoring cards."""
    return detection.daily_card_precision(
        read_table(spark, data_dir, "scored_transactions")
    )


def fraud_episode_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missed amount and detection delay for each fraud episode on a card."""
    return detection.fraud_episodes(read_table(spark, data_dir, "scored_transactions"))


def compare_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate models, reporting the best by F1 and by recall, and each model's best threshold."""
    models_by_complexity = [feature_set.title for feature_set in FEATURE_SETS]
    return comparison.compare_models(
        read_table(spark, data_dir, "candidate_scores"), models_by_complexity
    )


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each candidate model."""
    return ranking.ranking_quality(
        read_table(spark, data_dir, "candidate_scores"), ["model_name"]
    )


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate model's probabilities with observed fraud rates in ten calibration bins."""
    return evaluation.calibration_bins(
        read_table(spark, data_dir, "candidate_scores"), ["model_name"]
    )


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration of each candidate model's probabilities to observed fraud rates."""
    return logistic.recalibrate(read_table(spark, data_dir, "candidate_scores"))


def candidate_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each pair of candidate models disagrees and which model is correct."""
    return comparison.pairwise_disagreement(
        read_table(spark, data_dir, "candidate_scores")
    )


def bootstrap_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's F1 with a 95% confidence interval, to judge whether differences are significant."""
    return comparison.f1_intervals(read_table(spark, data_dir, "candidate_scores"))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate probability quantiles per candidate model and label in a single pass."""
    scores_df = read_table(spark, data_dir, "candidate_scores")
    return evaluation.approximate_probability_quantiles(scores_df, ["model_name"])

"""Queries that generate and publish predictions, ad hoc or as part of the daily run."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import layout
from cardsift.operators import predictions
from cardsift.plans import backfill, scoring, service
from cardsift.plans.daily import DailyRun
from cardsift.queries.inputs import (
    baseline_inputs,
    model_inputs,
    monthly_model_inputs,
    staged_transactions,
)
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def score_test_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions from October 2020 onward with the full model and return the prediction table."""
    return scoring.score_test_period(
        Warehouse.transient(spark), monthly_model_inputs(spark, data_dir)
    )


def score_with_model_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score June to September 2020 with four models, then later data with the best model at its optimal threshold."""
    return service.serve(
        Warehouse.transient(spark), staged_transactions(spark, data_dir)
    )


def score_baseline_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's predictions and risk levels for transactions from June 2020 onward."""
    return scoring.score_baseline_period(
        Warehouse.transient(spark), baseline_inputs(spark, data_dir)
    )


def explain_critical_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increased the fraud probability of each critical test-period prediction."""
    return scoring.explain_critical(
        Warehouse.transient(spark), model_inputs(spark, data_dir)
    )


def daily_run_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, stopping if the data quality gate fails, and return the status of each step."""
    run = DailyRun(Warehouse.transient(spark))
    return run.report(run.execute(read_table(spark, data_dir, "card_transactions")))


def daily_run_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, quarantining rows that would fail the quality gate, and return the prediction table."""
    run = DailyRun(Warehouse.transient(spark), quarantine=True)
    step_results = run.execute(read_table(spark, data_dir, "card_transactions"))
    # Propagate failures so that a run that never finished scoring is not mistaken for an empty result.
    for step in ("features", "gate", "score"):
        if step_results[step].error:
            raise step_results[step].error
    return run.warehouse.table(layout.PREDICTIONS).read()


def backfill_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed 06:00 runs and report quarantined, scored and flagged messages and duplicate IDs per run."""
    feed_df = read_table(spark, data_dir, "transaction_feed")
    return backfill.backfill_runs(
        Warehouse.transient(spark), feed_df, staged_transactions(spark, data_dir)
    )


def parse_classifier_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an external classifier's JSON responses into a typed table."""
    responses_df = read_table(spark, data_dir, "classifier_responses")
    return scoring.publish_parsed_responses(Warehouse.transient(spark), responses_df)


def publish_prediction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish previously scored transactions as the nine-column prediction table."""
    return scoring.publish_predictions(
        Warehouse.transient(spark), read_table(spark, data_dir, "scored_transactions")
    )


def merge_new_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and rescored transactions into the prediction table, preserving alert status, and return it."""
    warehouse = Warehouse.transient(spark)
    existing_df = predictions.prediction_table(
        read_table(spark, data_dir, "scored_transactions")
    )
    warehouse.table(layout.PREDICTIONS).replace(existing_df)
    return scoring.merge_responses(
        warehouse, read_table(spark, data_dir, "classifier_responses")
    )


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish predicted fraud transactions for investigators, classified into four risk levels."""
    return scoring.publish_high_risk(
        Warehouse.transient(spark), read_table(spark, data_dir, "scored_transactions")
    )


def high_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted fraud count and amount at risk for each risk level."""
    return predictions.high_risk_summary(
        predictions.high_risk(read_table(spark, data_dir, "scored_transactions"))
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each prediction as caught fraud, normal, missed fraud or false alarm."""
    return predictions.classify_outcomes(
        read_table(spark, data_dir, "scored_transactions")
    )


def prediction_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and amount for each confusion matrix outcome."""
    return predictions.outcome_summary(
        read_table(spark, data_dir, "scored_transactions")
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 rows of ``prediction_outcomes`` with the lowest IDs."""
    return predictions.preview(prediction_outcomes(spark, data_dir))

"""Score transactions and publish predictions from internal models and external classifiers."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit, spark_partition_id, when

from cardsift import layout
from cardsift.errors import InsufficientDataError
from cardsift.functions import risk
from cardsift.models import explain
from cardsift.models.classifier import FraudModel, fit
from cardsift.models.feature_sets import BASELINE, FULL, LABEL
from cardsift.operators import predictions, splits
from cardsift.operators.point_in_time import FrozenCardStatistics
from cardsift.periods import BASELINE_TEST_START, TRAINING_CUTOFF
from cardsift.plans.merging import merge_into
from cardsift.plans.training import load_or_train_model
from cardsift.schemas import TRANSACTION_COLUMNS, PREDICTION_COLUMNS
from cardsift.sources.responses import parse_responses
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LIVE_MODEL = "FRAUD_MODEL_LIVE"


class ArrivalScorer:
    """Scores each new transaction independently, using card statistics from the staged ``history``.

    Loads the saved live model, first training one on ``history`` if none exists.
    """

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        self._statistics = FrozenCardStatistics(history)
        location = warehouse.location(layout.model(LIVE_MODEL))
        if not location.exists():
            fit(self._statistics.apply(history), BASELINE.inputs).save(location)
        self._model = FraudModel.load(location.latest())

    def score(self, staged_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        scored_df = self._model.score(self._statistics.apply(staged_df))
        return scored_df.select(
            *passthrough_columns,
            *TRANSACTION_COLUMNS,
            *PREDICTION_COLUMNS,
            risk.risk_category().alias("risk_category"),
        )


def score_test_period(
    warehouse: Warehouse,
    features_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    tag: str | None = None,
) -> DataFrame:
    """Score rows from ``cutoff`` onward with the full model and overwrite the prediction table."""
    test_df = splits.filter_since(features_df, cutoff)
    if test_df.isEmpty():
        raise InsufficientDataError(
            f"There are no transactions from {cutoff} on to score"
        )
    if splits.filter_before(features_df, cutoff).isEmpty():
        raise InsufficientDataError(
            f"There are no transactions before {cutoff} to learn from"
        )
    return publish_predictions(
        warehouse,
        load_or_train_model(warehouse, features_df, FULL, cutoff).score(test_df),
        tag,
    )


def score_baseline_period(
    warehouse: Warehouse,
    features_df: DataFrame,
    start_date: date = BASELINE_TEST_START,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score rows from ``start_date`` onward with the baseline model and write the test, prediction and high-risk tables.

    If ``start_date`` is before ``cutoff``, some rows overlap the training set and are flagged by ``in_training_period``.
    """
    columns = dict.fromkeys([*TRANSACTION_COLUMNS, *BASELINE.inputs])
    period_df = splits.filter_since(features_df, start_date).select(
        *columns, col(LABEL).alias("actual_fraud")
    )
    test_df = warehouse.table(layout.BASELINE_TEST_DATA).replace(period_df)
    summary_df = splits.period_summary(
        test_df, {"baseline_test": lit(True)}, label="actual_fraud"
    )
    logger.info("Baseline test period: %s", summary_df.first().asDict())

    scored_df = load_or_train_model(warehouse, features_df, BASELINE, cutoff).score(
        test_df
    )
    predictions_df = warehouse.table(layout.BASELINE_PREDICTIONS).replace(
        scored_df.select(
            *TRANSACTION_COLUMNS,
            "merchant_category",
            "actual_fraud",
            splits.is_before(cutoff).alias("in_training_period"),
            "predicted_fraud",
            "fraud_probability",
            risk.risk_level().alias("risk_level"),
        )
    )
    for row in predictions.high_risk_summary(
        publish_high_risk(warehouse, predictions_df)
    ).collect():
        logger.info("Predicted frauds: %s", row.asDict())
    return predictions_df


def publish_predictions(
    warehouse: Warehouse, scored_df: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite the prediction table with ``scored_df``, adding risk categories and marking all rows as not alerted."""
    return warehouse.table(layout.PREDICTIONS).replace(
        predictions.initialize_predictions(scored_df), tag
    )


def publish_high_risk(warehouse: Warehouse, scored_df: DataFrame) -> DataFrame:
    """Overwrite the investigators' table of predicted frauds, sorted by descending fraud probability."""
    # Use the input partition ID as the final sort key so large runs of identical rows spread across tasks, avoiding skew.
    sort_keys = [
        desc_nulls_last("fraud_probability"),
        "transaction_id",
        spark_partition_id(),
    ]
    return warehouse.table(layout.HIGH_RISK).replace(
        predictions.high_risk(scored_df).orderBy(sort_keys)
    )


def publish_parsed_responses(
    warehouse: Warehouse, responses_df: DataFrame
) -> DataFrame:
    """Overwrite the typed table of external classifier responses, including those that failed to parse."""
    columns = [
        "response_id",
        *TRANSACTION_COLUMNS,
        "merchant_category",
        *PREDICTION_COLUMNS,
        "parsed",
    ]
    return warehouse.table(layout.PARSED_RESPONSES).replace(
        parse_responses(responses_df).select(columns)
    )


def merge_responses(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Upsert external classifier responses into the prediction table and quarantine those that fail to parse.

    A rescored transaction keeps its alert flag and its delivery record.
    """
    parsed_df = parse_responses(responses_df)
    # Materialize so both writes share one parse. The long raw response is needed only for rows that failed to parse.
    parsed_df = materialize(
        parsed_df.withColumn(
            "prediction_result", when(~col("parsed"), col("prediction_result"))
        )
    )
    warehouse.table(layout.UNUSABLE_RESPONSES).replace(
        parsed_df.filter("NOT parsed").select(responses_df.columns)
    )
    table = warehouse.table(layout.PREDICTIONS)
    return merge_into(
        table,
        predictions.get_latest_responses(parsed_df),
        "transaction_id",
        ["alert_sent"],
    )


def explain_critical(
    warehouse: Warehouse,
    features_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    num_reasons: int = 3,
) -> DataFrame:
    """Write the top feature contributions for each of the full model's critical predictions from ``cutoff`` onward."""
    model = load_or_train_model(warehouse, features_df, FULL, cutoff)
    id_columns = [*TRANSACTION_COLUMNS, "fraud_probability"]
    critical_df = model.score(splits.filter_since(features_df, cutoff)).filter(
        risk.is_critical()
    )
    reference_inputs = explain.compute_reference_inputs(
        splits.training_rows(features_df, cutoff), model.inputs
    )
    contributions_df = explain.contributions(
        model,
        critical_df.select(*dict.fromkeys([*id_columns, *model.inputs])),
        reference_inputs,
    )
    return warehouse.table(layout.EXPLANATIONS).replace(
        explain.top_reasons(model, contributions_df, id_columns, num_reasons)
    )

"""Model serving: select and deploy a model and threshold, and score with the deployed version."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsift import layout
from cardsift.errors import InsufficientDataError
from cardsift.functions import risk
from cardsift.models.classifier import FraudModel, Trainer
from cardsift.models.feature_sets import FEATURE_SETS, FeatureSet
from cardsift.models.validation import run_in_parallel
from cardsift.operators import comparison, quality, splits
from cardsift.operators.point_in_time import FrozenCardStatistics, leak_free_features
from cardsift.periods import SELECTION_START, TRAINING_CUTOFF, utc_now, version_stamp
from cardsift.plans.features import check_predictions, warn_on_duplicate_ids
from cardsift.plans.scoring import publish_predictions
from cardsift.plans.training import build_leak_free_table
from cardsift.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TRANSACTION_COLUMNS,
    PREDICTION_COLUMNS,
    build_schema,
)
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MODEL_VERSION_SCHEMA = build_schema(
    model_name=STRING,
    model_version=STRING,
    trained_before=DATE,
    point_in_time=BOOLEAN,
    threshold=DOUBLE,
)


@dataclass(frozen=True)
class ModelVersion:
    """A saved model version and its serving configuration.

    Features are computed from strictly earlier rows if ``point_in_time`` is set, and otherwise from the
    training period's card statistics. In both cases, no labels from ``trained_before`` onward leak into them.
    """

    model_name: str
    model_version: str
    trained_before: date
    point_in_time: bool = False
    threshold: float = risk.DECISION_THRESHOLD

    def save(self, warehouse: Warehouse, model: FraudModel) -> None:
        model.save(warehouse.location(layout.model(self.model_name)), self._tag)

    def load(self, warehouse: Warehouse) -> FraudModel:
        return FraudModel.load(
            warehouse.location(layout.model(self.model_name)).tagged(self._tag)
        )

    def inputs(self, staged_df: DataFrame) -> DataFrame:
        if self.point_in_time:
            return leak_free_features(staged_df, self.trained_before)
        return FrozenCardStatistics(
            splits.filter_before(staged_df, self.trained_before)
        ).apply(staged_df)

    @property
    def _tag(self) -> str:
        return f"{self.model_version}-before-{self.trained_before}"


def in_service(warehouse: Warehouse) -> ModelVersion:
    return ModelVersion(**warehouse.table(layout.ACTIVE_MODEL).read().first().asDict())


def deploy_model(warehouse: Warehouse, version: ModelVersion) -> None:
    warehouse.table(layout.ACTIVE_MODEL).replace(
        from_records(warehouse.spark, [asdict(version)], _MODEL_VERSION_SCHEMA)
    )
    logger.info("In service: %s", version)


def select_and_deploy_model(
    warehouse: Warehouse,
    inputs: DataFrame,
    validation_start: date = SELECTION_START,
    cutoff: date = TRAINING_CUTOFF,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Train one model per feature set and deploy the best with its optimal threshold.

    ``inputs`` must hold point-in-time features that use no labels from ``validation_start`` onward. Models are
    trained on rows before that date and ranked by F1 on rows from then until ``cutoff``. Later rows are ignored.
    Returns every model's predictions on the validation set.
    """
    training_df = splits.filter_before(inputs, validation_start)
    validation_df = splits.filter_before(
        splits.filter_since(inputs, validation_start), cutoff
    )
    if validation_df.isEmpty():
        raise InsufficientDataError(
            f"There are no transactions between {validation_start} and {cutoff} to validate on"
        )
    version_id = version_stamp(utc_now())
    versions = {
        feature_set.model_name: ModelVersion(
            feature_set.model_name, version_id, validation_start, True
        )
        for feature_set in feature_sets
    }
    trainer = Trainer(
        training_df,
        sorted({name for feature_set in feature_sets for name in feature_set.inputs}),
    )

    def train_and_score(feature_set: FeatureSet) -> DataFrame:
        model = trainer.fit(feature_set.inputs)
        versions[feature_set.model_name].save(warehouse, model)
        model_name_col = lit(feature_set.model_name).alias("model_name")
        return model.score(validation_df).select(
            *TRANSACTION_COLUMNS, *PREDICTION_COLUMNS, model_name_col
        )

    combined_df = reduce(
        DataFrame.union,
        run_in_parallel(
            warehouse.spark, train_and_score, feature_sets, trainer.concurrent_fits
        ),
    )
    scores_df = warehouse.table(layout.VALIDATION_SCORES).replace(combined_df)
    best_result = (
        comparison.compare_models(scores_df, list(versions)).filter("best_f1").first()
    )
    deploy_model(
        warehouse,
        replace(versions[best_result.model_name], threshold=best_result.best_threshold),
    )
    return scores_df


def score_with_serving_model(
    warehouse: Warehouse,
    staged_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    tag: str | None = None,
) -> DataFrame:
    """Score rows from ``cutoff`` onward with the serving model and overwrite the prediction table."""
    version = in_service(warehouse)
    return _publish(warehouse, version, version.inputs(staged_df), cutoff, tag)


def serve(
    warehouse: Warehouse,
    staged_df: DataFrame,
    reselect_model: bool = True,
    validation_start: date = SELECTION_START,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Optionally run ``select_and_deploy_model``, then publish and test predictions from ``cutoff`` onward.

    Duplicate IDs and failed data tests only log warnings.
    Returns the published rows and any validation rows, with their ``period``, model and threshold.
    """
    warn_on_duplicate_ids(quality.gate(staged_df).first().duplicate_rows)
    predictions_by_period = {}
    if reselect_model:
        _require_rows_to_score(staged_df, cutoff)
        inputs = build_leak_free_table(warehouse, staged_df, validation_start)
        predictions_by_period["validation"] = select_and_deploy_model(
            warehouse, inputs, validation_start, cutoff
        )
        published_df = _publish(warehouse, in_service(warehouse), inputs, cutoff)
    else:
        published_df = score_with_serving_model(warehouse, staged_df, cutoff)
    check_predictions(warehouse, published_df)

    version = in_service(warehouse)
    predictions_by_period["service"] = published_df.withColumn(
        "model_name", lit(version.model_name)
    )
    period_dfs = (
        df.select(
            *TRANSACTION_COLUMNS,
            "actual_fraud",
            lit(period).alias("period"),
            "model_name",
            lit(version.threshold).alias("threshold"),
            risk.predicted_class(threshold=version.threshold).alias("predicted_fraud"),
            "fraud_probability",
        )
        for period, df in predictions_by_period.items()
    )
    return reduce(DataFrame.union, period_dfs)


def _publish(
    warehouse: Warehouse,
    version: ModelVersion,
    inputs: DataFrame,
    cutoff: date,
    tag: str | None = None,
) -> DataFrame:
    if version.trained_before > cutoff:
        raise InsufficientDataError(
            f"The model in service has learned from the rows up to {version.trained_before}"
        )
    _require_rows_to_score(inputs, cutoff)
    scored_df = version.load(warehouse).score(
        splits.filter_since(inputs, cutoff), version.threshold
    )
    return publish_predictions(warehouse, scored_df, tag)


def _require_rows_to_score(df: DataFrame, cutoff: date) -> None:
    if splits.filter_since(df, cutoff).isEmpty():
        raise InsufficientDataError(
            f"There are no transactions from {cutoff} on to score"
        )

"""Daily pipeline: build features, run data tests and the quality gate, score, alert, and log the run."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardsift import layout, schemas
from cardsift.operators import quality
from cardsift.operators.alerts import DEFAULT_ALERT_LIMIT
from cardsift.operators.features import COPIED_COLUMNS
from cardsift.operators.staging import stage_transactions
from cardsift.periods import TRAINING_CUTOFF, utc_now, version_stamp
from cardsift.plans import alerting, scoring, service
from cardsift.plans.features import (
    build_feature_table,
    check_predictions,
    warn_on_duplicate_ids,
)
from cardsift.sources.feature_table import FeatureTable
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

_STEPS_SCHEMA = schemas.build_schema(
    step=schemas.STRING, status=schemas.STRING, row_count=schemas.BIGINT
)
_TEST_RESULTS_SCHEMA = schemas.build_schema(
    **dict.fromkeys(["layer", "column_name", "rule"], schemas.STRING),
    violations=schemas.BIGINT,
    passed=schemas.BOOLEAN,
)


def new_run_id() -> str:
    """Return a timestamp with a random suffix, so a run started in the same second isn't treated as a retry."""
    return f"{version_stamp(utc_now())}_{uuid.uuid4().hex[:6]}"


class StepResult(NamedTuple):
    """Result of a pipeline step. ``row_count`` is the number of rows written, or of failing rows for a check."""

    status: str
    row_count: int | None = None
    error: Exception | None = None


@dataclass
class DailyRun:
    """A single pipeline run. Retrying with the same ``run_id`` reuses the outputs already written.

    With ``quarantine``, rows that would fail the quality gate are quarantined and excluded from all steps.
    With ``in_service``, scoring uses the serving model and threshold instead of the full model at 0.5.
    Existing predictions are overwritten only if scoring completes.
    """

    warehouse: Warehouse
    run_id: str = field(default_factory=new_run_id)
    cutoff: date = TRAINING_CUTOFF
    quarantine: bool = False
    skip_alerts: bool = False
    alert_limit: int = DEFAULT_ALERT_LIMIT
    in_service: bool = False

    def execute(self, raw_df: DataFrame | None) -> dict[str, StepResult]:
        """Run the pipeline and return each step's result. Step failures are logged and returned, not raised.

        If ``raw_df`` is None, skip the feature build and use the existing feature table.
        """
        logger.info("Run %s started", self.run_id)
        start_time = time.monotonic()
        step_results = {
            "features": StepResult(SKIPPED),
            "tests": StepResult(SKIPPED),
            "gate": StepResult(SKIPPED),
            "score": StepResult(SKIPPED, 0),
            "alert": StepResult(SKIPPED),
        }

        def run_step(name: str, step: Callable[[], StepResult]) -> bool:
            try:
                step_results[name] = step()
            except Exception as error:
                logger.exception("Run %s: step %s failed", self.run_id, name)
                step_results[name] = step_results[name]._replace(
                    status=FAILED, error=error
                )
            return step_results[name].status == SUCCESS

        @cache
        def validate_features() -> quality.ValidationResult:
            """Validate the feature table in a single pass shared by the data tests and the quality gate."""
            return quality.validate_rows(
                self._features(),
                [*quality.DATA_TESTS["staged"], *quality.DATA_TESTS["features"]],
            )

        if raw_df is None or run_step("features", lambda: self._build_features(raw_df)):
            # Data test and alert failures are reported but don't stop or fail the run.
            run_step("tests", lambda: self._test(raw_df, validate_features()))
            if (
                run_step("gate", lambda: _evaluate_quality_gate(validate_features()))
                and run_step("score", self._score)
                and not self.skip_alerts
            ):
                run_step("alert", self._alert)

        status = SUCCESS if step_results["score"].status == SUCCESS else FAILED
        self._log(status, time.monotonic() - start_time, step_results)
        return {**step_results, "run": StepResult(status)}

    def report(self, step_results: dict[str, StepResult]) -> DataFrame:
        """Convert the results of ``execute`` to a DataFrame."""
        records = [
            {"step": name, **result._asdict()} for name, result in step_results.items()
        ]
        return from_records(self.warehouse.spark, records, _STEPS_SCHEMA)

    def _features(self) -> DataFrame:
        table = self.warehouse.table(layout.FEATURES)
        run_version = table.tagged(self.run_id)
        return (
            table.read(run_version, with_period=True)
            if run_version
            else FeatureTable(self.warehouse).read(with_month=True)
        )

    def _admit(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split raw rows into accepted and quarantined rows. The latter is None if quarantine is disabled."""
        if not self.quarantine:
            return raw_df, None
        return quality.quarantine(
            raw_df.filter("trans_num IS NOT NULL"), quality.GATE_REASONS
        )

    def _build_features(self, raw_df: DataFrame) -> StepResult:
        if not self.warehouse.table(layout.FEATURES).tagged(self.run_id):
            accepted_df, quarantined_df = self._admit(raw_df)
            if quarantined_df is not None:
                self.warehouse.table(layout.QUARANTINED_TRANSACTIONS).replace(
                    quarantined_df, self.run_id
                )
            build_feature_table(self.warehouse, accepted_df, self.run_id)
        return StepResult(SUCCESS, self._features().count())

    def _test(
        self, raw_df: DataFrame | None, feature_validation: quality.ValidationResult
    ) -> StepResult:
        validation_by_layer = {"features": feature_validation}
        if raw_df is not None:
            validation_by_layer["staged"] = quality.validate_rows(
                stage_transactions(self._admit(raw_df)[0]), quality.DATA_TESTS["staged"]
            )
        results = [
            (
                layer,
                rule.column,
                rule.name,
                validation.violations[rule],
                not validation.violations[rule],
            )
            for layer, validation in validation_by_layer.items()
            for rule in quality.DATA_TESTS[layer]
        ]
        records = (dict(zip(_TEST_RESULTS_SCHEMA.names, result)) for result in results)
        report_df = from_records(self.warehouse.spark, records, _TEST_RESULTS_SCHEMA)
        self.warehouse.table(layout.DATA_TEST_RESULTS).replace(
            report_df.coalesce(1), self.run_id
        )
        has_failed = any(
            validation.failing_rows for validation in validation_by_layer.values()
        )
        return StepResult(
            FAILED if has_failed else SUCCESS, feature_validation.failing_rows
        )

    def _score(self) -> StepResult:
        table = self.warehouse.table(layout.PREDICTIONS)
        features_df = self._features()
        if run_version := table.tagged(self.run_id):
            scored_df = table.read(run_version)
        elif self.in_service:
            scored_df = service.score_with_serving_model(
                self.warehouse,
                features_df.select(COPIED_COLUMNS),
                self.cutoff,
                self.run_id,
            )
        else:
            scored_df = scoring.score_test_period(
                self.warehouse, features_df, self.cutoff, self.run_id
            )
        check_predictions(self.warehouse, scored_df, self.run_id)
        return StepResult(SUCCESS, scored_df.count())

    def _alert(self) -> StepResult:
        predictions_df = self.warehouse.table(layout.PREDICTIONS).read()
        alert = alerting.send_critical_alert(
            self.warehouse, predictions_df, self.alert_limit
        )
        alerting.mark_alerted(self.warehouse, alert)
        return StepResult(SUCCESS)

    def _log(
        self, status: str, duration_seconds: float, step_results: dict[str, StepResult]
    ) -> None:
        failures = [
            f"{name}: {result.error or f'{result.row_count} rows failed'}"
            for name, result in step_results.items()
            if result.status == FAILED
        ]
        entry = {
            "run_id": self.run_id,
            "run_timestamp": utc_now(),
            "status": status,
            "duration_seconds": duration_seconds,
            "notes": "; ".join(failures) or None,
        }
        logger.info("Run finished: %s", entry)
        self.warehouse.log(layout.RUN_LOG).append(
            from_records(self.warehouse.spark, [entry], schemas.RUN_LOG)
        )


def _evaluate_quality_gate(validation: quality.ValidationResult) -> StepResult:
    warn_on_duplicate_ids(validation.duplicate_rows)
    return StepResult(
        FAILED if validation.blocking_rows else SUCCESS, validation.blocking_rows
    )

"""Commands for model analysis and experimentation. None of them modifies the deployed models."""

from datetime import date

from pyspark.sql import DataFrame

from cardsift.cli import stored
from cardsift.cli.command import (
    CUTOFF_OPTION,
    WAREHOUSE_OPTION,
    command,
    date_option,
    option,
)
from cardsift.models.explain import rank_feature_importances
from cardsift.models.feature_sets import FULL
from cardsift.operators.evaluation import evaluation_report
from cardsift.periods import BACKTEST_BOUNDS, VALIDATION_START
from cardsift.plans import studies, training
from cardsift.sources.warehouse import Warehouse

VALIDATION_START_OPTION = date_option(
    "--validation-start",
    "choices are judged on the rows from this day to the cutoff",
    VALIDATION_START,
)
BOUNDS_OPTION = option(
    "--bounds",
    "first day of each test period, then the end of the last (default: the quarters of 2020)",
    type=date.fromisoformat,
    nargs="+",
    default=BACKTEST_BOUNDS,
    metavar="YYYY-MM-DD",
)


@command(WAREHOUSE_OPTION)
def importance(warehouse: Warehouse) -> DataFrame:
    """Rank the features of the stored full model by importance."""
    return rank_feature_importances(
        warehouse.spark, training.load_model(warehouse, FULL.model_name)
    )


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def leak_free(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train the full model on point-in-time features, and show its leakage-free metrics on the test period."""
    return evaluation_report(
        training.train_leak_free(warehouse, stored.staged(warehouse), cutoff)
    )


@command(WAREHOUSE_OPTION, BOUNDS_OPTION)
def backtest(warehouse: Warehouse, bounds: list[date]) -> DataFrame:
    """Backtest the baseline model on successive periods with an expanding training window."""
    return studies.backtest(stored.staged(warehouse), sorted(bounds))


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def ablate(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Retrain the full model without each feature group in turn to measure its contribution."""
    return studies.ablate(stored.features(warehouse), cutoff)


@command(WAREHOUSE_OPTION, VALIDATION_START_OPTION, CUTOFF_OPTION)
def tune(warehouse: Warehouse, validation_start: date, cutoff: date) -> DataFrame:
    """Tune hyperparameters on point-in-time features; refit, save and test the best model."""
    features_by_cutoff = training.build_leak_free_versions(
        warehouse, stored.staged(warehouse), [validation_start, cutoff]
    )
    return studies.tune(
        warehouse,
        features_by_cutoff.get,
        validation_start=validation_start,
        cutoff=cutoff,
    )


@command(WAREHOUSE_OPTION, VALIDATION_START_OPTION, CUTOFF_OPTION)
def eliminate(warehouse: Warehouse, validation_start: date, cutoff: date) -> DataFrame:
    """Run backward feature elimination to find the simplest model that performs well."""
    features_df = training.build_leak_free_table(
        warehouse, stored.staged(warehouse), validation_start
    )
    return studies.eliminate_inputs(
        features_df, validation_start=validation_start, cutoff=cutoff
    )


COMMANDS = (importance, leak_free, backtest, ablate, tune, eliminate)

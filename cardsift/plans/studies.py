"""Multi-model studies: backtesting, feature ablation, hyperparameter tuning and feature selection."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift import layout
from cardsift.errors import InsufficientDataError
from cardsift.functions.metrics import CONFUSION_CELLS, is_binary
from cardsift.models.classifier import FraudModel, Hyperparameters, Trainer, fit
from cardsift.models.feature_sets import BASELINE, FULL, INPUT_GROUPS, LABEL
from cardsift.models.validation import run_in_parallel, measure
from cardsift.operators.point_in_time import FrozenCardStatistics
from cardsift.operators.splits import (
    filter_before,
    is_before,
    is_on_or_after,
    period_summary,
    filter_since,
)
from cardsift.periods import BACKTEST_BOUNDS, TRAINING_CUTOFF, VALIDATION_START
from cardsift.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, build_schema
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import Warehouse

TUNED_MODEL = "FRAUD_MODEL_TUNED"

# Ordered by increasing training cost, so ties go to the cheaper candidate.
HYPERPARAMETER_GRID = (
    Hyperparameters(max_depth=4),
    Hyperparameters(max_depth=7, min_leaf_frauds=10),
    Hyperparameters(max_depth=7),
    Hyperparameters(max_depth=10),
    Hyperparameters("boosting", trees=15, max_depth=4),
)

_BACKTEST_SCHEMA = build_schema(
    fold_start=DATE,
    **dict.fromkeys(
        ["train_rows", "train_frauds", "test_rows", "test_frauds", *CONFUSION_CELLS],
        BIGINT,
    ),
    f1_score=DOUBLE,
    auc_roc=DOUBLE,
)
_ABLATION_SCHEMA = build_schema(
    removed_group=STRING,
    input_count=INT,
    train_rows=BIGINT,
    test_rows=BIGINT,
    auc_roc=DOUBLE,
    f1_score=DOUBLE,
    auc_change=DOUBLE,
)
_METRIC_NAMES = ("average_precision", "auc_roc", "f1_score")
_TUNING_SCHEMA = build_schema(
    algorithm=STRING,
    trees=INT,
    max_depth=INT,
    min_leaf_frauds=INT,
    **{f"validation_{name}": DOUBLE for name in _METRIC_NAMES},
    is_best=BOOLEAN,
    **{f"test_{name}": DOUBLE for name in _METRIC_NAMES},
)
_ELIMINATION_SCHEMA = build_schema(
    step=INT,
    removed_input=STRING,
    input_count=INT,
    inputs=STRING,
    **{f"validation_{name}": DOUBLE for name in _METRIC_NAMES},
    is_selected=BOOLEAN,
)


def backtest(
    staged_df: DataFrame, fold_bounds: Sequence[date] = BACKTEST_BOUNDS
) -> DataFrame:
    """Backtest the baseline model with an expanding window, one fold per pair of consecutive bounds.

    Card statistics come from the fold's training rows only. A fold that cannot be trained has null metrics.
    """
    labelled_df = staged_df.filter(is_binary(LABEL))
    fold_ends = dict(pairwise(fold_bounds))
    train_filters = {start: is_before(start) for start in fold_ends}
    test_filters = {
        start: is_on_or_after(start) & is_before(end)
        for start, end in fold_ends.items()
    }
    split_filters = {"train": train_filters, "test": test_filters}
    periods = {
        f"{split} {start}": filters[start]
        for split, filters in split_filters.items()
        for start in fold_ends
    }
    summaries = {
        row.split_name: row for row in period_summary(labelled_df, periods).collect()
    }

    def score_fold(start: date) -> DataFrame:
        card_stats = FrozenCardStatistics(labelled_df.filter(train_filters[start]))
        model = fit(
            card_stats.apply(labelled_df.filter(train_filters[start])), BASELINE.inputs
        )
        return model.score(card_stats.apply(labelled_df.filter(test_filters[start])))

    def build_fold_record(start: date) -> dict:
        counts = {}
        for split in split_filters:
            summary = summaries[f"{split} {start}"]
            counts |= {
                f"{split}_rows": summary.total_records,
                f"{split}_frauds": summary.fraud_count,
            }
        return {"fold_start": start, **counts}

    folds = [build_fold_record(start) for start in fold_ends]
    trainable = [
        fold["fold_start"]
        for fold in folds
        if 0 < fold["train_frauds"] < fold["train_rows"]
    ]
    results = measure(
        dict(
            zip(
                trainable,
                run_in_parallel(staged_df.sparkSession, score_fold, trainable),
            )
        )
    )
    records = [fold | results.get(fold["fold_start"], {}) for fold in folds]
    return from_records(staged_df.sparkSession, records, _BACKTEST_SCHEMA)


def ablate(
    features_df: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    groups: Mapping[str, Sequence[str]] = INPUT_GROUPS,
) -> DataFrame:
    """Return test metrics with each feature group removed in turn, plus a 'none' row for the full model."""
    labelled_df = features_df.filter(is_binary(LABEL))
    train_df = filter_before(labelled_df, cutoff)
    test_df = filter_since(labelled_df, cutoff)
    ablations = {"none": (), **groups}
    subsets = {
        group: [name for name in FULL.inputs if name not in removed]
        for group, removed in ablations.items()
    }
    trainer = Trainer(train_df, FULL.inputs)
    models = run_in_parallel(
        features_df.sparkSession, trainer.fit, subsets.values(), trainer.concurrent_fits
    )
    results = measure(
        {group: model.score(test_df) for group, model in zip(subsets, models)}
    )

    train_count = train_df.count()
    full_auc = results["none"]["auc_roc"]
    records = [
        {
            **metrics,
            "removed_group": group,
            "input_count": len(subsets[group]),
            "train_rows": train_count,
            "test_rows": sum(metrics[cell] for cell in CONFUSION_CELLS),
            "auc_change": None if full_auc is None else metrics["auc_roc"] - full_auc,
        }
        for group, metrics in results.items()
    ]
    return from_records(features_df.sparkSession, records, _ABLATION_SCHEMA)


def tune(
    warehouse: Warehouse,
    features_as_of: Callable[[date], DataFrame],
    grid: Sequence[Hyperparameters] = HYPERPARAMETER_GRID,
    validation_start: date = VALIDATION_START,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Run a grid search and return validation metrics per candidate, plus test metrics for the best one.

    Candidates are ranked by average precision, which unlike ROC AUC is sensitive to false positives when
    fraud is rare. The test period is not used for selection. The best candidate is refitted on all rows
    before ``cutoff`` and saved. ``features_as_of`` returns features built from the labels before a given
    date, so the refit uses all labels before ``cutoff``.
    """
    train_df, validation_df = _validation_split(
        features_as_of(validation_start), validation_start, cutoff
    )
    trainer = Trainer(train_df, FULL.inputs)
    # Start the most expensive fits first to avoid stragglers.
    fit_order = grid[::-1]
    with trainer.fitting(FULL.inputs) as fit_candidate:
        models = run_in_parallel(
            warehouse.spark, fit_candidate, fit_order, trainer.concurrent_fits
        )
    results = measure(
        {params: model.score(validation_df) for params, model in zip(fit_order, models)}
    )
    best_params = max(grid, key=lambda params: results[params]["average_precision"])

    features_df = features_as_of(cutoff)
    model = fit(features_df.filter(is_before(cutoff)), FULL.inputs, best_params)
    model.save(warehouse.location(layout.model(TUNED_MODEL)))
    test_metrics = _evaluate_model(model, features_df.filter(is_on_or_after(cutoff)))

    records = [
        {
            **asdict(params),
            **{f"validation_{name}": results[params][name] for name in _METRIC_NAMES},
            "is_best": params == best_params,
            **{
                f"test_{name}": test_metrics[name]
                for name in _METRIC_NAMES
                if params == best_params
            },
        }
        for params in grid
    ]
    return from_records(warehouse.spark, records, _TUNING_SCHEMA)


def eliminate_inputs(
    features_df: DataFrame,
    inputs: Sequence[str] = FULL.inputs,
    tolerance: float = 0.02,
    patience: int = 3,
    validation_start: date = VALIDATION_START,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Run recursive feature elimination with early stopping and return one row per fitted model.

    Each step drops the least important feature and refits. A model is acceptable if its validation average
    precision is within ``tolerance`` of the best so far. Refitting alone moves the metric by about that much,
    so the search stops early only after ``patience`` consecutive models fall outside the tolerance.
    ``is_selected`` marks the last acceptable model, which has the fewest features.
    """
    train_df, validation_df = _validation_split(features_df, validation_start, cutoff)
    trainer = Trainer(train_df, inputs)
    remaining_inputs, removed_input, best_score, selected_step, records = (
        list(inputs),
        None,
        0.0,
        0,
        [],
    )
    while remaining_inputs:
        model = trainer.fit(remaining_inputs)
        metrics = _evaluate_model(model, validation_df)
        records.append(
            {
                "step": len(records),
                "removed_input": removed_input,
                "input_count": len(remaining_inputs),
                "inputs": ",".join(remaining_inputs),
                **{f"validation_{name}": metrics[name] for name in _METRIC_NAMES},
            }
        )
        best_score = max(best_score, metrics["average_precision"])
        step = records[-1]["step"]
        if metrics["average_precision"] >= best_score - tolerance:
            selected_step = step
        elif step - selected_step >= patience:
            break
        removed_input = min(remaining_inputs, key=model.importances().get)
        remaining_inputs.remove(removed_input)
    flagged_records = [
        {**record, "is_selected": record["step"] == selected_step} for record in records
    ]
    return from_records(features_df.sparkSession, flagged_records, _ELIMINATION_SCHEMA)


def _validation_split(
    features_df: DataFrame, start: date, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    validation_df = features_df.filter(is_on_or_after(start) & is_before(cutoff))
    if validation_df.filter(col(LABEL) == 1).isEmpty():
        raise InsufficientDataError(
            f"There is no fraud between {start} and {cutoff} to validate on"
        )
    return features_df.filter(is_before(start)), validation_df


def _evaluate_model(model: FraudModel, df: DataFrame) -> dict:
    return measure({"model": model.score(df)})["model"]

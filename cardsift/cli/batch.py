"""Commands that run batch jobs on a warehouse, in the order a new user would run them."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from cardsift import catalog, layout, schemas
from cardsift.cli import stored
from cardsift.cli.command import (
    CUTOFF_OPTION,
    WAREHOUSE_OPTION,
    command,
    date_option,
    flag_option,
    option,
    show,
)
from cardsift.errors import CheckFailedError
from cardsift.functions.metrics import CONFUSION_CELLS
from cardsift.models.classifier import Hyperparameters
from cardsift.models.feature_sets import FEATURE_SETS, FULL
from cardsift.operators import predictions, quality, splits
from cardsift.operators.alerts import DEFAULT_ALERT_LIMIT
from cardsift.periods import BASELINE_TEST_START, SELECTION_START
from cardsift.plans import (
    alerting,
    evaluation,
    features,
    loading,
    promotion,
    scoring,
    service,
    training,
)
from cardsift.plans.backfill import backfill_runs
from cardsift.plans.daily import SUCCESS, DailyRun, new_run_id
from cardsift.sources.csv_delivery import read_lines
from cardsift.sources.tables import read_parquet
from cardsift.sources.warehouse import Warehouse

FEATURE_SET_BY_TITLE = {feature_set.title: feature_set for feature_set in FEATURE_SETS}

FEED_OPTION = option("--feed", "Parquet folder of feed messages", required=True)
LIMIT_OPTION = option(
    "--limit",
    "transactions per alert (default: %(default)s)",
    type=int,
    default=DEFAULT_ALERT_LIMIT,
)
MODEL_OPTIONS = (
    option(
        "--algorithm",
        "kind of ensemble (default: %(default)s)",
        choices=["forest", "boosting"],
        default="forest",
    ),
    option(
        "--trees",
        "size of the ensemble (default: %(default)s)",
        type=int,
        default=Hyperparameters.trees,
    ),
    option(
        "--max-depth",
        "levels of each tree (default: %(default)s)",
        type=int,
        default=Hyperparameters.max_depth,
    ),
    option(
        "--min-leaf-frauds",
        "smallest leaf (default: %(default)s)",
        type=int,
        default=Hyperparameters.min_leaf_frauds,
    ),
)


@command(WAREHOUSE_OPTION)
def init(warehouse: Warehouse) -> DataFrame:
    """Create empty raw, prediction and log tables if they don't exist."""
    catalog.initialize_warehouse(warehouse)
    return catalog.summarize_tables(warehouse)


@command(
    WAREHOUSE_OPTION,
    option("folder", "folder of delivered CSV files"),
    option(
        "--table",
        "table to replace (default: %(default)s)",
        default=layout.RAW_TRANSACTIONS,
    ),
    option(
        "--sample-to",
        "also write 100 random rows as a CSV file into this new folder",
        metavar="FOLDER",
    ),
)
def load(warehouse: Warehouse, folder: str, table: str, sample_to: str | None) -> None:
    """Overwrite the raw table with the valid rows from a folder of CSV files; fails if every file is rejected."""
    loaded_df = loading.load_delivery(
        warehouse, read_lines(warehouse.spark, folder), table
    )
    show(warehouse.table(layout.FILE_REPORT).read().orderBy("accepted", "file_name"))
    if sample_to:
        loading.export_sample(loaded_df, sample_to)


@command(WAREHOUSE_OPTION, FEED_OPTION)
def merge_feed(warehouse: Warehouse, feed: str) -> DataFrame:
    """Upsert new and corrected transactions into the raw table."""
    merged_df = loading.merge_feed(
        warehouse, read_parquet(warehouse.spark, feed, schemas.TRANSACTION_FEED)
    )
    return merged_df.groupBy("origin").count()


@command(WAREHOUSE_OPTION)
def quarantine(warehouse: Warehouse) -> DataFrame:
    """Split the raw table into rows that pass every data quality check and quarantined rows."""
    return (
        loading.quarantine_transactions(warehouse, stored.raw(warehouse))
        .groupBy("broken_rules")
        .count()
    )


@command(WAREHOUSE_OPTION)
def build_features(warehouse: Warehouse) -> DataFrame:
    """Rebuild the feature table from the raw table, and show the quality gate results without enforcing them."""
    return quality.gate(features.build_feature_table(warehouse, stored.raw(warehouse)))


@command(WAREHOUSE_OPTION, FEED_OPTION)
def refresh_features(warehouse: Warehouse, feed: str) -> DataFrame:
    """Incrementally update the feature table for the cards and merchants affected by a feed."""
    feed_df = read_parquet(warehouse.spark, feed, schemas.TRANSACTION_FEED)
    return quality.gate(features.refresh_feature_table(warehouse, feed_df))


@command(WAREHOUSE_OPTION)
def check(warehouse: Warehouse) -> None:
    """Run data quality checks on the staged, feature and prediction tables; fails if any check fails."""
    layers = {
        "staged": stored.staged(warehouse),
        "features": stored.features(warehouse),
        "predictions": stored.predictions(warehouse),
    }
    report_df = warehouse.table(layout.DATA_TEST_RESULTS).replace(
        features.data_test_report(layers)
    )
    show(report_df)
    if failed_count := report_df.filter("NOT passed").count():
        raise CheckFailedError(f"{failed_count} data tests failed")


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def export_training_sets(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Write a training table for each feature set."""
    return splits.class_balance(
        training.write_training_tables(warehouse, stored.features(warehouse), cutoff)[
            FULL
        ]
    )


@command(
    WAREHOUSE_OPTION,
    option("feature_set", "the inputs to learn from", choices=FEATURE_SET_BY_TITLE),
    CUTOFF_OPTION,
    *MODEL_OPTIONS,
)
def train(
    warehouse: Warehouse, feature_set: str, cutoff: date, **settings: Any
) -> DataFrame:
    """Train and save one model, and show its per-class holdout metrics."""
    selected_features = FEATURE_SET_BY_TITLE[feature_set]
    return training.train_and_report(
        warehouse,
        stored.features(warehouse),
        selected_features,
        cutoff,
        Hyperparameters(**settings),
    )


@command(WAREHOUSE_OPTION, CUTOFF_OPTION, *MODEL_OPTIONS)
def experiments(warehouse: Warehouse, cutoff: date, **settings: Any) -> DataFrame:
    """Train a model on every feature set and log the experiments."""
    experiments_df = training.run_experiments(
        warehouse, stored.features(warehouse), cutoff, Hyperparameters(**settings)
    )
    return experiments_df.drop("feature_set", "notes")


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def compare(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Score the test period with each feature set's model, and recommend a model and threshold."""
    return evaluation.compare_trained_models(
        warehouse, stored.features(warehouse), cutoff
    )


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def score(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Score the test period with the full model and overwrite the prediction table."""
    return (
        scoring.score_test_period(warehouse, stored.features(warehouse), cutoff)
        .groupBy("risk_category")
        .count()
    )


@command(
    WAREHOUSE_OPTION,
    date_option(
        "--validation-start",
        "the choice is made on the rows from this day to the cutoff",
        SELECTION_START,
    ),
    CUTOFF_OPTION,
    flag_option(
        "--keep-choice", "score with what is in service instead of choosing anew"
    ),
)
def serve(
    warehouse: Warehouse, validation_start: date, cutoff: date, keep_choice: bool
) -> DataFrame:
    """Deploy the best model and threshold, and overwrite the prediction table with their predictions."""
    scored_df = service.serve(
        warehouse, stored.staged(warehouse), not keep_choice, validation_start, cutoff
    )
    return scored_df.groupBy("period", "model_name", "threshold").sum("predicted_fraud")


@command(
    WAREHOUSE_OPTION,
    date_option("--start", "first day to score", BASELINE_TEST_START),
    CUTOFF_OPTION,
)
def score_baseline(warehouse: Warehouse, start: date, cutoff: date) -> DataFrame:
    """Score with the baseline model and write its test, prediction and high-risk tables."""
    scored_df = scoring.score_baseline_period(
        warehouse, stored.features(warehouse), start, cutoff
    )
    return predictions.preview(predictions.classify_outcomes(scored_df))


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def explain(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Store the top contributing features for each critical prediction of the full model."""
    return scoring.explain_critical(warehouse, stored.features(warehouse), cutoff)


@command(
    WAREHOUSE_OPTION,
    option(
        "--responses",
        "Parquet folder of an outside classifier's answers",
        required=True,
    ),
)
def merge_responses(warehouse: Warehouse, responses: str) -> DataFrame:
    """Upsert an external classifier's JSON responses into the prediction table."""
    responses_df = read_parquet(
        warehouse.spark, responses, schemas.CLASSIFIER_RESPONSES
    )
    return scoring.merge_responses(warehouse, responses_df).groupBy("origin").count()


@command(
    WAREHOUSE_OPTION,
    CUTOFF_OPTION,
    flag_option("--skip-registry", "report only; add no entry to the model registry"),
)
def evaluate(warehouse: Warehouse, cutoff: date, skip_registry: bool) -> DataFrame:
    """Evaluate the prediction table and append the result to the model registry."""
    train_df = splits.training_rows(stored.features(warehouse), cutoff)
    return evaluation.evaluate_and_register(
        warehouse, stored.predictions(warehouse), train_df, skip_registry
    )


@command(WAREHOUSE_OPTION)
def watch_drift(warehouse: Warehouse) -> DataFrame:
    """Compute weekly metrics from the prediction table; send a notification for each week performance dropped."""
    weekly_metrics_df = alerting.monitor_weekly_performance(
        warehouse, stored.predictions(warehouse)
    )
    return weekly_metrics_df.drop(*CONFUSION_CELLS).orderBy(
        "week_start", ascending=False
    )


@command(
    WAREHOUSE_OPTION,
    CUTOFF_OPTION,
    date_option(
        "--first-cutoff",
        "cutoff of the first model, if none serves yet",
        BASELINE_TEST_START,
    ),
)
def retrain(warehouse: Warehouse, cutoff: date, first_cutoff: date) -> DataFrame:
    """Retrain on newer data, and promote the new model if it outperforms the active one."""
    return promotion.retrain_and_promote(
        warehouse, stored.staged(warehouse), cutoff, first_cutoff
    )


@command(
    WAREHOUSE_OPTION,
    LIMIT_OPTION,
    flag_option("--dry-run", "build the message, but write nothing"),
)
def alert(warehouse: Warehouse, limit: int, dry_run: bool) -> DataFrame:
    """Write one alert for the highest-scoring critical predictions to the outbox, and mark them as alerted."""
    critical_alert = alerting.send_critical_alert(
        warehouse, stored.predictions(warehouse), limit, dry_run
    )
    if not dry_run:
        alerting.mark_alerted(warehouse, critical_alert)
    return critical_alert.transactions


@command(WAREHOUSE_OPTION)
def investigate(warehouse: Warehouse) -> DataFrame:
    """Rebuild the investigation table: each critical prediction with its card's transactions within a day."""
    return alerting.publish_investigation_context(
        warehouse, stored.predictions(warehouse)
    )


@command(
    WAREHOUSE_OPTION,
    option("--receipts", "Parquet folder of all delivery receipts", required=True),
)
def apply_receipts(warehouse: Warehouse, receipts: str) -> DataFrame:
    """Record in the prediction table which alerts were delivered."""
    receipts_df = read_parquet(warehouse.spark, receipts, schemas.ALERT_RECEIPTS)
    return alerting.apply_receipts(warehouse, receipts_df).groupBy("alert_sent").count()


@command(
    WAREHOUSE_OPTION,
    CUTOFF_OPTION,
    LIMIT_OPTION,
    option("--run-id", "id of a stopped run to resume (default: a new run)"),
    flag_option(
        "--quarantine",
        "set aside the rows that would fail the gate, instead of stopping",
    ),
    flag_option("--skip-features", "use the stored feature table"),
    flag_option("--skip-alerts", "send no alert"),
    flag_option(
        "--in-service",
        "score with the model and threshold that serve or retrain put into service",
    ),
)
def daily(
    warehouse: Warehouse,
    cutoff: date,
    limit: int,
    run_id: str | None,
    quarantine: bool,
    skip_features: bool,
    skip_alerts: bool,
    in_service: bool,
) -> None:
    """Run the daily pipeline: features, checks, quality gate, scoring, alerts and logging; fails unless scoring succeeds."""
    run = DailyRun(
        warehouse,
        run_id or new_run_id(),
        cutoff,
        quarantine,
        skip_alerts,
        limit,
        in_service,
    )
    outcomes = run.execute(None if skip_features else stored.raw(warehouse))
    show(run.report(outcomes))
    if outcomes["run"].status != SUCCESS:
        raise CheckFailedError(f"Run {run.run_id} published no predictions")


@command(
    WAREHOUSE_OPTION,
    FEED_OPTION,
    option(
        "--first",
        "first run date (default: the feed's first)",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
    ),
    option(
        "--last",
        "last run date (default: the feed's last)",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
    ),
)
def backfill(
    warehouse: Warehouse, feed: str, first: date | None, last: date | None
) -> DataFrame:
    """Backfill scheduled runs: validate, score and write each day's messages to its run date partition."""
    feed_df = read_parquet(warehouse.spark, feed, schemas.TRANSACTION_FEED)
    return backfill_runs(warehouse, feed_df, stored.staged(warehouse), first, last)


COMMANDS = (
    init,
    load,
    merge_feed,
    quarantine,
    build_features,
    refresh_features,
    check,
    export_training_sets,
    train,
    experiments,
    compare,
    score,
    serve,
    score_baseline,
    explain,
    merge_responses,
    evaluate,
    watch_drift,
    retrain,
    alert,
    investigate,
    apply_receipts,
    daily,
    backfill,
)

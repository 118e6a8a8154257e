"""Warehouse layout: relative paths, partitioning and primary keys."""

RAW_TRANSACTIONS = "raw/transactions"
FILE_REPORT = "raw/file_report"
CLEAN_TRANSACTIONS = "raw/clean_transactions"
LANDED_MESSAGES = "raw/landed_messages"

REJECTED_LINES = "quarantine/rejected_lines"
QUARANTINED_TRANSACTIONS = "quarantine/transactions"
UNMERGED_MESSAGES = "quarantine/unmerged_messages"
UNLANDED_MESSAGES = "quarantine/unlanded_messages"
UNUSABLE_RESPONSES = "quarantine/unusable_responses"
UNPARSEABLE_RESPONSES = "quarantine/unreadable_answers"
RUN_QUARANTINE = "quarantine/scheduled_runs"

FEATURES = "marts/fraud_features"
FEATURE_CHANGES = "changes/fraud_features"
DATA_TEST_RESULTS = "marts/data_test_results"
PREDICTIONS = "marts/fraud_predictions"
PREDICTION_TEST_RESULTS = "marts/prediction_test_results"
RUN_PREDICTIONS = "marts/scheduled_predictions"
VALIDATION_SCORES = "marts/validation_scores"
INVESTIGATION = "marts/alert_investigation"
PARSED_RESPONSES = "marts/parsed_responses"
HIGH_RISK = "marts/high_risk_transactions"
BASELINE_TEST_DATA = "marts/baseline_test_data"
BASELINE_PREDICTIONS = "marts/baseline_predictions"
LEAK_FREE_FEATURES = "marts/leak_free_features"
LEAK_FREE_PREDICTIONS = "marts/leak_free_predictions"
TRAINING_SAMPLE = "marts/training_sample"
INPUT_SCALES = "marts/input_scales"
CATEGORY_CODES = "marts/category_codes"
THRESHOLD_ANALYSIS = "marts/threshold_analysis"
EXPLANATIONS = "marts/prediction_explanations"
FRAUD_CUBE = "marts/fraud_cube"
ACTIVE_MODEL = "marts/model_in_service"

MODEL_REGISTRY = "logs/model_registry"
EXPERIMENT_LOG = "logs/experiments"
RUN_LOG = "logs/runs"

CRITICAL_ALERT_OUTBOX = "outbox/critical_alerts"
DRIFT_OUTBOX = "outbox/performance_drift"
LIVE_ALERT_OUTBOX = "outbox/live_alerts"
LIVE_SCORE_OUTBOX = "outbox/live_critical_scores"
DISPATCH_OUTBOX = "outbox/dispatched_alerts"

LIVE_PROFILES = "live/customer_profiles"
LIVE_VELOCITY = "live/velocity"
LIVE_ENRICHED = "live/enriched_transactions"
LIVE_PREDICTIONS = "live/predictions"
ALERT_DECISIONS = "live/alert_decisions"
OPEN_ALERTS = "live/open_alerts"
UNDELIVERED_ALERTS = "live/undelivered_alerts"
HOURLY_VOLUME = "live/hourly_volume"
SPENDING_BURSTS = "live/spending_bursts"
ROLLING_PERFORMANCE = "live/rolling_performance"

LAYERS = ("raw", "quarantine", "marts", "logs", "outbox", "live")

# Tables are fully overwritten unless they are partitioned by a time column, append-only, or upserted by key.
PARTITION_COLUMN = "_period"
MONTHLY_PARTITIONED_TABLES = {
    RAW_TRANSACTIONS: "trans_date_trans_time",
    FEATURES: "transaction_timestamp",
    PREDICTIONS: "transaction_timestamp",
}
DAILY_PARTITIONED_TABLES = {RUN_PREDICTIONS: "run_date", RUN_QUARANTINE: "run_date"}
OUTBOXES = (
    CRITICAL_ALERT_OUTBOX,
    DRIFT_OUTBOX,
    LIVE_ALERT_OUTBOX,
    LIVE_SCORE_OUTBOX,
    DISPATCH_OUTBOX,
)
LOGS = (
    LANDED_MESSAGES,
    UNLANDED_MESSAGES,
    UNPARSEABLE_RESPONSES,
    ALERT_DECISIONS,
    MODEL_REGISTRY,
    EXPERIMENT_LOG,
    RUN_LOG,
    LIVE_VELOCITY,
    LIVE_ENRICHED,
    LIVE_PREDICTIONS,
)
PRIMARY_KEYS = {
    LIVE_PROFILES: ("customer_id",),
    OPEN_ALERTS: ("transaction_id",),
    UNDELIVERED_ALERTS: ("transaction_id", "transaction_timestamp"),
    HOURLY_VOLUME: ("hour_start", "category"),
    SPENDING_BURSTS: ("customer_id", "burst_start"),
    ROLLING_PERFORMANCE: ("window_start",),
}


def training_table(experiment_id: str) -> str:
    return f"marts/training_{experiment_id}"


def experiment_predictions_table(experiment_id: str) -> str:
    return f"marts/predictions_{experiment_id}"


def model(name: str) -> str:
    return f"models/{name}"


def stream_state_path(job: str, state_name: str) -> str:
    """Return the path for a streaming job's internal state: its checkpoint or a table of past input."""
    return f"streams/{job}/{state_name}"

"""Default date boundaries for splitting the transaction history. Every job accepts them as parameters."""

from datetime import UTC, date, datetime

# Models are trained on rows before this date and tested on the rest.
TRAINING_CUTOFF = date(2020, 10, 1)

# Start of the baseline model's test period, which overlaps its training period.
BASELINE_TEST_START = date(2020, 6, 1)

# Hyperparameter tuning and feature selection use rows from this date up to the training cutoff.
VALIDATION_START = date(2020, 7, 1)

# The production model and threshold are selected using rows from this date up to the training cutoff.
SELECTION_START = date(2020, 6, 1)

# Start hour of the daily scheduled run.
RUN_HOUR = 6

# Boundaries of the consecutive backtest periods: the quarters of 2020.
BACKTEST_BOUNDS = (
    date(2020, 1, 1),
    date(2020, 4, 1),
    date(2020, 7, 1),
    date(2020, 10, 1),
    date(2021, 1, 1),
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def version_stamp(timestamp: datetime) -> str:
    """Format ``timestamp`` as a run id or model version id."""
    return timestamp.strftime("%Y%m%d_%H%M%S")

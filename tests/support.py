"""Helpers for building test DataFrames and comparing results. All cards, names and places are synthetic."""

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.operators.staging import stage_transactions
from cardsift.sources.tables import INPUT_TABLES, from_records

# A Monday at noon, inside the default training period.
NOON = datetime(2020, 3, 2, 12)

_DEFAULT_PAYMENT = {
    "trans_date_trans_time": NOON,
    "cc_num": 1,
    "merchant": "Corner Shop",
    "category": "grocery",
    "amt": 10.0,
    "first": "Ada",
    "last": "Example",
    "gender": "F",
    "street": "1 Test Road",
    "city": "Hometown",
    "state": "TX",
    "zip": 10000,
    "lat": 30.0,
    "long": -97.0,
    "city_pop": 1000,
    "job": "Baker",
    "dob": date(1980, 5, 5),
    "unix_time": 0,
    "merch_lat": 30.0,
    "merch_long": -97.0,
    "is_fraud": 0,
}


def after(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_payment(
    trans_num: str | None, time: datetime | None = NOON, **changes
) -> dict:
    """Build a raw transaction record, overriding the default values with ``changes``."""
    return {
        **_DEFAULT_PAYMENT,
        "trans_num": trans_num,
        "trans_date_trans_time": time,
        **changes,
    }


def message(
    feed_id: int, trans_num: str | None, time: datetime | None = NOON, **changes
) -> dict:
    """Build a feed message. By default, messages arrive one second apart in ``feed_id`` order."""
    return {
        "feed_id": feed_id,
        "arrived_at": after(seconds=feed_id),
        **make_payment(trans_num, time),
        **changes,
    }


def verdict(
    transaction_id: str, probability: float | None, actual: int | None = 0, **changes
) -> dict:
    """Build a scored transaction record, predicting fraud when ``probability`` is at least 0.5."""
    return {
        "transaction_id": transaction_id,
        "customer_id": 1,
        "transaction_timestamp": NOON,
        "transaction_amount": 10.0,
        "merchant_category": "grocery",
        "actual_fraud": actual,
        "predicted_fraud": None if probability is None else int(probability >= 0.5),
        "fraud_probability": probability,
        "alert_sent": False,
        **changes,
    }


def csv_line(row: Mapping, columns: Sequence[str] = schemas.RAW_COLUMNS) -> str:
    """Format a row as a CSV line without escaping, so tests can inject quotes or malformed values."""
    return ",".join("" if row.get(name) is None else str(row[name]) for name in columns)


def generate_learnable_payments(size: int = 1500, seed: int = 1) -> list[dict]:
    """Generate payments for 2019 and 2020 in which large nighttime transactions are mostly fraudulent."""
    rng = random.Random(seed)
    payments = []
    for i in range(size):
        is_fraud = rng.random() < 0.1
        hour = (
            rng.choice([1, 2, 3, 23])
            if is_fraud and rng.random() < 0.8
            else rng.randrange(24)
        )
        payments.append(
            make_payment(
                f"t{i:05d}",
                datetime(2019, 1, 1, hour)
                + timedelta(days=rng.randrange(731), minutes=rng.randrange(60)),
                cc_num=rng.randrange(30),
                amt=round(rng.lognormvariate(6.5 if is_fraud else 3.5, 0.6), 2),
                merchant=f"Shop {rng.randrange(12)}",
                category=rng.choice(["grocery", "travel", "fuel"]),
                is_fraud=int(is_fraud),
            )
        )
    return payments


def compute_pairwise_auc(labeled_scores: Iterable[tuple[int | None, float]]) -> float:
    """Compute ROC AUC from (label, probability) by comparing every positive-negative pair; ties count as 0.5."""
    labeled_scores = list(labeled_scores)
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label == target])
        for target in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives[None, :]) + 1) / 2)


def make_raw_df(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    return from_records(spark, payments, schemas.RAW_TRANSACTIONS)


def make_staged_df(
    spark: SparkSession, payments: Iterable[Mapping], *extra_columns: str
) -> DataFrame:
    return stage_transactions(make_raw_df(spark, payments), *extra_columns)


def make_feed_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return from_records(spark, messages, schemas.TRANSACTION_FEED)


def make_scored_df(spark: SparkSession, predictions: Iterable[Mapping]) -> DataFrame:
    return from_records(spark, predictions, schemas.SCORED_TRANSACTIONS)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(df.select(*columns).collect() if columns else df.collect())


def collect_by_key(df: DataFrame, key: str = "transaction_id") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert len(actual) == len(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _rows_match(row, expected_row)
    ]
    assert mismatches[:3] == []


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        # Round doubles and compare them last so floating-point error does not reorder rows.
        exact_keys = [
            (0, None) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        float_keys = [
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        ]
        return exact_keys, float_keys

    return sorted(map(tuple, rows), key=sort_key)


def _rows_match(actual: Sequence, expected: Sequence) -> bool:
    def is_close(a, b) -> bool:
        return (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )

    return len(actual) == len(expected) and all(
        a == b or is_close(a, b) for a, b in zip(actual, expected)
    )

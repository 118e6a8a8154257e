"""Staging layer: map raw transactions to the analytics schema."""

from pyspark.sql import DataFrame

from cardsift.schemas import RAW_COLUMNS, require_columns

# Maps raw column names to staged names. Cardholder names and street addresses are dropped.
STAGED_NAMES = {
    "trans_num": "transaction_id",
    "trans_date_trans_time": "transaction_timestamp",
    "cc_num": "customer_id",
    "merchant": "merchant_name",
    "category": "merchant_category",
    "amt": "transaction_amount",
    "city": "transaction_city",
    "state": "transaction_state",
    "lat": "transaction_lat",
    "long": "transaction_long",
    "dob": "customer_dob",
    "gender": "customer_gender",
    "job": "customer_job",
    "city_pop": "city_population",
    "is_fraud": "is_fraud",
}


def stage_transactions(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename the raw columns and drop rows with a null id. Values are unchanged."""
    select_exprs = [
        f"`{raw_name}` AS {name}" for raw_name, name in STAGED_NAMES.items()
    ]
    return (
        require_columns(raw, RAW_COLUMNS)
        .filter("trans_num IS NOT NULL")
        .selectExpr(*select_exprs, *extra_columns)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def card_timeline(staged: DataFrame) -> DataFrame:
    """Return transactions that have the customer id and timestamp needed to build a card's history."""
    return filter_not_null(staged, "customer_id", "transaction_timestamp")

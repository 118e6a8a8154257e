"""Schema definitions for input tables and for tables that jobs initialise as empty."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardsift.errors import MissingColumnsError

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TRANSACTIONS = build_schema(
    trans_num=STRING,
    trans_date_trans_time=TIME,
    cc_num=BIGINT,
    merchant=STRING,
    category=STRING,
    amt=DOUBLE,
    first=STRING,
    last=STRING,
    gender=STRING,
    street=STRING,
    city=STRING,
    state=STRING,
    zip=INT,
    lat=DOUBLE,
    long=DOUBLE,
    city_pop=INT,
    job=STRING,
    dob=DATE,
    unix_time=BIGINT,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    is_fraud=INT,
)
RAW_COLUMNS = RAW_TRANSACTIONS.fieldNames()

TRANSACTION_FEED = StructType(
    [*build_schema(feed_id=BIGINT, arrived_at=TIME), *RAW_TRANSACTIONS]
)

CSV_LINES = build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING)

_TRANSACTION_FIELDS = {
    "transaction_id": STRING,
    "customer_id": BIGINT,
    "transaction_timestamp": TIME,
    "transaction_amount": DOUBLE,
}
_PREDICTION_FIELDS = {
    "actual_fraud": INT,
    "predicted_fraud": INT,
    "fraud_probability": DOUBLE,
}

TRANSACTION_COLUMNS = list(_TRANSACTION_FIELDS)
PREDICTION_COLUMNS = list(_PREDICTION_FIELDS)

SCORED_TRANSACTIONS = build_schema(
    **_TRANSACTION_FIELDS,
    merchant_category=STRING,
    **_PREDICTION_FIELDS,
    alert_sent=BOOLEAN
)

PREDICTIONS = build_schema(
    **_TRANSACTION_FIELDS,
    **_PREDICTION_FIELDS,
    risk_category=STRING,
    alert_sent=BOOLEAN
)

CANDIDATE_SCORES = build_schema(
    transaction_id=STRING, model_name=STRING, **_PREDICTION_FIELDS
)

CLASSIFIER_RESPONSES = build_schema(
    response_id=BIGINT,
    **_TRANSACTION_FIELDS,
    merchant_category=STRING,
    actual_fraud=INT,
    prediction_result=STRING
)

ALERT_RECEIPTS = build_schema(
    receipt_id=BIGINT, transaction_id=STRING, sent_at=TIME, http_status=INT
)

MODEL_REGISTRY = build_schema(
    model_name=STRING,
    model_version=STRING,
    training_date=TIME,
    training_data_size=BIGINT,
    fraud_rate=DOUBLE,
    precision_score=DOUBLE,
    recall_score=DOUBLE,
    f1_score=DOUBLE,
    auc_roc=DOUBLE,
    threshold_used=DOUBLE,
    notes=STRING,
)

EXPERIMENT_LOG = build_schema(
    experiment_id=STRING,
    experiment_date=TIME,
    model_name=STRING,
    feature_set=STRING,
    num_features=INT,
    training_rows=BIGINT,
    fraud_rate=DOUBLE,
    holdout_auc=DOUBLE,
    notes=STRING,
)

RUN_LOG = build_schema(
    run_id=STRING,
    run_timestamp=TIME,
    status=STRING,
    duration_seconds=DOUBLE,
    notes=STRING,
)


def require_columns(df: DataFrame, required_columns: list[str]) -> DataFrame:
    """Validate that ``df`` has all required columns and return it. Column order and extra columns are ignored."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types."""
    source_schema = require_columns(df, schema.fieldNames()).schema
    if source_schema.simpleString() == schema.simpleString():
        return df
    columns = []
    for field in schema:
        column = col(field.name)
        # Round first, since a plain cast would truncate a label of 0.9999 to 0.
        if isinstance(
            source_schema[field.name].dataType, FractionalType
        ) and isinstance(field.dataType, IntegralType):
            column = F.round(column)
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(columns)

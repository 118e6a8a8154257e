"""Feature sets for each model. IDs and timestamps are never used as features."""

from dataclasses import dataclass

# The only string feature; all others are numeric or boolean.
CATEGORY = "merchant_category"
LABEL = "is_fraud"


@dataclass(frozen=True)
class FeatureSet:
    experiment_id: str
    title: str
    model_name: str
    inputs: tuple[str, ...]
    # Columns kept in the training table for traceability.
    identifiers: tuple[str, ...] = ("transaction_id",)


BASELINE = FeatureSet(
    "baseline",
    "baseline",
    "FRAUD_MODEL_BASELINE",
    (
        "transaction_amount",
        "customer_avg_amount",
        "amount_z_score",
        "hour_of_day",
        CATEGORY,
    ),
)
WITH_VELOCITY = FeatureSet(
    "exp2",
    "with_velocity",
    "FRAUD_MODEL_EXP2",
    (*BASELINE.inputs, "txns_last_24h", "txns_last_7d", "minutes_since_last_txn"),
)
WITH_CUSTOMER_TIME = FeatureSet(
    "exp3",
    "with_customer_time",
    "FRAUD_MODEL_EXP3",
    (
        *WITH_VELOCITY.inputs,
        "is_weekend",
        "is_late_night",
        "customer_age",
        "account_age_days",
    ),
)
FULL = FeatureSet(
    "full",
    "full_features",
    "FRAUD_MODEL",
    (
        "transaction_amount",
        "customer_avg_amount",
        "amount_z_score",
        "txns_last_24h",
        "txns_last_7d",
        "minutes_since_last_txn",
        "hour_of_day",
        "is_weekend",
        "customer_age",
        CATEGORY,
        "is_different_city",
        "is_new_max_amount",
        "merchant_fraud_rate",
        "is_late_night",
        "account_age_days",
    ),
    identifiers=("transaction_id", "customer_id", "transaction_timestamp"),
)

# Ordered from fewest to most features, which is also the tie-breaking order.
FEATURE_SETS = (BASELINE, WITH_VELOCITY, WITH_CUSTOMER_TIME, FULL)

NUMERIC_INPUTS = tuple(name for name in FULL.inputs if name != CATEGORY)

# The full feature set, grouped by what each feature describes.
INPUT_GROUPS = {
    "amount": (
        "transaction_amount",
        "customer_avg_amount",
        "amount_z_score",
        "is_new_max_amount",
    ),
    "velocity": ("txns_last_24h", "txns_last_7d", "minutes_since_last_txn"),
    "time": ("hour_of_day", "is_weekend", "is_late_night"),
    "customer": ("customer_age", "account_age_days", "is_different_city"),
    "merchant": (CATEGORY, "merchant_fraud_rate"),
}

# Features to standardize; boolean flags need no scaling.
SCALED_INPUTS = (
    "transaction_amount",
    "customer_avg_amount",
    "hour_of_day",
    "txns_last_24h",
    "txns_last_7d",
    "minutes_since_last_txn",
    "customer_age",
    "account_age_days",
    "merchant_fraud_rate",
)

# Features for the linear benchmark model. The merchant fraud rate is excluded because it is derived from the label.
LINEAR_INPUTS = (
    "transaction_amount",
    "customer_avg_amount",
    "amount_z_score",
    "txns_last_24h",
    "is_weekend",
    "is_late_night",
    "is_different_city",
    "is_new_max_amount",
)

"""Feature engineering queries for transactions, cards and merchants."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import behaviour, compromise, point_in_time, profiles, rings
from cardsift.operators.features import PROFILE_COLUMNS, VELOCITY_SPANS
from cardsift.periods import TRAINING_CUTOFF
from cardsift.plans.features import build_feature_table, refresh_feature_table
from cardsift.queries.inputs import staged_transactions
from cardsift.schemas import TRANSACTION_COLUMNS
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def build_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30-column feature table: card and merchant statistics, velocity, and behaviour flags."""
    return build_feature_table(
        Warehouse.transient(spark), read_table(spark, data_dir, "card_transactions")
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh features for only the cards and merchants affected by the feed and return the updated features."""
    warehouse = Warehouse.transient(spark)
    build_feature_table(warehouse, read_table(spark, data_dir, "card_transactions"))
    refreshed_df = refresh_feature_table(
        warehouse, read_table(spark, data_dir, "transaction_feed")
    )
    return refreshed_df.select(
        *TRANSACTION_COLUMNS,
        "customer_avg_amount",
        "amount_z_score",
        "merchant_fraud_rate",
        *VELOCITY_SPANS
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's amount mean and standard deviation, home city and first transaction."""
    profiles_df = profiles.customer_profiles(staged_transactions(spark, data_dir))
    return profiles_df.select("customer_id", "transaction_count", *PROFILE_COLUMNS)


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume, customer count and fraud rate per merchant."""
    return profiles.merchant_profiles(staged_transactions(spark, data_dir))


def multi_window_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, count the card's other transactions over windows from 6 hours to 30 days."""
    return behaviour.velocity_counts(staged_transactions(spark, data_dir))


def velocity_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceleration in transaction count per card and day."""
    return behaviour.velocity_acceleration(staged_transactions(spark, data_dir))


def point_in_time_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card features from strictly earlier transactions to prevent data leakage."""
    return point_in_time.prior_customer_features(staged_transactions(spark, data_dir))


def point_in_time_merchant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the merchant's fraud rate to each transaction, using only strictly earlier labels."""
    return point_in_time.prior_merchant_rate(staged_transactions(spark, data_dir))


def training_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card and merchant statistics on the training period only and apply them to train and test rows."""
    return point_in_time.training_window_features(
        staged_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def merchant_familiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the frequency and recency of the card's prior purchases at the same merchant to each transaction."""
    return behaviour.merchant_familiarity(staged_transactions(spark, data_dir))


def merchant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's distance to the merchant with the card's typical distance."""
    return behaviour.merchant_distance(
        staged_transactions(spark, data_dir, *behaviour.MERCHANT_POINT)
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive purchases on a card at merchants too far apart for the elapsed time."""
    return behaviour.impossible_travel(
        staged_transactions(spark, data_dir, *behaviour.MERCHANT_POINT)
    )


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-category purchase sequences on a card within a day and report how often each ends in fraud."""
    return behaviour.category_sequences(staged_transactions(spark, data_dir))


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into connected components, linked by fraud at the same merchant on the same day."""
    return rings.fraud_rings(staged_transactions(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each merchant for a significant excess of cards defrauded shortly after a purchase there."""
    return compromise.compromised_merchants(staged_transactions(spark, data_dir))

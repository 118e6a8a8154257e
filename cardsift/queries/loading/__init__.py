"""Ingestion queries: file loads, feed upserts, staging and sampling."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cardsift import layout
from cardsift.errors import DeliveryRejectedError
from cardsift.plans import loading
from cardsift.plans.features import publish_staged_view
from cardsift.sources.csv_delivery import CsvDelivery, read_lines, restore_files
from cardsift.sources.tables import read_table
from cardsift.sources.warehouse import Warehouse


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the raw table from the delivered CSV files, skipping invalid files and lines."""
    warehouse = Warehouse.transient(spark)
    delivery_dir = warehouse.path("delivery")
    restore_files(read_table(spark, data_dir, "landing_csv_lines"), delivery_dir)
    # The table starts out empty, so the result is still correct if every file is rejected.
    with suppress(DeliveryRejectedError):
        loading.load_delivery(warehouse, read_lines(spark, delivery_dir))
    return warehouse.table(layout.RAW_TRANSACTIONS).read()


def get_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness, valid line count and fraud rate for each delivered file."""
    return CsvDelivery(
        read_table(spark, data_dir, "landing_csv_lines"), check_only=True
    ).file_report()


def get_rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines with their location and rejection reason so the sender can fix them."""
    delivery = CsvDelivery(
        read_table(spark, data_dir, "landing_csv_lines"), check_only=True
    )
    return loading.store_rejected_lines(Warehouse.transient(spark), delivery)


def summarize_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's load summary: row count and fraud rate."""
    return loading.load_summary(read_table(spark, data_dir, "card_transactions"))


def export_transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a reproducible random sample of 100 raw transactions to CSV and return it."""
    output_dir = Warehouse.transient(spark).path("sample")
    return loading.export_sample(
        read_table(spark, data_dir, "card_transactions"), output_dir
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns to the staging schema, dropping PII columns and rows with a missing ID."""
    return publish_staged_view(read_table(spark, data_dir, "card_transactions"))


def upsert_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected transactions into the raw table and return the table."""
    warehouse = Warehouse.transient(spark)
    warehouse.table(layout.RAW_TRANSACTIONS).replace(
        read_table(spark, data_dir, "card_transactions")
    )
    return loading.merge_feed(
        warehouse, read_table(spark, data_dir, "transaction_feed")
    )

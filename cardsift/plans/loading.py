"""Ingest delivered files and feed messages into the raw layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from cardsift import layout, schemas
from cardsift.errors import DeliveryRejectedError
from cardsift.operators import merge, quality
from cardsift.operators.sampling import DEFAULT_SEED, sample_rows
from cardsift.plans.merging import merge_into
from cardsift.sources.csv_delivery import CsvDelivery
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maximum number of rejected files to log. The file report table lists all of them.
MAX_LOGGED_REJECTIONS = 20

# Matches the CSV dialect that ``CsvDelivery`` reads.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_delivery(
    warehouse: Warehouse, lines_df: DataFrame, table_name: str = layout.RAW_TRANSACTIONS
) -> DataFrame:
    """Overwrite the raw table with a delivery's valid rows, and write the rejected lines and a per-file report.

    If no file is accepted, raise ``DeliveryRejectedError`` and leave the table's existing rows unchanged.
    """
    table = warehouse.table(table_name)
    table.create_if_absent(schemas.RAW_TRANSACTIONS)

    delivery = CsvDelivery(lines_df)
    store_rejected_lines(warehouse, delivery)
    report_df = warehouse.table(layout.FILE_REPORT).replace(delivery.file_report())
    for rejected_file in (
        report_df.filter("NOT accepted")
        .orderBy("file_name")
        .head(MAX_LOGGED_REJECTIONS)
    ):
        logger.warning(
            "Refused %s: it lacks the columns %s",
            rejected_file.file_name,
            rejected_file.missing_columns,
        )
    if report_df.filter("accepted").isEmpty():
        raise DeliveryRejectedError(
            f"No delivered file has all required columns, so {table_name} stays as it was"
        )

    loaded_df = table.replace(delivery.rows())
    summary = load_summary(loaded_df).first()
    logger.info(
        "Loaded %s rows into %s; %s%% are fraud",
        summary.rows_loaded,
        table_name,
        summary.fraud_rate_pct,
    )
    return loaded_df


def store_rejected_lines(warehouse: Warehouse, delivery: CsvDelivery) -> DataFrame:
    return warehouse.table(layout.REJECTED_LINES).replace(delivery.rejected_lines())


def load_summary(raw_df: DataFrame) -> DataFrame:
    """Return one row with the raw table's row count and fraud rate as a percentage."""
    return raw_df.agg(
        count("*").alias("rows_loaded"),
        F.round(100 * avg("is_fraud"), 3).alias("fraud_rate_pct"),
    )


def export_sample(
    raw_df: DataFrame, output_dir: str, sample_size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a reproducible random sample as a single CSV file in a new directory."""
    sample_df = materialize(sample_rows(raw_df, sample_size, seed))
    sample_df.coalesce(1).write.options(**CSV_OPTIONS).csv(output_dir)
    return sample_df


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the raw table and return the table with each row's merge action in ``origin``."""
    warehouse.table(layout.UNMERGED_MESSAGES).replace(feed.filter("trans_num IS NULL"))
    return merge_into(
        warehouse.table(layout.RAW_TRANSACTIONS),
        merge.get_latest_messages(feed),
        "trans_num",
    )


def quarantine_transactions(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Write rows that pass all data tests to the clean table, then quarantine and return the rest."""
    valid_df, invalid_df = quality.quarantine(raw_df, quality.QUARANTINE_REASONS)
    warehouse.table(layout.CLEAN_TRANSACTIONS).replace(valid_df)
    return warehouse.table(layout.QUARANTINED_TRANSACTIONS).replace(invalid_df)

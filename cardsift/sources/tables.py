"""Readers for input tables, each stored as a ``<table>.parquet`` file or folder in the data directory."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift import schemas
from cardsift.sources import files

INPUT_TABLES = {
    "card_transactions": schemas.RAW_TRANSACTIONS,
    "landing_csv_lines": schemas.CSV_LINES,
    "transaction_feed": schemas.TRANSACTION_FEED,
    "scored_transactions": schemas.SCORED_TRANSACTIONS,
    "candidate_scores": schemas.CANDIDATE_SCORES,
    "classifier_responses": schemas.CLASSIFIER_RESPONSES,
    "alert_receipts": schemas.ALERT_RECEIPTS,
    "model_registry": schemas.MODEL_REGISTRY,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and enforce ``schema``. Missing columns raise an error instead of being filled with nulls."""
    return schemas.conform_to_schema(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_TABLES[table_name]
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from records such as log entries or model parameters. Omitted fields are null.

    Converting through Arrow embeds the rows in the query plan, which avoids starting Python workers.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing if the input files fit in a single wave of tasks.

    Compressed files and Parquet row groups are not splittable, so most of those tasks could otherwise be idle.
    Larger inputs already use every core and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    fits_single_wave = files.size_on_disk(df) and files.fits_size_threshold(
        df, "spark.sql.files.maxPartitionBytes", times=num_cores
    )
    return df.repartition(num_cores) if fits_single_wave else df

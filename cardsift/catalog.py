"""Warehouse catalog: table discovery, SQL view registration, summaries and maintenance."""

import re

from pyspark.sql import DataFrame

from cardsift import layout, schemas
from cardsift.sources import files
from cardsift.sources.feature_table import FeatureTable
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.tables import from_records
from cardsift.sources.warehouse import AppendOnlyTable, Table, Warehouse

# Created by ``initialize_warehouse`` so that they can be read before any job has run.
INITIAL_TABLES = {
    layout.RAW_TRANSACTIONS: schemas.RAW_TRANSACTIONS,
    layout.PREDICTIONS: schemas.PREDICTIONS,
}
INITIAL_LOGS = {
    layout.MODEL_REGISTRY: schemas.MODEL_REGISTRY,
    layout.EXPERIMENT_LOG: schemas.EXPERIMENT_LOG,
    layout.RUN_LOG: schemas.RUN_LOG,
}

_OVERVIEW_SCHEMA = schemas.build_schema(
    name=schemas.STRING,
    view=schemas.STRING,
    writes=schemas.INT,
    last_tag=schemas.STRING,
)


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create empty raw, prediction and log tables if they don't exist."""
    for name, schema in INITIAL_TABLES.items():
        warehouse.table(name).create_if_absent(schema)
    for name, schema in INITIAL_LOGS.items():
        warehouse.log(name, schema).create_if_absent()


def get_stored_tables(
    warehouse: Warehouse,
) -> dict[str, Table | AppendOnlyTable | KeyedTable | FeatureTable]:
    """Return every table, log and outbox that has been written to, keyed by name."""
    names = [
        f"{layer}/{folder}"
        for layer in layout.LAYERS
        for folder in files.list_names(warehouse.spark, warehouse.path(layer))
    ]
    return {
        name: _open_table(warehouse, name)
        for name in names
        if warehouse.location(name).exists()
    }


def get_view_name(name: str) -> str:
    """Convert a table name to a SQL view name, e.g. ``marts/fraud_features`` to ``marts_fraud_features``."""
    return re.sub(r"\W", "_", name)


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each stored table as a temporary view."""
    for name, table in get_stored_tables(warehouse).items():
        table.read().createOrReplaceTempView(get_view_name(name))


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's view name, commit count and latest run or batch tag. Reads metadata only."""
    records = []
    for name in get_stored_tables(warehouse):
        commits = warehouse.location(name).commits()
        records.append(
            {
                "name": name,
                "view": get_view_name(name),
                "writes": len(commits),
                "last_tag": commits[-1].tag,
            }
        )
    return from_records(warehouse.spark, records, _OVERVIEW_SCHEMA)


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the folders that new reads no longer use. The library keeps them; a retention policy may expire them."""
    replaceable_tables = [
        table
        for table in get_stored_tables(warehouse).values()
        if not isinstance(table, AppendOnlyTable)
    ]
    return [folder for table in replaceable_tables for folder in table.superseded()]


def _open_table(
    warehouse: Warehouse, name: str
) -> Table | AppendOnlyTable | KeyedTable | FeatureTable:
    if name == layout.FEATURES:
        return FeatureTable(warehouse)
    if name in layout.PRIMARY_KEYS:
        return KeyedTable.named(warehouse, name)
    if name in layout.OUTBOXES:
        return warehouse.outbox(name)
    return warehouse.log(name) if name in layout.LOGS else warehouse.table(name)

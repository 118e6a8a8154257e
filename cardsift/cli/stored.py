"""Readers for the warehouse tables that commands use as input."""

from pyspark.sql import DataFrame

from cardsift import layout, schemas
from cardsift.operators.staging import stage_transactions
from cardsift.sources.feature_table import FeatureTable
from cardsift.sources.warehouse import Warehouse


def raw(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(layout.RAW_TRANSACTIONS).read().select(schemas.RAW_COLUMNS)


def staged(warehouse: Warehouse) -> DataFrame:
    return stage_transactions(raw(warehouse))


def features(warehouse: Warehouse) -> DataFrame:
    return FeatureTable(warehouse).read(with_month=True)


def predictions(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(layout.PREDICTIONS).read()

"""Card-fraud analytics on Spark: ingestion, data quality, features, training, scoring, evaluation and alerting."""

from cardsift.session import build_session
from cardsift.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

"""Read-only commands for inspecting warehouse tables and logs, and for running reports and named queries."""

import inspect
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsift import catalog, layout, schemas
from cardsift.cli import stored
from cardsift.cli.command import (
    CUTOFF_OPTION,
    WAREHOUSE_OPTION,
    command,
    flag_option,
    option,
)
from cardsift.models.feature_sets import NUMERIC_INPUTS
from cardsift.operators import (
    compromise,
    detection,
    evaluation,
    monitoring,
    point_in_time,
    predictions,
    profiles,
    quality,
    ranking,
    rings,
    splits,
)
from cardsift.periods import BASELINE_TEST_START
from cardsift.queries import all_queries
from cardsift.sources.warehouse import Warehouse

OUTPUT_OPTION = option(
    "--output",
    "write the whole result as Parquet into this new folder",
    metavar="FOLDER",
)

# Log name -> (table name, schema, date or timestamp column).
LOGS = {
    "models": (layout.MODEL_REGISTRY, schemas.MODEL_REGISTRY, "training_date"),
    "experiments": (layout.EXPERIMENT_LOG, schemas.EXPERIMENT_LOG, "experiment_date"),
    "runs": (layout.RUN_LOG, schemas.RUN_LOG, "run_timestamp"),
}

# Report name -> (source table reader, operator that builds the report).
REPORTS = {
    "columns": (stored.raw, quality.profile_columns),
    "duplicates": (stored.raw, quality.duplicate_ids),
    "merchants": (stored.staged, profiles.merchant_profiles),
    "compromised-merchants": (stored.staged, compromise.compromised_merchants),
    "rings": (stored.staged, rings.fraud_rings),
    "leakage": (stored.staged, point_in_time.leakage_audit),
    "cube": (stored.staged, monitoring.fraud_cube),
    "gate": (stored.features, quality.gate),
    "inputs": (
        stored.features,
        partial(monitoring.feature_distribution, inputs=NUMERIC_INPUTS),
    ),
    "metrics": (stored.predictions, evaluation.evaluation_report),
    "outcomes": (stored.predictions, predictions.outcome_summary),
    "risk-categories": (stored.predictions, evaluation.risk_category_summary),
    "probabilities": (stored.predictions, evaluation.probability_distribution),
    "thresholds": (stored.predictions, evaluation.threshold_sweep),
    "impact": (stored.predictions, evaluation.business_impact),
    "ranking": (stored.predictions, ranking.ranking_quality),
    "gains": (stored.predictions, ranking.gains_table),
    "episodes": (stored.predictions, detection.fraud_episodes),
}


@command(
    WAREHOUSE_OPTION,
    flag_option(
        "--superseded",
        "print the folders of replaced contents instead, for a retention policy",
    ),
)
def tables(warehouse: Warehouse, superseded: bool) -> DataFrame | None:
    """List the stored tables with their SQL view names."""
    if not superseded:
        return catalog.summarize_tables(warehouse)
    for folder in catalog.list_superseded_folders(warehouse):
        print(folder)
    return None


@command(
    WAREHOUSE_OPTION,
    option("statement", "Spark SQL over the views that the tables command lists"),
    OUTPUT_OPTION,
)
def sql(warehouse: Warehouse, statement: str, output: str | None) -> DataFrame:
    """Run a SQL query on the stored tables."""
    catalog.register_views(warehouse)
    return _write_and_reload(output, warehouse.spark.sql(statement))


@command(
    WAREHOUSE_OPTION,
    option("name", "the report to make", choices=REPORTS),
    OUTPUT_OPTION,
)
def report(warehouse: Warehouse, name: str, output: str | None) -> DataFrame:
    """Report on the stored raw, feature or prediction table."""
    read_table, build_report = REPORTS[name]
    report_df = _write_and_reload(output, build_report(read_table(warehouse)))
    return report_df.orderBy(report_df.columns[:2])


@command(WAREHOUSE_OPTION, CUTOFF_OPTION)
def periods(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Show the size, fraud rate and date range of the training and test periods for a cutoff."""
    return splits.split_summary(stored.staged(warehouse), cutoff, BASELINE_TEST_START)


@command(WAREHOUSE_OPTION, option("log", "the log to show", choices=LOGS))
def history(warehouse: Warehouse, log: str) -> DataFrame:
    """Show the latest entries of the model registry, the experiment log or the run log."""
    name, schema, timestamp_col = LOGS[log]
    return warehouse.log(name, schema).read().orderBy(timestamp_col, ascending=False)


@command(
    option(
        "name",
        "a name that the queries command lists",
        choices=all_queries(),
        metavar="NAME",
    ),
    option(
        "--data",
        "folder of the input tables, one TABLE.parquet each",
        required=True,
        metavar="FOLDER",
    ),
    OUTPUT_OPTION,
)
def query(spark: SparkSession, name: str, data: str, output: str | None) -> DataFrame:
    """Run one named query on a folder of input tables."""
    return _write_and_reload(output, all_queries()[name](spark, data))


@command()
def queries(spark: SparkSession) -> None:
    """List the named queries and what each returns."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


def _write_and_reload(output_path: str | None, df: DataFrame) -> DataFrame:
    if not output_path:
        return df
    df.write.parquet(output_path)
    return df.sparkSession.read.parquet(output_path)


COMMANDS = (tables, sql, report, periods, history, query, queries)

"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see ``sources.tables``). A query that writes data uses its own
transient warehouse, so queries are isolated and have no persistent side effects. To persist a job's
output, call it from ``plans`` or ``streaming`` with a persistent warehouse.

Queries that can be expressed in plain SQL have a DuckDB SQL file of the same name in their package.
The tests compare the Spark and DuckDB results.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cardsift.queries import (
    alerting,
    evaluation,
    features,
    live,
    loading,
    monitoring,
    quality,
    scoring,
    training,
)

QUERY_MODULES = (
    loading,
    quality,
    features,
    training,
    scoring,
    evaluation,
    monitoring,
    alerting,
    live,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the SQL for each query that has a SQL file, expanding ``${name}`` to the contents of ``name.sql``."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in QUERY_MODULES
        for file in resources.files(module).iterdir()
        if file.name.endswith(".sql")
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: render_template(match[1]), templates[name]
        )

    return {name: render_template(name) for name in all_queries() if name in templates}

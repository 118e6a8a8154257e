"""Shared helpers for corpus-level operators: deduplication by id, block assignment and scratch storage."""

import functools
import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from cardsift.sources import files, scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)
_Arguments = ParamSpec("_Arguments")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. For duplicate ids, a row with the
    lexicographically greatest text is kept. Only the ids are shuffled unless a null or duplicate id is found.
    """
    id_counts_df = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    if id_counts_df.filter(col("doc_id").isNull() | (col("rows") > 1)).isEmpty():
        return docs
    _log.warning(
        "Some rows have a null or repeated doc_id; each id counts as one document"
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text")).alias("row"))
        .select("row.*")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    deduplicated_df = deduplicate_documents(docs.select("doc_id", "text"))
    return deduplicated_df.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def apply_text_changes(
    docs: DataFrame, changes_df: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Deduplicate by id and set ``text`` to ``rewrite(text, change)`` for ids in ``changes_df`` (doc_id, change)."""
    # The changes scale with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    df = deduplicate_documents(docs).select("doc_id", struct("*").alias("row"))
    df = df.join(changes_df.hint("shuffle_hash"), "doc_id", "left")
    text, change = col("row.text"), col("change")
    new_text = when(change.isNull(), text).otherwise(rewrite(text, change))
    # Select the join key rather than the struct field, so Spark knows the output is still partitioned by doc_id.
    columns = {name: col("row")[name] for name in docs.columns} | {
        "doc_id": col("doc_id"),
        "text": new_text,
    }
    return df.select([column.alias(name) for name, column in columns.items()])


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_block_count(df: DataFrame, block_bytes: int) -> int:
    """Estimate the number of ``block_bytes`` blocks from the size on disk, with at least one per core.

    Falls back to the shuffle partition count when there are no input files to measure.
    """
    num_blocks = math.ceil(
        files.size_on_disk(df) / block_bytes
    ) or get_shuffle_partitions(df)
    return max(num_blocks, df.sparkSession.sparkContext.defaultParallelism)


def assign_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``block`` column by hashing only ``doc_id``, so hot sources and duplicate texts do not cause skew."""
    return df.withColumn("block", pmod(xxhash64("doc_id"), num_blocks).cast("int"))


def stored_result(
    operator: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator to run eagerly and materialize its result in the cluster's shared scratch directory.

    Intermediate tables are deleted, as are each step's shuffle files, which are no longer needed once that
    step's output is written. The operator's first argument must be a DataFrame.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{scratch.create_scratch_folder(spark)}/rows"
        with scratch.scope(spark), _eager_shuffle_cleanup(spark):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)

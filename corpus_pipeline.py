"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. Every stage except the
last preserves its input columns, regardless of their names. All stages accept empty input.

Null text is rejected by the first stage and treated as an empty document by later ones. The first stage
evaluates every row; later stages drop rows with a null ID and treat rows sharing an ID as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cardsift.llm import decontamination, jaccard, lines, quality
from cardsift.llm.queries import build_packing_manifest, read_table
from cardsift.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return quality.filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated line sequence, drop blank documents and update ``n_chars``."""
    deduplicated_df = lines.remove_lines(docs, lines.repeated_lines(docs)).filter(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1,024-token sequences, returning one row per document chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, ...) and ``benchmark``
(item_id, text), each stored as ``<table>.parquet``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from cardsift.llm import (
    bpe,
    context_tree,
    decontamination,
    jaccard,
    lines,
    packing,
    passages,
    pii,
    quality,
    token_counts,
    unigram,
    urls,
)
from cardsift.sources.tables import from_records, repartition_for_parsing

URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)
# DuckDB equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = (
    resources.files(__package__)
    .joinpath("url_verdicts.sql")
    .read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    rules = from_records(
        spark, (dict(zip(schema.names, rule)) for rule in URL_RULES), schema
    )
    return urls.classify_urls(read_table(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in the documents, with the position and similarity of each match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_matches(docs, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, returning each piece's placement with a checksum in place of its token ids."""
    pieces = packing.split_into_pieces(repartition_for_parsing(docs), bpe.Encoder())
    checksum = crc32("ids").alias("ids_crc32")
    return packing.place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.repeated_passages(
        repartition_for_parsing(read_table(spark, data_dir, "documents"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by linking documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and compression metrics, and whether it passes the filter."""
    docs = repartition_for_parsing(read_table(spark, data_dir, "documents"))
    metrics = quality.measure_quality(
        "text", learned=quality.fit_compression_bands(docs)
    )
    return docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each text with its deleted line count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    duplicates = lines.repeated_lines(docs)
    stats = duplicates.select(
        "doc_id", size("deleted_lines").alias("n_deleted_lines"), "longest_repeat"
    )
    deduplicated = lines.remove_lines(docs, duplicates)
    return deduplicated.join(stats.hint("shuffle_hash"), "doc_id", "left").fillna(
        0, stats.columns[1:]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-unigram and context-tree models fit with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    baseline = unigram.score_unigrams(docs, ~held_out)
    scores = context_tree.score_texts(docs, ~held_out)
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the base spans, plus all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = repartition_for_parsing(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("found", lambda span: span["base"])
    return docs.select("doc_id", pii.detect_pii("text").alias("found")).select(
        "doc_id",
        *map(count_base_spans, pii.BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after PII redaction, and the number of re-encoded characters."""
    encoder = bpe.Encoder()
    counted_docs = repartition_for_parsing(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "text",
        token_counts.count_tokens("text", encoder).alias("counted"),
        pii.build_redaction_edits(pii.detect_pii("text")).alias("edits"),
    )
    return counted_docs.withColumn(
        "edited", token_counts.apply_edits("text", "counted.tree", "edits", encoder)
    ).select(
        "doc_id",
        "counted.n_tokens",
        size("edits").cast("long").alias("n_edits"),
        col("edited.n_tokens").alias("n_tokens_redacted"),
        "edited.reencoded_chars",
    )

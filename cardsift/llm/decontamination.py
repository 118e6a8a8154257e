"""Benchmark contamination detection using only built-in Spark functions.

Each document is split into sliding windows of roughly a benchmark item's length, and each window is
fingerprinted with a SimHash of its word bigrams. Window sizes are rounded down to a fixed set, and windows
advance by a stride of a few words. To compensate, items are indexed at every offset within a stride, so an
exact copy always has a window at distance 0. Items are also indexed at half their length, because an edited
copy usually retains an unchanged span of that size. Document windows within the Hamming radius of an item
window become candidates, which are then verified by exact weighted shingle similarity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lead,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsift.llm import simhash
from cardsift.llm.corpus import (
    stored_result,
    select_unique_texts,
    deduplicate_documents,
)
from cardsift.llm.simhash import VOTE_COLUMNS
from cardsift.operators.lookup import lookup
from cardsift.sources.scratch import materialize

# Indexes above this row count (about 50 bytes per row) use a shuffle join instead of a broadcast.
MAX_BROADCAST_ROWS = 4_000_000

_MAX_STRIDE = 4
# Window sizes as multiples of the stride. Longer items are tiled with the largest window.
_WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24)


@dataclass(frozen=True)
class MatchRules:
    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7


@stored_result
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, and the best match's ``first_word``, ``similarity`` and Hamming
    ``distance``. Ties are broken by lowest distance, then earliest position. Words are lowercased alphanumeric
    sequences. Similarity is the weighted fraction of the item's distinct shingles found at the match position.
    Each shingle has an IDF weight of ln(1 + total items / items containing it), which downweights templates
    shared by many items.

    Null or empty texts and items shorter than one shingle never match. Items with identical words are all
    reported, including those with a null id. Duplicate rows count once.
    """
    if rules.shingle_words < 2:
        raise ValueError("A shingle needs two words or more")
    tokenized = benchmark.select("item_id", _tokenize_words(col("text")).alias("words"))
    tokenized = materialize(
        tokenized.filter(F.size("words") >= rules.shingle_words).withColumn(
            "item", xxhash64("words")
        )
    )
    items = tokenized.dropDuplicates(["item"]).select(
        "item", "words", F.size("words").alias("item_words")
    )
    n_items, min_item_words = items.agg(count("*"), F.min("item_words")).first()
    stride = min(_MAX_STRIDE, (min_item_words or 2 * _MAX_STRIDE) // 2)

    # Repartition once for both windowing and verification, so data derived from the texts needs no further shuffle.
    texts = (
        select_unique_texts(docs)
        .filter(col("doc_id").isNotNull())
        .repartition("doc_id")
    )
    candidates = _find_candidates(
        texts, materialize(_item_windows(items, stride)), stride, rules.radius
    )
    candidate_shingles = materialize(
        _with_shingles(candidates, texts, rules.shingle_words)
    )
    weighted = lookup(
        candidate_shingles,
        _weighted_shingles(items, n_items, rules.shingle_words),
        ["item"],
        "inner",
    )

    def sum_weights(entries: Column) -> Column:
        return aggregate(entries["weight"], lit(0.0), lambda acc, x: acc + x)

    matched_shingles = F.filter(
        "weighted", lambda entry: array_contains("shingles", entry["shingle"])
    )
    # Round so that floating-point summation error can't affect scores exactly at the threshold.
    verified = materialize(
        weighted.withColumn(
            "similarity",
            F.round(sum_weights(matched_shingles) / sum_weights(col("weighted")), 9),
        ).select("doc_id", "item", "first_word", "similarity", "distance")
    ).filter(col("similarity") >= rules.min_similarity)
    best_match = F.min(
        struct(-col("similarity"), "distance", "first_word", "similarity")
    ).alias("best")
    return (
        verified.join(tokenized.select("item", "item_id").distinct(), "item")
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select(
            "doc_id", "item_id", "best.first_word", "best.similarity", "best.distance"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents flagged by ``benchmark_matches`` and return the rest unchanged."""
    docs = deduplicate_documents(docs)
    return docs.join(
        benchmark_matches(docs, benchmark, rules).select("doc_id"), "doc_id", "anti"
    )


def _tokenize_words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: Column, size: int, first: Column, last: Column) -> Column:
    """Return the distinct shingle hashes for the words from ``first`` (inclusive) to ``last`` (exclusive)."""
    first = greatest(first, lit(0))
    last = least(last, F.size(words)) - size
    starts = when(first <= last, sequence(first, last)).otherwise(array())
    return array_distinct(
        transform(starts, lambda start: xxhash64(F.slice(words, start + 1, size)))
    )


def _bigram_hash(position: Column) -> Column:
    return xxhash64(col("words")[position], col("words")[position + 1])


def _weighted_shingles(items: DataFrame, n_items: int, size: int) -> DataFrame:
    shingles = _shingles(col("words"), size, lit(0), col("item_words"))
    item_shingles = items.select("item", explode(shingles).alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        log1p(n_items / count("*")).alias("weight")
    )
    entries = sort_array(collect_list(struct("shingle", "weight")))
    return (
        lookup(item_shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(entries.alias("weighted"))
    )


def _item_windows(items: DataFrame, stride: int) -> DataFrame:
    """Return one row per item window: ``item``, ``item_words``, ``size`` in bigrams, ``offset`` and ``item_print``."""
    size = col("size")
    max_size = col("item_words") - stride
    window_sizes = lit([stride * multiple for multiple in _WINDOW_SIZES])

    def floor_to_window_size(limit: Column) -> Column:
        return array_max(
            F.filter(window_sizes, lambda window_size: window_size <= limit)
        )

    half_size = least(max_size, greatest(max_size / 2, lit(2 * stride)))
    tile_starts = array_union(
        sequence(lit(0), max_size - size, size), array(max_size - size)
    )
    offsets = array_distinct(
        flatten(
            transform(tile_starts, lambda start: sequence(start, start + stride - 1))
        )
    )
    group_keys = ["item", "item_words", "size", "offset"]
    return (
        items.withColumn(
            "size",
            explode(
                array_distinct(
                    array(
                        floor_to_window_size(max_size), floor_to_window_size(half_size)
                    )
                )
            ),
        )
        .withColumn("offset", explode(offsets))
        .withColumn("at", explode(sequence("offset", col("offset") + size - 1)))
        .withColumn("feature", _bigram_hash(col("at")))
        .select(*group_keys, *simhash.votes([col("feature")]))
        .groupBy(group_keys)
        .agg(
            simhash.fingerprint([F.sum(name) for name in VOTE_COLUMNS], size).alias(
                "item_print"
            )
        )
    )


def _document_windows(texts: DataFrame, sizes: list[int], stride: int) -> DataFrame:
    """Return one row per document window: ``doc_id``, ``start``, ``size`` and ``window_print``.

    SimHash votes are computed once per stride. Summing two or three adjacent windows of one size gives the
    next two sizes. ``texts`` is partitioned by ``doc_id``, which avoids shuffling the much larger stride table.
    """
    start = col("start")
    last_start = F.size("words") - stride - 1
    features = {
        f"feature_{offset}": _bigram_hash(start + offset) for offset in range(stride)
    }
    stride_votes = [col(name) for name in VOTE_COLUMNS]
    windows = (
        texts.select("doc_id", _tokenize_words(col("text")).alias("words"))
        .withColumn(
            "start",
            explode(when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))),
        )
        .withColumns(features)
        .select("doc_id", "start", *simhash.votes([col(name) for name in features]))
        .withColumn(f"print_{stride}", simhash.fingerprint(stride_votes, lit(stride)))
    )

    window_spec, size = Window.partitionBy("doc_id").orderBy("start"), stride
    while 2 * size <= max(sizes):
        lead_votes = {
            f"{name}_{k}": lead(name, k * size // stride).over(window_spec)
            for name in VOTE_COLUMNS
            for k in (1, 2)
        }
        doubled = [col(name) + col(f"{name}_1") for name in VOTE_COLUMNS]
        tripled = [
            total + col(f"{name}_2") for name, total in zip(VOTE_COLUMNS, doubled)
        ]
        votes_by_size = {2 * size: doubled, 3 * size: tripled}
        fingerprints = {
            f"print_{n_bigrams}": simhash.fingerprint(totals, lit(n_bigrams))
            for n_bigrams, totals in votes_by_size.items()
        }
        windows = windows.withColumns(lead_votes).withColumns(
            {**fingerprints, **dict(zip(VOTE_COLUMNS, doubled))}
        )
        size *= 2
    # Windows that extend past the end of the text have a null fingerprint.
    return (
        windows.select(
            "doc_id", "start", posexplode(array([f"print_{size}" for size in sizes]))
        )
        .filter(col("col").isNotNull())
        .select(
            "doc_id",
            "start",
            lit(sizes)[col("pos")].alias("size"),
            col("col").alias("window_print"),
        )
    )


def _find_candidates(
    texts: DataFrame, item_windows: DataFrame, stride: int, radius: int
) -> DataFrame:
    """Return candidate match positions: ``doc_id``, ``item``, ``item_words``, ``first_word`` and ``distance``."""
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    flip_masks = simhash.block_flip_masks(radius)
    index = (
        item_windows.withColumn(
            "key", explode(simhash.block_keys(col("item_print"), col("size")))
        )
        .withColumn("flip", explode(lit(flip_masks)))
        .select(
            col("key").bitwiseXOR(col("flip")).alias("key"),
            "item",
            "item_words",
            "offset",
            "item_print",
        )
    )
    can_broadcast = (
        sum(counts_by_size.values()) * simhash.BLOCKS * len(flip_masks)
        <= MAX_BROADCAST_ROWS
    )
    return (
        _document_windows(texts, sorted(counts_by_size) or [stride], stride)
        .withColumn(
            "key", explode(simhash.block_keys(col("window_print"), col("size")))
        )
        .join(index.hint("broadcast" if can_broadcast else "merge"), "key")
        .withColumn(
            "distance", simhash.hamming_distance(col("window_print"), col("item_print"))
        )
        .filter(col("distance") <= radius)
        .groupBy(
            "doc_id",
            "item",
            "item_words",
            (col("start") - col("offset")).alias("first_word"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _with_shingles(candidates: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Add the document's ``shingles`` for each candidate span, padded by 25% per side to allow for inserted words."""
    candidate = struct("item", "item_words", "first_word", "distance")
    padding = ceil(col("item_words") / 4).cast("int")
    first = col("first_word") - padding
    last = col("first_word") + col("item_words") + padding
    return (
        candidates.groupBy("doc_id")
        .agg(collect_list(candidate).alias("places"))
        .hint("shuffle_hash")
        .join(texts, "doc_id")
        .select("doc_id", "places", _tokenize_words(col("text")).alias("words"))
        .select("doc_id", "words", inline("places"))
        .withColumn("shingles", _shingles(col("words"), size, first, last))
        .drop("words")
    )

"""A generalized suffix array with longest common prefixes (LCP) over integer sequences, built with DataFrames.

Uses prefix doubling (Manber and Myers, 1993): level k ranks every suffix by its first 2^k symbols, and the
next level sorts by the pair of a suffix's rank and the rank 2^k positions later. Only distinct pairs are
sorted, so duplicates cannot skew the sort. Ranks are the row ids from that sort: increasing, but not
consecutive. A sequence is dropped from later levels once a level covers its full length.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    floor,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
    zip_with,
)

from cardsift.operators.history import with_previous
from cardsift.sources.scratch import materialize

_END_SENTINEL = -1
# Number of bits of the LCP length resolved by each pair of joins.
_BITS_PER_STEP = 3


class SuffixArray(NamedTuple):
    """One row per distinct suffix in ``entries`` and one per occurrence in ``suffixes``, with join key ``ranks``.

    Each entry has its sort ``order``, first symbol (``head``), ``length``, ``first`` occurrence
    (doc_id, position), occurrence count (``copies``), and the length of its common prefix with the preceding
    entry (``lcp``). When ``lcp`` is positive, ``previous`` is the preceding entry's first occurrence.
    """

    entries: DataFrame
    suffixes: DataFrame


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from ``doc_id``, ``position`` and non-negative ``symbol``. Position gaps split sequences."""
    levels = _rank_levels(symbols)
    fully_ranked = (level.filter(col("span") <= 2**k) for k, level in enumerate(levels))
    suffixes = reduce(DataFrame.unionByName, fully_ranked).select(
        "doc_id", "position", "length", "ranks"
    )

    # No ranks are appended once a suffix is fully covered, so rank arrays sort in the same order as the suffixes.
    entries = materialize(
        suffixes.groupBy("ranks", "length")
        .agg(
            F.min(struct("doc_id", "position")).alias("first"),
            count("*").alias("copies"),
        )
        .withColumn("head", col("ranks")[0])
        .orderBy("head", "ranks")
        .withColumn("order", monotonically_increasing_id())
    )
    return SuffixArray(materialize(_with_lcp(entries, levels)), suffixes)


def _rank_levels(symbols: DataFrame) -> list[DataFrame]:
    """Rank suffixes by prefix doubling. Level k has the ``ranks`` so far for sequences with ``span`` > 2^(k-1).

    ``ahead`` holds the suffix's own rank, followed by the ranks at offsets 2^k, 2 * 2^k, and so on.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    level = symbols.withColumn(
        "sequence", col("position") - row_number().over(doc_window)
    ).select(
        "doc_id",
        "position",
        count("*").over(sequence_window).alias("span"),
        (F.max("position").over(sequence_window) - col("position") + 1).alias("length"),
        col("symbol").alias("rank"),
        array("symbol").alias("ranks"),
    )

    def get_rank_at(offset: int) -> Column:
        return when(
            col("length") > offset, lead("rank", offset).over(doc_window)
        ).otherwise(_END_SENTINEL)

    levels: list[DataFrame] = []
    max_span = None
    while True:
        width, steps = 2 ** len(levels), (
            2 if len(levels) % _BITS_PER_STEP else 2**_BITS_PER_STEP - 1
        )
        lookahead = array(
            "rank", *(get_rank_at(step * width) for step in range(1, steps))
        )
        levels.append(materialize(level.withColumn("ahead", lookahead)))
        max_span = max_span or levels[0].agg(F.max("span")).first()[0] or 1
        if max_span <= width:
            return levels
        unfinished = (
            levels[-1]
            .filter(col("span") > width)
            .withColumn("further", col("ahead")[1])
        )
        pairs = (
            unfinished.select("rank", "further").distinct().orderBy("rank", "further")
        )
        ranked_pairs = materialize(
            pairs.withColumn("doubled", monotonically_increasing_id())
        )
        ranks = when(
            col("length") > width, array_append("ranks", col("doubled"))
        ).otherwise(col("ranks"))
        level = unfinished.join(ranked_pairs, ["rank", "further"]).select(
            "doc_id",
            "position",
            "span",
            "length",
            col("doubled").alias("rank"),
            ranks.alias("ranks"),
        )


def _with_lcp(entries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add the ``lcp`` and ``previous`` columns.

    Adjacent entries whose ranks match on s levels have an LCP of at least 2^(s-1) and less than 2^s.
    The lower levels then resolve the remaining bits, most significant first.
    """
    paired = with_previous(
        entries, ["head"], ["order"], struct("ranks", "length", "first"), ["before"]
    )
    n_matching_levels = size(
        F.filter("ranks", lambda rank, k: rank == get("before.ranks", k))
    )
    paired = materialize(
        paired.select(
            *entries.columns,
            col("before.first").alias("previous"),
            floor(F.pow(lit(2), n_matching_levels - 1)).cast("int").alias("lcp"),
            least("length", "before.length").alias("limit"),
        )
    )
    needs_refinement = (col("lcp") > 1) & (col("lcp") < col("limit"))
    max_lcp = paired.filter(needs_refinement).agg(F.max("lcp")).first()[0] or 1
    refined = paired.filter(needs_refinement).select(
        "order", "first", "previous", "lcp", "limit"
    )
    for k in reversed(range(0, max_lcp.bit_length() - 1, _BITS_PER_STEP)):
        for side in ("first", "previous"):
            ranks = levels[k].select(
                "doc_id", "position", col("ahead").alias(f"after_{side}")
            )
            join_keys = {
                "doc_id": col(f"{side}.doc_id"),
                "position": col(f"{side}.position") + col("lcp"),
            }
            refined = refined.withColumns(join_keys).join(
                ranks, list(join_keys), "left"
            )
        ranks_match = zip_with(
            "after_first", "after_previous", lambda left, right: left == right
        )
        steps = when(
            col("lcp") < col("limit"),
            array_position(array_append(ranks_match, False), False) - 1,
        )
        lcp = col("lcp") + 2**k * steps.otherwise(0).cast("int")
        refined = refined.select(
            "order", "first", "previous", lcp.alias("lcp"), "limit"
        )
    exact_lcp = refined.select("order", col("lcp").alias("exact"))
    return (
        paired.join(exact_lcp, "order", "left")
        .withColumn("lcp", coalesce("exact", "lcp"))
        .drop("exact", "limit")
    )

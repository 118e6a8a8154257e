"""Exact Jaccard similarity self-join on word shingles, returned as connected components of documents.

Identical shingle sets are deduplicated to one representative document. Two representatives can match only
if they share one of their ``prefix_signatures``, and every match is verified against the shingle sets.

Near-duplicates share signatures, so comparing all their pairs would be quadratic. Instead, the documents
in a signature's posting list (``holders``) are first compared with a single pivot from that list. A signature
is resolved once all its documents are in one component. For the remaining signatures, every cross-component
pair is verified, so the components are the same as those of the full join.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from cardsift.llm.corpus import (
    stored_result,
    select_unique_texts,
    deduplicate_documents,
)
from cardsift.llm.prefix_signatures import JaccardThreshold
from cardsift.llm.shingle_sets import build_shingle_sets
from cardsift.operators.rings import with_connected_components
from cardsift.sources.scratch import materialize

# Posting lists are split into tiles of about this many rows to distribute comparisons across tasks.
_TILE_ROWS = 256
# Try new pivots while unresolved pairs per posting exceed this and the last round at least halved the pair count.
_PAIRS_PER_POSTING = 32


@stored_result
def similar_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its component).

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, with A-Z lowercased.
    A shorter document forms a single shingle. Two documents are connected if their Jaccard similarity is
    greater than or equal to ``min_percent`` percent. Texts that are null or have no words never match.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    shingle_sets = materialize(
        build_shingle_sets(
            select_unique_texts(docs), shingle_words, JaccardThreshold(min_percent)
        )
    )
    candidates = shingle_sets.filter(col("digest").isNotNull())
    representatives = materialize(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    postings = materialize(
        candidates.join(representatives, "doc_id", "semi").select(
            "doc_id", "size", inline(arrays_zip("signature", "largest_partner"))
        )
    )
    labelled = _ComponentBuilder(shingle_sets, representatives, min_percent).components(
        postings
    )

    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    component_by_digest = labelled.join(component_ids, "component").select(
        "digest", "component_id"
    )
    singletons = shingle_sets.filter(col("digest").isNull()).withColumn(
        "component_id", col("doc_id")
    )
    grouped = candidates.join(component_by_digest, "digest").unionByName(singletons)
    return grouped.select("doc_id", col("size").alias("n_shingles"), "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the document with the lowest id from each ``similar_groups`` component, unchanged."""
    docs = deduplicate_documents(docs)
    duplicates = similar_groups(docs, shingle_words, min_percent).filter(
        "doc_id != component_id"
    )
    return docs.join(duplicates.select("doc_id").hint("shuffle_hash"), "doc_id", "anti")


class _ComponentBuilder:
    """Builds connected components by accumulating verified edges between representative documents."""

    def __init__(
        self, shingle_sets: DataFrame, representatives: DataFrame, min_percent: int
    ):
        self._sets = shingle_sets.filter(col("shared").isNotNull())
        self._representatives = representatives
        self._min_percent = min_percent
        self._tested = shingle_sets.selectExpr(
            "doc_id AS a", "doc_id AS b", "true AS linked"
        ).limit(0)
        self._labelled = representatives.withColumn("component", col("doc_id"))

    def components(self, holders: DataFrame) -> DataFrame:
        """Return the representatives labelled with their ``component``."""
        holders = holders.withColumn("component", col("doc_id"))
        prev_unresolved_pairs = float("inf")
        for iteration in count():
            self._verify(_pivot_pairs(holders, iteration))
            holders, n_postings = _find_unresolved_postings(holders, self._labelled)
            if not (
                unresolved_pairs := holders.filter("NOT in_main")
                .agg(F.sum("holders"))
                .first()[0]
            ):
                return self._labelled
            if (
                unresolved_pairs <= _PAIRS_PER_POSTING * n_postings
                or 2 * unresolved_pairs > prev_unresolved_pairs
            ):
                break
            prev_unresolved_pairs = unresolved_pairs
        self._verify(_pairs_across_components(holders))
        return self._labelled

    def _verify(self, pairs: DataFrame) -> None:
        """Check untested pairs against the Jaccard threshold and merge the components of those that match."""
        ordered = pairs.selectExpr(
            "least(one.doc_id, other.doc_id) AS a",
            "greatest(one.doc_id, other.doc_id) AS b",
        )
        untested = ordered.distinct().join(self._tested, ["a", "b"], "anti")
        for side in "ab":
            untested = untested.join(
                self._sets.selectExpr(
                    f"doc_id AS {side}", f"struct(size, shared) AS set_{side}"
                ),
                side,
            )
        overlap = size(array_intersect("set_a.shared", "set_b.shared")).cast("long")
        is_match = (100 + self._min_percent) * overlap >= self._min_percent * (
            col("set_a.size") + col("set_b.size")
        )
        verified = materialize(untested.select("a", "b", is_match.alias("linked")))
        self._tested = self._tested.union(verified)
        if not verified.filter("linked").isEmpty():
            self._labelled = materialize(
                with_connected_components(
                    self._representatives, "doc_id", self._tested.filter("linked")
                )
            )


def _posting_struct() -> Column:
    return struct("doc_id", "size", "largest_partner", "component")


def _is_candidate_pair() -> Column:
    return expr(
        "one.component != other.component AND one.size <= other.largest_partner AND other.size <= one.largest_partner"
    )


def _pivot_pairs(holders: DataFrame, iteration: int) -> DataFrame:
    """Pair postings with their signature's pivot: initially the one with the fewest rarer shingles, then by hash."""
    priority = col("size") / col("largest_partner") if iteration == 0 else lit(0)
    pivot = F.min(
        struct(
            priority,
            xxhash64(lit(iteration), "doc_id"),
            _posting_struct().alias("holder"),
        )
    )["holder"]
    pivots = holders.groupBy("signature").agg(
        pivot.alias("other"), F.count("*").alias("holders")
    )
    shared_pivots = materialize(
        pivots.filter("holders > 1").select("signature", "other")
    )
    return (
        holders.select("signature", _posting_struct().alias("one"))
        .join(shared_pivots, "signature")
        .filter(_is_candidate_pair())
    )


def _find_unresolved_postings(
    holders: DataFrame, labelled: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return postings that may still match another component, and the posting count of multi-component signatures.

    Each row includes its signature's posting count (``holders``) and whether it belongs to that signature's
    largest component (``in_main``). Size filtering prunes most postings outside that component, and postings
    inside it must be size-compatible with one of those that remain.
    """
    columns = ["signature", "doc_id", "size", "largest_partner"]
    holders = holders.select(columns).join(
        labelled.select("doc_id", "component"), "doc_id"
    )
    size_bounds = [
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    ]
    unresolved_signatures = materialize(
        holders.groupBy("signature", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
        )
        .groupBy("signature")
        .agg(
            F.sum("n").alias("holders"),
            F.max("n").alias("most"),
            max_by("component", "n").alias("main"),
            *size_bounds,
        )
        .filter("most < holders")
    )

    def filter_by_size(bounds: DataFrame, in_main: bool) -> DataFrame:
        return (
            holders.join(bounds, "signature")
            .filter((col("component") == col("main")) == in_main)
            .filter("smallest <= largest_partner AND size <= largest")
            .select(
                *columns, "component", "main", "holders", lit(in_main).alias("in_main")
            )
        )

    non_main_postings = materialize(
        filter_by_size(unresolved_signatures, in_main=False)
    )
    main_postings = materialize(
        filter_by_size(
            materialize(
                non_main_postings.groupBy("signature", "main", "holders").agg(
                    *size_bounds
                )
            ),
            True,
        )
    )
    return (
        non_main_postings.union(main_postings),
        unresolved_signatures.agg(F.sum("holders")).first()[0],
    )


def _pairs_across_components(holders: DataFrame) -> DataFrame:
    """Generate cross-component candidate pairs per signature without self-joining the main component."""
    n_tiles = ceil(col("holders") / _TILE_ROWS)
    tiled_postings = holders.select(
        "signature",
        pmod(xxhash64("doc_id"), n_tiles).alias("tile"),
        _posting_struct().alias("other"),
        "in_main",
    )
    non_main_postings = holders.filter(~col("in_main")).select(
        "signature",
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        _posting_struct().alias("one"),
    )
    is_canonical_pair = expr("in_main OR one.doc_id < other.doc_id")
    return non_main_postings.join(tiled_postings, ["signature", "tile"]).filter(
        _is_candidate_pair() & is_canonical_pair
    )

"""Fraud ring detection: connected components of cards defrauded at the same merchant on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    xxhash64,
)

from cardsift.functions import clock
from cardsift.operators.lookup import Lookup, lookup
from cardsift.operators.staging import card_timeline
from cardsift.sources.scratch import materialize

# A star graph contracts in two iterations with a fixed hash; path graphs need periodic reseeding.
_STEPS_PER_HASH = 3


def fraud_rings(staged: DataFrame) -> DataFrame:
    """Return each defrauded card's ring, identified by its lowest card id, with card and ring fraud counts."""
    frauds = materialize(
        card_timeline(staged)
        .filter((col("is_fraud") == 1) & (col("merchant_name") != ""))
        .select(
            "customer_id",
            "transaction_id",
            "merchant_name",
            clock.to_date("transaction_timestamp").alias("day"),
        )
    )
    # Link each card to the lowest card id per merchant and day, which connects them without generating all pairs.
    join_keys = ["merchant_name", "day"]
    hubs = frauds.groupBy(join_keys).agg(F.min("customer_id").alias("b"))
    edges = lookup(frauds, hubs, join_keys).select(col("customer_id").alias("a"), "b")

    cards = frauds.groupBy("customer_id").agg(
        count_distinct("transaction_id").alias("card_frauds")
    )
    members = materialize(with_connected_components(cards, "customer_id", edges))
    rings = members.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("card_frauds").alias("ring_frauds"),
    )
    return lookup(members, rings, ["component"]).select(
        "customer_id", "ring_id", "ring_size", "card_frauds", "ring_frauds"
    )


def with_connected_components(
    nodes: DataFrame, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, an id shared by all nodes connected through ``edges`` (columns ``a`` and ``b``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is merged into the member
    of its neighbourhood with the lowest hash, and self-loops are dropped. Each iteration shrinks the
    graph by a constant factor, so even a long path takes a logarithmic number of iterations.
    """
    mappings: list[Lookup] = []
    while not (edges := _deduplicate_edges(edges)).isEmpty():
        neighbourhoods = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (component, neighbour)"
        )
        representative = min_by(
            "neighbour", xxhash64(lit(len(mappings) // _STEPS_PER_HASH), "neighbour")
        )
        mapping = Lookup(
            neighbourhoods.groupBy("component").agg(representative.alias("target")),
            ["component"],
        )
        mappings.append(mapping)
        # Remap each endpoint in turn. The second join samples the materialized edges to detect hot keys.
        a_remapped = mapping.join(edges.selectExpr("a AS component", "b")).selectExpr(
            "target AS a", "b AS component"
        )
        edges = mapping.join(
            a_remapped, keys_like=edges.selectExpr("b AS component")
        ).selectExpr("a", "target AS b")

    # Compose the mappings in reverse, smallest first, so that the nodes are joined only once.
    labelled_df = nodes.withColumn("component", col(id_col))
    if not mappings:
        return labelled_df
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        remapped_df = final_mapping.join(
            mapping.table.selectExpr("component AS origin", "target AS component")
        )
        composed_df = remapped_df.selectExpr(
            "origin AS component", "coalesce(target, component) AS target"
        )
        # The result has one row per row of ``mapping``, whose size is already known.
        final_mapping = Lookup(composed_df, ["component"], known_small=mapping.is_small)
    joined_df = labelled_df.join(final_mapping.table, "component", "left")
    return joined_df.select(
        *nodes.columns, coalesce("target", "component").alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct undirected edges, excluding self-loops."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )

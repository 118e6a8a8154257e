"""Model explainability: per-transaction feature contributions and global feature importances."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from cardsift.models.classifier import FraudModel
from cardsift.models.feature_sets import CATEGORY, LABEL
from cardsift.operators.profiles import mode_from_counts
from cardsift.operators.quantiles import describe
from cardsift.schemas import BOOLEAN, DOUBLE, INT, STRING, build_schema
from cardsift.sources.tables import from_records

_COALITIONS_SCHEMA = build_schema(_own=ArrayType(BOOLEAN), _credit=ArrayType(DOUBLE))


def rank_feature_importances(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Return one row per feature, ranked by descending importance."""
    ranking = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    records = [
        {"feature": name, "importance": importance, "importance_rank": rank}
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]
    return from_records(
        spark,
        records,
        build_schema(feature=STRING, importance=DOUBLE, importance_rank=INT),
    )


def compute_reference_inputs(
    train_df: DataFrame, inputs: list[str]
) -> dict[str, Column]:
    """Compute reference values from legitimate transactions: numeric medians and the most frequent category."""
    legit_df = train_df.filter(col(LABEL) == 0)
    numeric_df = legit_df.select(
        [col(name).cast("double") for name in inputs if name != CATEGORY]
    )
    unpivoted_df = numeric_df.unpivot([], numeric_df.columns, "input", "value")
    reference = dict(
        describe(unpivoted_df, ["input"], "value", {"median": 0.5})
        .select("input", "median")
        .collect()
    )
    if CATEGORY in inputs:
        reference[CATEGORY] = (
            legit_df.groupBy(CATEGORY)
            .count()
            .agg(mode_from_counts(CATEGORY, "count"))
            .first()[0]
        )
    return {name: lit(reference.get(name)) for name in inputs}


def contributions(
    model: FraudModel,
    df: DataFrame,
    reference: dict[str, Column],
    num_permutations: int = 6,
) -> DataFrame:
    """Add ``contributions`` to each distinct row: the probability attributed to each of ``model.inputs``.

    These are sampled Shapley values (Strumbelj and Kononenko, 2014). Reference values are replaced with
    the row's values one feature at a time, over several permutations, and each feature gets its mean
    marginal contribution. Contributions sum to the row's probability minus the reference probability.
    """
    # Bounded size: at most one row per permutation and feature, plus the empty and full coalitions.
    coalitions_df = from_records(
        df.sparkSession,
        _build_coalitions(len(model.inputs), num_permutations),
        _COALITIONS_SCHEMA,
    )
    coalitions_array = coalitions_df.agg(
        collect_list(struct(coalitions_df.columns))
    ).scalar()
    masked_features = {
        name: when(
            col("_own")[index],
            col(name) if name == CATEGORY else col(name).cast("double"),
        )
        .otherwise(reference[name])
        .alias(name)
        for index, name in enumerate(model.inputs)
    }
    masked_df = (
        df.distinct()
        .withColumn("_blends", coalitions_array)
        .select("*", inline("_blends"))
        .select(struct(df.columns).alias("_row"), "_credit", *masked_features.values())
    )
    shapley_values = [
        F.sum(col("_credit")[index] * col("fraud_probability"))
        for index in range(len(masked_features))
    ]
    contributions_df = (
        model.score(masked_df)
        .groupBy("_row")
        .agg(array(shapley_values).alias("contributions"))
    )
    return contributions_df.select("_row.*", "contributions")


def top_reasons(
    model: FraudModel,
    contributions_df: DataFrame,
    keep_cols: list[str],
    max_reasons: int = 3,
) -> DataFrame:
    """Return the top contributing features and their values for each row of the ``contributions`` output.

    Only positive contributions count, so a row may have fewer than ``max_reasons``.
    """
    entries = [
        struct(
            # Round so that floating-point summation order cannot reorder tied contributions.
            (-F.round(col("contributions")[index], 10)).alias("decrease"),
            lit(name).alias("feature"),
            col(name).cast("string").alias("value"),
        )
        for index, name in enumerate(model.inputs)
    ]
    positive_contributions = F.filter(
        array(entries), lambda entry: entry["decrease"] < 0
    )
    top_contributions = F.slice(sort_array(positive_contributions), 1, max_reasons)
    return contributions_df.select(
        *keep_cols, posexplode(top_contributions).alias("position", "reason")
    ).select(
        *keep_cols,
        (col("position") + 1).alias("reason_rank"),
        "reason.feature",
        col("reason.value").alias("feature_value"),
        (-col("reason.decrease")).alias("contribution"),
    )


def _build_coalitions(num_features: int, num_permutations: int) -> list[dict]:
    """Build the coalitions to score, each with a feature mask and its weight in every feature's Shapley value."""
    rng = random.Random(0)
    sampled = [
        rng.sample(range(num_features), num_features)
        for _ in range(max(1, num_permutations // 2))
    ]
    # Antithetic sampling: adding each permutation's reverse cancels most of the variance due to feature position.
    permutations = sampled + [permutation[::-1] for permutation in sampled]
    coalition_weights: dict[frozenset[int], np.ndarray] = defaultdict(
        lambda: np.zeros(num_features)
    )
    for permutation in permutations:
        for step, feature_index in enumerate(permutation):
            coalition_weights[frozenset(permutation[:step])][feature_index] -= 1 / len(
                permutations
            )
            coalition_weights[frozenset(permutation[: step + 1])][
                feature_index
            ] += 1 / len(permutations)
    return [
        {
            "_own": [i in coalition for i in range(num_features)],
            "_credit": weights.tolist(),
        }
        for coalition, weights in coalition_weights.items()
    ]

"""L2-regularized logistic regression for a small number of terms, solved to full convergence.

Newton's method needs fewer than ten passes over the data where Spark ML's L-BFGS needs dozens for
the same precision. It can also regularize the intercept and fit many groups in the same passes. Each
pass is one aggregation that returns a gradient and a Hessian per group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from cardsift.functions.metrics import is_binary
from cardsift.models.feature_sets import LABEL
from cardsift.models.scaling import fit_scales, standardize_inputs
from cardsift.operators.evaluation import labelled_scores
from cardsift.schemas import DOUBLE, STRING, build_schema
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import from_records

MAX_ITERATIONS = 200
# Convergence is quadratic: after a step this small, the error is about its square.
CONVERGENCE_TOLERANCE = 1e-6
# Probabilities are clipped this far from 0 and 1, where the log odds are infinite.
PROBABILITY_EPSILON = 0.000001


def fit_balanced_logistic(
    train_df: DataFrame, inputs: Sequence[str], l2_penalty: float = 0.01
) -> DataFrame:
    """Fit an interpretable fraud model and return a ``weight`` for each standardized feature and the 'intercept'.

    Minimizes half the mean log loss of each class plus ``l2_penalty``/2 times the squared feature
    weights. Returns an empty DataFrame unless both classes are present.
    """
    labelled_df = materialize(train_df.filter(is_binary(LABEL)).select(*inputs, LABEL))
    class_counts = dict(labelled_df.groupBy(LABEL).count().collect())
    records = []
    if len(class_counts) == 2:
        terms = {
            **standardize_inputs(fit_scales(labelled_df, inputs)),
            "intercept": lit(1.0),
        }
        weights = fit_logistic(
            labelled_df,
            group=lit("all"),
            terms=list(terms.values()),
            penalties=[l2_penalty] * len(inputs) + [0.0],
            positives=col(LABEL) / (2 * class_counts[1]),
            negatives=(1 - col(LABEL)) / (2 * class_counts[0]),
        )
        records = [
            {"term": term, "weight": weight}
            for term, weight in zip(terms, weights["all"])
        ]
    return from_records(
        train_df.sparkSession, records, build_schema(term=STRING, weight=DOUBLE)
    )


def recalibrate(scores_df: DataFrame) -> DataFrame:
    """Fit a calibration ``slope`` and ``intercept`` on each model's log odds (Platt scaling).

    An L2 penalty of half their squares is added to the total log loss, so they stay finite even with a single class.
    """
    clipped = least(
        greatest("fraud_probability", lit(PROBABILITY_EPSILON)),
        lit(1 - PROBABILITY_EPSILON),
    )
    counts_df = materialize(
        labelled_scores(scores_df)
        .groupBy("model_name", log(clipped / (1 - clipped)).alias("log_odds"))
        .agg(
            F.sum("actual_fraud").alias("frauds"),
            F.sum(1 - col("actual_fraud")).alias("honest"),
        )
    )
    model_name, log_odds, fraud_count, legit_count = map(col, counts_df.columns)
    weights = fit_logistic(
        counts_df,
        model_name,
        [log_odds, lit(1.0)],
        [1.0, 1.0],
        fraud_count,
        legit_count,
    )

    slope, intercept = (
        _lookup_group_weights(model_name, weights)[index] for index in (0, 1)
    )
    row_count = F.sum(fraud_count + legit_count)
    return counts_df.groupBy(model_name).agg(
        row_count.alias("row_count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (F.sum(_log_loss(log_odds, fraud_count, legit_count)) / row_count).alias(
            "log_loss_before"
        ),
        (
            F.sum(_log_loss(slope * log_odds + intercept, fraud_count, legit_count))
            / row_count
        ).alias("log_loss_after"),
    )


def fit_logistic(
    df: DataFrame,
    group: Column,
    terms: Sequence[Column],
    penalties: Sequence[float],
    positives: Column,
    negatives: Column,
) -> dict[str, list[float]]:
    """Fit per-group weights that minimize the log loss plus half of each penalty times its squared weight.

    ``positives`` and ``negatives`` are a row's sample weights for class 1 and class 0. Each group is a model,
    so group cardinality is low. Every iteration rescans ``df``, so it should be materialized.
    """
    num_terms = len(terms)
    aliased_terms = [term.alias(f"x{i}") for i, term in enumerate(terms)]
    design_df = df.select(
        group.alias("name"),
        positives.alias("yes"),
        negatives.alias("no"),
        *aliased_terms,
    )

    upper_indices = np.triu_indices(num_terms)
    margin = expr(" + ".join(f"weights[{i}] * x{i}" for i in range(num_terms)))
    probability = 1 / (1 + exp(-col("margin")))
    agg_exprs = [
        F.sum(_log_loss(col("margin"), col("yes"), col("no"))).alias("loss"),
        array(
            [expr(f"sum(((yes + no) * chance - yes) * x{i})") for i in range(num_terms)]
        ).alias("gradient"),
        array(
            [
                expr(f"sum((yes + no) * chance * (1 - chance) * x{i} * x{j})")
                for i, j in zip(*upper_indices)
            ]
        ),
    ]

    solvers: dict[str, _NewtonSolver] = {}
    for _ in range(MAX_ITERATIONS):
        trial_weights = {
            name: solver.trial.tolist() for name, solver in solvers.items()
        }
        weights = coalesce(
            _lookup_group_weights(col("name"), trial_weights), lit([0.0] * num_terms)
        )
        scored_df = (
            design_df.withColumn("weights", weights)
            .withColumn("margin", margin)
            .withColumn("chance", probability)
        )
        for name, loss, gradient, hessian_upper in (
            scored_df.groupBy("name").agg(*agg_exprs).collect()
        ):
            hessian = np.zeros((num_terms, num_terms))
            hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
            solver = solvers.setdefault(
                name, _NewtonSolver(np.array(penalties), np.zeros(num_terms))
            )
            solver.advance(loss, np.array(gradient), hessian)
        if all(solver.done for solver in solvers.values()):
            return {name: solver.trial.tolist() for name, solver in solvers.items()}
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} passes"
    )


@dataclass
class _NewtonSolver:
    """Newton solver for one group. Backtracks by halving any step that increases the objective."""

    penalties: np.ndarray
    trial: np.ndarray
    best: np.ndarray | None = None
    best_objective: float = np.inf
    done: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        if self.done:
            return
        objective = loss + self.penalties @ self.trial**2 / 2
        # Tolerate floating-point summation error, which exceeds the true change near the minimum.
        if objective > self.best_objective * (1 + 1e-9):
            self.trial = (self.trial + self.best) / 2
            return
        self.best, self.best_objective = self.trial, objective
        step = np.linalg.solve(
            hessian + np.diag(self.penalties), gradient + self.penalties * self.trial
        )
        self.trial = self.trial - step
        self.done = bool(np.abs(step).max() < CONVERGENCE_TOLERANCE)


def _lookup_group_weights(group: Column, weights: Mapping[str, list[float]]) -> Column:
    weights_map = create_map([lit(item) for item in chain(*weights.items())])
    return weights_map.cast("map<string, array<double>>")[group]


def _log_loss(margin: Column, positives: Column, negatives: Column) -> Column:
    """Compute the weighted log loss in a numerically stable form that avoids overflow in ``exp``."""
    log_term = log1p(exp(-F.abs(margin)))
    zero = lit(0.0)
    return positives * (log_term + greatest(-margin, zero)) + negatives * (
        log_term + greatest(margin, zero)
    )

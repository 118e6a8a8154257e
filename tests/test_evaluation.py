"""Test evaluation metrics against known values and brute-force reference implementations."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from cardsift import schemas
from cardsift.functions.metrics import CONFUSION_CELLS
from cardsift.models import logistic
from cardsift.models.registry import ModelRegistry
from cardsift.operators import comparison, detection, evaluation, monitoring, ranking
from cardsift.operators.compromise import compromised_merchants
from cardsift.operators.quantiles import describe
from cardsift.plans.evaluation import evaluate_and_register
from cardsift.sources.tables import from_records
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    collect_by_key,
    compute_pairwise_auc,
    make_payment,
    make_scored_df,
    make_staged_df,
    values,
    verdict,
)

INVALID_PREDICTIONS = [
    verdict("odd", 0.9, None),
    verdict("odd", 0.9, 2),
    verdict("odd", None, 1),
]


def make_predictions_from_confusion_matrix(*counts: int, **overrides) -> list[dict]:
    """Build prediction records with the given TP, FP, FN and TN counts."""
    return [
        verdict("t", 0.9 if predicted else 0.1, actual, **overrides)
        for (actual, predicted), count in zip(CONFUSION_CELLS.values(), counts)
        for _ in range(count)
    ]


def generate_noisy_scores(
    size: int, seed: int, digits: int = 2, **overrides
) -> list[dict]:
    rng = random.Random(seed)
    probs = [rng.random() ** 3 for _ in range(size)]
    return [
        verdict(f"t{n}", round(p, digits), int(rng.random() < p / 2), **overrides)
        for n, p in enumerate(probs)
    ]


def make_candidate_scores_df(spark, predictions: list[dict]):
    return from_records(
        spark,
        [{"model_name": "odd", **row} for row in predictions],
        schemas.CANDIDATE_SCORES,
    )


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [
        ((10, 0, 0, 90), (1.0, 1.0, 1.0, 1.0, 1.0, "High", "High")),
        ((0, 3, 2, 15), (0.0, 0.0, 0.0, 0.75, 0.8333, "Low", "Low")),
        ((0, 0, 0, 0), (0.0, 0.0, 0.0, 0.0, 0.0, "Low", "Low")),
        ((12, 3, 12, 33), (0.8, 0.5, 0.6154, 0.75, 0.9167, "Moderate", "Low")),
    ],
)
def test_evaluation_report_for_known_confusion_matrices(spark, matrix, expected):
    report_df = evaluation.evaluation_report(
        make_scored_df(
            spark, make_predictions_from_confusion_matrix(*matrix) + INVALID_PREDICTIONS
        )
    )
    assert values(report_df) == [(*matrix, *expected)]


def test_null_category_is_distinct_from_total_row(spark):
    rows = (
        make_predictions_from_confusion_matrix(1, 1, 0, 0)
        + make_predictions_from_confusion_matrix(0, 0, 1, 0, merchant_category=None)
        + INVALID_PREDICTIONS
    )
    assert values(
        evaluation.metrics_with_total(make_scored_df(spark, rows), "merchant_category")
    ) == [
        (False, None, 0, 0, 1, 0, 0, None, 0.0, None, 0.0, None),
        (False, "grocery", 1, 1, 0, 0, 3, 0.5, 1.0, 0.6667, 0.5, 0.0),
        (True, None, 1, 1, 1, 0, 3, 0.5, 0.5, 0.5, 0.3333, 0.0),
    ]


def test_sweep_thresholds_are_inclusive_and_ties_select_lowest(spark):
    sweep_df = evaluation.threshold_sweep(
        make_scored_df(
            spark, [verdict("a", 0.7, 1), verdict("b", 0.3), *INVALID_PREDICTIONS]
        )
    )
    rows = sorted(sweep_df.collect())
    assert [row.predictions_flagged for row in rows] == [2, 2, 2, 1, 1, 1, 1, 0, 0]
    assert [row.threshold for row in rows if row.is_best] == [0.4]
    assert values(
        evaluation.threshold_sweep(make_scored_df(spark, [])).filter("is_best"),
        "threshold",
    ) == [(0.1,)]


def test_ranking_quality_with_ties_and_missing_class(spark, oversized):
    rows = generate_noisy_scores(500, seed=1, model_name="mixed")
    scores_df = make_candidate_scores_df(
        spark,
        [*rows, verdict("t", 0.2, 0, model_name="no fraud"), *INVALID_PREDICTIONS],
    )
    pairs = [(row["actual_fraud"], row["fraud_probability"]) for row in rows]
    precisions = [
        np.mean([other_label for other_label, q in pairs if q >= p])
        for label, p in pairs
        if label
    ]
    assert_same_rows(
        values(
            ranking.ranking_quality(scores_df, ["model_name"]),
            "model_name",
            "auc_roc",
            "average_precision",
        ),
        [
            ("mixed", compute_pairwise_auc(pairs), float(np.mean(precisions))),
            ("no fraud", None, None),
        ],
    )


def test_auc_is_computed_independently_per_feature(spark):
    rng = random.Random(2)
    rows = [
        {
            "is_fraud": label,
            "size": rng.choice([None, rng.gauss(label, 1)]),
            "flag": rng.random() > 0.3 + label / 2,
        }
        for label in [0] * 200 + [1] * 40 + [2]
    ]
    schema = schemas.build_schema(
        is_fraud=schemas.INT, size=schemas.DOUBLE, flag=schemas.BOOLEAN
    )
    expected = [
        (
            name,
            compute_pairwise_auc(
                (row["is_fraud"], float(row[name]))
                for row in rows
                if row[name] is not None
            ),
        )
        for name in ("size", "flag")
    ]
    result_df = monitoring.single_input_auc(
        from_records(spark, rows, schema), ["size", "flag"]
    )
    assert_same_rows(values(result_df, "feature", "auc_roc"), expected)


def test_exact_percentiles_for_split_skewed_group(spark, oversized):
    rows = [
        *generate_noisy_scores(600, seed=2),
        *[verdict("tie", 0.25)] * 300,
        verdict("t", None, None),
    ]
    stats_df = describe(
        make_scored_df(spark, rows), ["actual_fraud"], "fraud_probability", {"p": 0.37}
    )
    stats_by_label = collect_by_key(stats_df, "actual_fraud")
    for label in (0, 1):
        probs = [
            row["fraud_probability"] for row in rows if row["actual_fraud"] == label
        ]
        expected = (
            np.mean(probs),
            np.std(probs, ddof=1),
            min(probs),
            max(probs),
            np.quantile(probs, 0.37),
        )
        assert stats_by_label[label][3:] == pytest.approx(expected)
    assert tuple(stats_by_label[None]) == (None, 0, 1, None, None, None, None, None)


def test_approximate_quantiles_are_within_rank_error(spark):
    rows = generate_noisy_scores(30_000, seed=3, digits=6, model_name="model")
    scores_df = make_candidate_scores_df(spark, rows + INVALID_PREDICTIONS).repartition(
        4
    )
    groups = evaluation.approximate_probability_quantiles(
        scores_df, ["model_name"]
    ).collect()
    assert len(groups) == 2
    for group in groups:
        probs = np.array(
            [
                row["fraud_probability"]
                for row in rows
                if row["actual_fraud"] == group.actual_fraud
            ]
        )
        assert (group.row_count, group.min_prob, group.max_prob) == (
            len(probs),
            probs.min(),
            probs.max(),
        )
        for p, estimate in {
            0.25: group.q1,
            0.5: group.median_prob,
            0.75: group.q3,
            0.99: group.p99,
        }.items():
            assert (
                (probs < estimate).mean() - 0.001
                <= p
                <= (probs <= estimate).mean() + 0.001
            )


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    january = [
        make_payment(
            f"t{n}", datetime(2020, 1, 31), cc_num=n % 25_000, merchant=str(n % 7)
        )
        for n in range(50_000)
    ]
    february = [
        make_payment("", datetime(2020, 2, 1), cc_num=-1, merchant=""),
        make_payment("t0", datetime(2020, 2, 1), cc_num=None, merchant=None),
        make_payment("undated", None, cc_num=-2),
    ]
    staged_df = make_staged_df(spark, january + february)
    estimates = values(monitoring.monthly_cardinalities(staged_df).drop("row_count"))
    assert estimates[0][1:] == pytest.approx((50_000, 25_000, 7, 25_000), rel=0.03)
    assert estimates[1][1:] == pytest.approx((2, 1, 1, 25_001), rel=0.03)
    assert (
        values(
            monitoring.monthly_cardinalities(
                staged_df.union(staged_df).repartition(5)
            ).drop("row_count")
        )
        == estimates
    )


def test_bootstrap_interval_matches_row_level_resampling(spark):
    rows = make_predictions_from_confusion_matrix(60, 25, 15, 400, model_name="model")
    scores_df = make_candidate_scores_df(
        spark,
        rows
        + make_predictions_from_confusion_matrix(0, 0, 0, 3, model_name="quiet")
        + INVALID_PREDICTIONS,
    )
    actual, predicted = (
        np.array([row[name] for row in rows])
        for name in ("actual_fraud", "predicted_fraud")
    )
    indices = np.random.default_rng(0).integers(len(rows), size=(10_000, len(rows)))
    bootstrap_f1 = (
        2
        * (actual * predicted)[indices].sum(axis=1)
        / (actual + predicted)[indices].sum(axis=1)
    )

    intervals = collect_by_key(comparison.f1_intervals(scores_df), "model_name")
    assert intervals["model"][1:] == pytest.approx(
        (500, 0.75, *np.quantile(bootstrap_f1, [0.025, 0.975])), abs=0.005
    )
    assert intervals["quiet"][1:] == (3, 0.0, 0.0, 0.0)
    assert (
        collect_by_key(comparison.f1_intervals(scores_df.repartition(3)), "model_name")
        == intervals
    )


def test_model_ties_are_broken_by_preference_order(spark):
    rows = [
        row
        for name in ("a", "rich", "simple")
        for row in make_predictions_from_confusion_matrix(2, 1, 1, 5, model_name=name)
    ]
    comparison_df = comparison.compare_models(
        make_candidate_scores_df(spark, rows), ["simple", "rich"]
    )
    assert values(
        comparison_df.filter("best_f1 OR best_recall"), "model_name", "best_threshold"
    ) == [("simple", 0.2)]


def test_recalibration_minimizes_regularized_log_loss(spark):
    rows_by_model = {
        "model": generate_noisy_scores(800, seed=4),
        "one class": [verdict("t", p) for p in (0.0, 0.3, 1.0)],
    }
    predictions = [
        {**row, "model_name": name}
        for name, rows in rows_by_model.items()
        for row in rows
    ]
    scores_df = make_candidate_scores_df(spark, predictions + INVALID_PREDICTIONS)
    fits = collect_by_key(logistic.recalibrate(scores_df), "model_name")
    assert set(fits) == set(rows_by_model)
    for name, rows in rows_by_model.items():
        p = np.clip([row["fraud_probability"] for row in rows], 1e-6, 1 - 1e-6)
        labels, log_odds, fit = (
            np.array([row["actual_fraud"] for row in rows]),
            np.log(p / (1 - p)),
            fits[name],
        )
        q = 1 / (1 + np.exp(-(fit.slope * log_odds + fit.intercept)))
        gradient = [
            (q - labels) @ log_odds + fit.slope,
            (q - labels).sum() + fit.intercept,
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-7)
        losses = [
            -np.log(np.where(labels == 1, probs, 1 - probs)).mean() for probs in (p, q)
        ]
        assert [fit.log_loss_before, fit.log_loss_after] == pytest.approx(losses)


def test_evaluation_appends_one_registry_entry_unless_skipped(spark, warehouse):
    existing_entry = {
        "model_name": "OLD",
        "model_version": "20200302_120000",
        "training_date": NOON,
    }
    registry = ModelRegistry(warehouse)
    registry.adopt(
        from_records(spark, [existing_entry, existing_entry], schemas.MODEL_REGISTRY)
    )
    scored_df = make_scored_df(
        spark, make_predictions_from_confusion_matrix(3, 1, 3, 9)
    )
    train_df = make_staged_df(
        spark, [make_payment("a", is_fraud=1), make_payment("b"), make_payment("c")]
    )

    assert (
        evaluate_and_register(warehouse, scored_df, train_df, skip_registry=True)
        .first()
        .registry_rows
        == 2
    )
    assert (
        evaluate_and_register(warehouse, scored_df, train_df).first().registry_rows == 3
    )
    entry = registry.entries().filter(col("model_name") == "FRAUD_MODEL").first()
    assert entry[3:10] == (3, 0.333333, 0.75, 0.5, 0.6, None, 0.5)
    version_timestamp = datetime.strptime(entry.model_version, "%Y%m%d_%H%M%S")
    assert (
        timedelta(0) <= entry.training_date - version_timestamp < timedelta(seconds=1)
    )


def test_gap_of_exactly_two_days_continues_fraud_episode(spark):
    rows = [
        verdict("missed", 0.1, 1),
        *[
            verdict("caught", p, 1, transaction_timestamp=after(days=2))
            for p in (0.1, 0.9)
        ],
        verdict(
            "next",
            None,
            1,
            transaction_timestamp=after(days=4, seconds=1),
            transaction_amount=None,
        ),
        verdict("honest", 0.9, 0, transaction_timestamp=after(days=3)),
    ]
    assert values(detection.fraud_episodes(make_scored_df(spark, rows))) == [
        (1, NOON, after(days=2), 2, 1, 20.0, 10.0, 2880),
        (1, after(days=4, seconds=1), after(days=4, seconds=1), 1, 0, 0.0, 0.0, None),
    ]


def test_merchant_common_to_all_victims_has_highest_z_score(spark):
    baseline = [
        make_payment("t", cc_num=card, merchant=f"Shop {card % 4}")
        for card in range(80)
    ]
    skimmed = [
        make_payment("t", after(days=1), cc_num=card, merchant="Skimmer")
        for card in range(12)
    ]
    fraudulent = [
        make_payment("t", after(days=9), cc_num=card, merchant="Online", is_fraud=1)
        for card in range(10)
    ]
    ranked_df = compromised_merchants(
        make_staged_df(spark, baseline + skimmed + fraudulent)
    ).orderBy(desc("excess_z_score"))
    first, second = ranked_df.head(2)
    assert (first.merchant_name, first.cards, first.victims) == ("Skimmer", 12, 10)
    assert first.excess_z_score > 3 > 0 > second.excess_z_score

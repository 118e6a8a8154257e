"""Tests for training, scoring and explanations, using holdout metrics on synthetic data with a known signal."""

import threading
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, when

from cardsift import Warehouse, layout
from cardsift.errors import InsufficientDataError
from cardsift.models import classifier, explain, logistic
from cardsift.models.classifier import FraudModel, Hyperparameters, fit
from cardsift.models.feature_sets import BASELINE, FEATURE_SETS, FULL, LINEAR_INPUTS
from cardsift.models.registry import ModelRegistry
from cardsift.models.validation import split_holdout
from cardsift.operators.splits import is_before, is_on_or_after
from cardsift.periods import TRAINING_CUTOFF, VALIDATION_START
from cardsift.plans import evaluation, promotion, scoring, studies, training
from cardsift.plans.features import build_feature_table
from tests.support import (
    collect_by_key,
    generate_learnable_payments,
    compute_pairwise_auc,
    make_payment,
    make_raw_df,
    make_staged_df,
    values,
)

NULL_FIELDS = dict.fromkeys(["cc_num", "amt", "merchant", "category", "city", "dob"])
PAYMENTS = [
    *generate_learnable_payments(),
    *[make_payment("copied", amt=700.0, is_fraud=1)] * 3,
    make_payment("all unknown", **NULL_FIELDS),
    make_payment("odd label", is_fraud=2),
    make_payment("undated", None),
    make_payment(
        "all unknown, later", datetime(2020, 10, 1), is_fraud=None, **NULL_FIELDS
    ),
    *[
        make_payment(
            "new category", datetime(2020, 12, 1), category="never seen", is_fraud=2
        )
    ]
    * 2,
]


def count(
    label: int | None = None, start: date = date.min, end: date = date.max
) -> int:
    """Count the payments dated within [start, end), optionally filtered by label."""
    dated = [row for row in PAYMENTS if row["trans_date_trans_time"]]
    return sum(
        start <= row["trans_date_trans_time"].date() < end
        and label in (None, row["is_fraud"])
        for row in dated
    )


def compute_auc(scored) -> float:
    return compute_pairwise_auc(
        scored.select("actual_fraud", "fraud_probability").collect()
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with the feature table and a trained model for each feature set."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    training.run_experiments(
        warehouse, build_feature_table(warehouse, make_raw_df(spark, PAYMENTS))
    )
    return warehouse


@pytest.fixture(scope="module")
def features(trained):
    return trained.table(layout.FEATURES).read()


@pytest.fixture(scope="module")
def full_model(trained) -> FraudModel:
    return FraudModel.load(trained.location(layout.model(FULL.model_name)).latest())


def test_experiments_are_logged_with_holdout_metrics(trained):
    log = collect_by_key(trained.log(layout.EXPERIMENT_LOG).read(), "experiment_id")
    assert {name: row.num_features for name, row in log.items()} == {
        "baseline": 5,
        "exp2": 8,
        "exp3": 12,
        "full": 15,
    }
    labelled_count = count(0, end=TRAINING_CUTOFF) + count(1, end=TRAINING_CUTOFF)
    assert {row.training_rows for row in log.values()} == {labelled_count}
    assert min(row.holdout_auc for row in log.values()) > 0.95
    for feature_set in FEATURE_SETS:
        table = trained.table(layout.training_table(feature_set.experiment_id)).read()
        assert table.columns == [
            *feature_set.identifiers,
            *feature_set.inputs,
            "is_fraud",
        ]


def test_classification_report_is_consistent(warehouse, features):
    legitimate, fraud = sorted(
        training.train_and_report(warehouse, features, BASELINE).collect()
    )
    for row in (legitimate, fraud):
        assert row.class_rows == count(row.label, end=TRAINING_CUTOFF)
        assert 0.1 < row.holdout_rows / row.class_rows < 0.3
        assert row.recall_score == row.correct_rows / row.holdout_rows > 0.9
        assert row.precision_score == row.correct_rows / row.predicted_rows
    assert (
        legitimate.predicted_rows + fraud.predicted_rows
        == legitimate.holdout_rows + fraud.holdout_rows
    )
    assert ModelRegistry(warehouse).entries().count() == 0


def test_holdout_split_keeps_duplicate_ids_together(spark):
    split = split_holdout(make_staged_df(spark, generate_learnable_payments(200) * 2))
    assert not set(collect_by_key(split.fit_rows)) & set(collect_by_key(split.held_out))
    assert split.fit_rows.count() + split.held_out.count() == 400


def test_single_fraud_row_is_never_held_out(spark):
    for transaction_id in ("a", "b", "c", "d", "e", "f"):
        rows = [
            *(make_payment(f"t{n}") for n in range(20)),
            make_payment(transaction_id, is_fraud=1),
        ]
        assert transaction_id in collect_by_key(
            split_holdout(make_staged_df(spark, rows)).fit_rows
        )


def test_training_requires_both_classes_and_scoring_requires_both_periods(
    warehouse, features
):
    with pytest.raises(InsufficientDataError, match="0 fraudulent"):
        training.train_model(warehouse, features.where("is_fraud != 1"), BASELINE)
    with pytest.raises(InsufficientDataError, match="to score"):
        scoring.score_test_period(warehouse, features.where(is_before(TRAINING_CUTOFF)))
    with pytest.raises(InsufficientDataError, match="to learn from"):
        scoring.score_test_period(
            warehouse, features.where(is_on_or_after(TRAINING_CUTOFF))
        )


def test_model_is_independent_of_partitioning_and_row_order(features, full_model):
    train_df = split_holdout(features.where(is_before(TRAINING_CUTOFF))).fit_rows
    refitted = fit(
        train_df.repartition(3).sortWithinPartitions(desc("transaction_id")),
        FULL.inputs,
    )
    columns = ["transaction_id", "fraud_probability"]
    assert values(refitted.score(features), *columns) == values(
        full_model.score(features), *columns
    )


def test_saved_model_runs_as_spark_pipeline_with_only_input_columns(
    spark, trained, features
):
    model_path = trained.location(layout.model(BASELINE.model_name)).latest().path
    inputs = features.select(*BASELINE.inputs).join(
        spark.read.parquet(f"{model_path}/categories"), "merchant_category"
    )
    assert (
        PipelineModel.load(model_path)
        .transform(inputs)
        .agg(F.max("_prediction"))
        .first()[0]
        == 1.0
    )


def test_detects_fraud_in_rare_categories_of_high_cardinality_feature(spark):
    category_sizes = {f"category {n}": 100 if n < 35 else 12 for n in range(60)}
    fraud_categories = {f"category {n}" for n in range(55, 60)}
    rows = [
        make_payment(
            f"{name} {n}", category=name, is_fraud=int(name in fraud_categories)
        )
        for name, size in category_sizes.items()
        for n in range(size)
    ]
    split = split_holdout(make_staged_df(spark, rows))
    model = fit(split.fit_rows, ["merchant_category"])
    assert compute_auc(model.score(split.held_out)) == 1
    unseen_df = make_staged_df(
        spark,
        [make_payment("a", category=None), make_payment("b", category="never seen")],
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in values(model.score(unseen_df), "fraud_probability")
    )


def test_constant_category_has_zero_importance(features):
    model = fit(
        features.withColumn("merchant_category", lit("only")),
        ["hour_of_day", "merchant_category"],
    )
    assert model.importances()["merchant_category"] == 0


def test_all_test_period_rows_are_scored_with_saved_model(trained, features):
    published = scoring.score_test_period(trained, features)
    assert len(trained.location(layout.model(FULL.model_name)).commits()) == 1
    rows = published.collect()
    assert len(rows) == count(start=TRAINING_CUTOFF)
    assert all(0 <= row.fraud_probability <= 1 for row in rows)
    assert all(row.predicted_fraud == (row.fraud_probability >= 0.5) for row in rows)
    assert compute_auc(published) > 0.95


def test_equal_inputs_get_equal_probabilities(features, full_model):
    masked_df = features.withColumns(
        {"transaction_id": lit("other"), "is_fraud": lit(1), "customer_id": lit(0)}
    )
    scored = full_model.score(features.union(masked_df.repartition(3)))
    distinct_counts = scored.groupBy(*FULL.inputs).agg(
        count_distinct("fraud_probability").alias("different")
    )
    assert set(values(distinct_counts, "different")) == {(1,)}


def test_top_reasons_exclude_non_positive_contributions(features, full_model):
    explained = features.limit(1).withColumn(
        "contributions", lit([0.9, 0.0, *[-0.01] * 13])
    )
    assert values(explain.top_reasons(full_model, explained, []), "feature") == [
        ("transaction_amount",)
    ]


def test_baseline_scoring_flags_training_overlap_and_writes_tables(trained, features):
    scored = scoring.score_baseline_period(trained, features)
    assert scored.where("in_training_period").count() == count(
        start=date(2020, 6, 1), end=TRAINING_CUTOFF
    )
    assert compute_auc(scored.where("NOT in_training_period")) > 0.95
    assert len(trained.table(layout.BASELINE_TEST_DATA).read().columns) == 9
    assert (
        trained.table(layout.HIGH_RISK).read().count()
        == scored.where("predicted_fraud = 1").count()
    )


def test_comparison_recommends_one_model_and_one_threshold(trained, features):
    rows = evaluation.compare_trained_models(trained, features).collect()
    assert [row.experiment for row in rows] == [
        feature_set.title for feature_set in FEATURE_SETS
    ]
    assert {row.test_frauds for row in rows} == {count(1, start=TRAINING_CUTOFF)}
    assert min(row.recall_score for row in rows) > 0.9
    (best,) = (row for row in rows if row.best_f1)
    assert best == max(rows, key=lambda row: row.f1_score)
    assert [row for row in rows if row.best_threshold is not None] == [best]
    analysis = trained.table(layout.THRESHOLD_ANALYSIS).read()
    assert (analysis.count(), analysis.where("is_best").first().threshold) == (
        9,
        best.best_threshold,
    )


def test_amount_features_have_highest_importance(spark, full_model):
    ranked = explain.rank_feature_importances(spark, full_model).collect()
    assert [row.importance_rank for row in ranked] == list(range(1, 16))
    assert {row.feature for row in ranked[:2]} == {
        "transaction_amount",
        "amount_z_score",
    }
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert {row.feature: row.importance for row in ranked}["is_different_city"] == 0


def test_contributions_sum_to_difference_from_reference_probability(
    features, full_model
):
    reference_inputs = explain.compute_reference_inputs(features, full_model.inputs)
    reference_df = features.limit(1).select(
        [value.alias(name) for name, value in reference_inputs.items()]
    )
    reference_probability = full_model.score(reference_df).first().fraud_probability
    is_null_or_fraud = col("transaction_id").startswith("all unknown") | (
        col("is_fraud") == 1
    )
    scored = full_model.score(features.where(is_null_or_fraud)).select(
        "transaction_id", "fraud_probability", *FULL.inputs
    )
    for row in explain.contributions(full_model, scored, reference_inputs).collect():
        assert sum(row.contributions) == pytest.approx(
            row.fraud_probability - reference_probability, abs=1e-9
        )


def test_each_critical_prediction_gets_three_reasons(trained, features, full_model):
    reasons = scoring.explain_critical(trained, features)
    critical = full_model.score(features.where(is_on_or_after(TRAINING_CUTOFF))).where(
        "fraud_probability >= 0.9"
    )
    expected = [
        (transaction_id, rank)
        for transaction_id in sorted(collect_by_key(critical))
        for rank in (1, 2, 3)
    ]
    assert expected and values(reasons, "transaction_id", "reason_rank") == expected
    assert set(collect_by_key(reasons.where("reason_rank = 1"), "feature")) <= {
        "transaction_amount",
        "amount_z_score",
    }


def test_logistic_weights_minimize_regularized_loss(features):
    train_df = features.where(is_before(TRAINING_CUTOFF))
    weights = dict(logistic.fit_balanced_logistic(train_df, LINEAR_INPUTS).collect())
    pdf = (
        train_df.where("is_fraud IN (0, 1)")
        .select(*LINEAR_INPUTS, "is_fraud")
        .toPandas()
        .astype(float)
    )
    labels = pdf.pop("is_fraud").to_numpy()
    inputs = ((pdf - pdf.mean()) / pdf.std()).fillna(0).to_numpy()

    coefficients = np.array([weights[name] for name in LINEAR_INPUTS])
    residuals = (
        1 / (1 + np.exp(-(inputs @ coefficients + weights["intercept"]))) - labels
    )
    residuals /= 2 * np.where(labels == 1, labels.sum(), (1 - labels).sum())
    assert [
        *(residuals @ inputs + 0.01 * coefficients),
        residuals.sum(),
    ] == pytest.approx([0] * 9, abs=1e-9)
    assert logistic.fit_balanced_logistic(
        train_df.where("is_fraud = 0"), LINEAR_INPUTS
    ).isEmpty()


def test_loaded_encoding_matches_fitted_encoding(warehouse, features):
    encoded = training.fit_encoding(warehouse, features).apply(features)
    assert values(training.load_encoding(warehouse).apply(features)) == values(encoded)
    rows = collect_by_key(encoded)
    assert rows["new category"].category_code == rows["all unknown"].category_code == 3
    assert rows["all unknown"].scaled_transaction_amount == 0


def test_leak_free_predictions_ignore_future_data(spark, warehouse):
    horizon = datetime(2020, 11, 15)
    altered = [
        (
            {**row, "is_fraud": 1}
            if row["trans_date_trans_time"].date() >= TRAINING_CUTOFF
            else row
        )
        for row in PAYMENTS
        if (row["trans_date_trans_time"] or horizon) < horizon
    ]
    predictions = training.train_leak_free(warehouse, make_staged_df(spark, PAYMENTS))
    assert compute_auc(predictions) > 0.95
    columns = ["transaction_id", "fraud_probability"]
    expected = values(predictions.where(is_before(horizon)), *columns)
    assert (
        values(
            training.train_leak_free(warehouse, make_staged_df(spark, altered)),
            *columns,
        )
        == expected
    )


def test_backtest_returns_null_metrics_for_fold_without_training_rows(spark):
    bounds = [date(2019, 1, 1), date(2020, 1, 1), date(2020, 7, 1)]
    first, second = studies.backtest(make_staged_df(spark, PAYMENTS), bounds).collect()
    assert (first.train_rows, first.test_frauds, first.tp, first.auc_roc) == (
        0,
        count(1, *bounds[:2]),
        None,
        None,
    )
    assert (second.train_rows, second.tp + second.fn) == (
        first.test_rows,
        count(1, *bounds[1:]),
    )
    assert second.auc_roc > 0.95


def test_ablation_identifies_predictive_feature_group(features):
    groups = {name: studies.INPUT_GROUPS[name] for name in ("amount", "customer")}
    rows = collect_by_key(studies.ablate(features, groups=groups), "removed_group")
    assert [row.input_count for row in rows.values()] == [15, 11, 12]
    assert rows["amount"].auc_change < -0.05 < rows["customer"].auc_change
    assert rows["none"].auc_change == 0


def test_ablation_fits_sequentially_when_rows_exceed_cache_limit(
    features, risk_learner, monkeypatch
):
    thread_ids = []
    original_estimator = classifier._estimator

    def spy_estimator(*args):
        thread_ids.append(threading.get_ident())
        return original_estimator(*args)

    monkeypatch.setattr(classifier, "_estimator", spy_estimator)
    monkeypatch.setattr(classifier, "CACHED_ROWS_PER_CORE", 1)
    assert (
        studies.ablate(features, groups={"time": studies.INPUT_GROUPS["time"]}).count()
        == 2
    )
    assert (len(thread_ids), len(set(thread_ids)), risk_learner.call_count) == (2, 1, 1)


def test_tuning_selects_on_validation_and_refits_with_all_known_labels(
    warehouse, features
):
    # The search features have null amounts from the cutoff onward, so reusing them would lower the test AUC.
    masked_columns = {
        name: when(is_before(TRAINING_CUTOFF), col(name))
        for name in studies.INPUT_GROUPS["amount"]
    }
    features_by_cutoff = {
        VALIDATION_START: features.withColumns(masked_columns),
        TRAINING_CUTOFF: features,
    }
    grid = [
        Hyperparameters(trees=1, max_depth=0),
        Hyperparameters("boosting", trees=3, max_depth=3),
    ]
    baseline, best = studies.tune(warehouse, features_by_cutoff.get, grid).collect()
    assert (baseline.is_best, baseline.validation_auc_roc, baseline.test_auc_roc) == (
        False,
        0.5,
        None,
    )
    assert best.is_best and best.test_auc_roc > 0.95
    assert warehouse.location(layout.model(studies.TUNED_MODEL)).exists()


def test_tuning_prepares_training_data_once_for_all_candidates(
    warehouse, features, risk_learner
):
    grid = [Hyperparameters(trees=2, max_depth=depth) for depth in (1, 2, 3)]
    *_, last = studies.tune(warehouse, lambda _: features, grid).collect()
    # Once for the search and once for the refit.
    assert risk_learner.call_count == 2
    standalone_model = fit(
        features.where(is_before(VALIDATION_START)), FULL.inputs, grid[-1]
    )
    validation = features.where(
        is_on_or_after(VALIDATION_START) & is_before(TRAINING_CUTOFF)
    )
    assert last.validation_auc_roc == pytest.approx(
        compute_auc(standalone_model.score(validation))
    )


def test_elimination_keeps_predictive_feature(features):
    steps = studies.eliminate_inputs(
        features, ["is_weekend", "transaction_amount", "customer_age"]
    ).collect()
    (selected,) = (step for step in steps if step.is_selected)
    assert selected.inputs == "transaction_amount"
    assert selected.validation_auc_roc > 0.95


def test_elimination_fits_category_risks_once(features, risk_learner):
    leaky_features = features.withColumn(
        "merchant_category", col("is_fraud").cast("string")
    )
    steps = studies.eliminate_inputs(
        leaky_features, ["is_weekend", "merchant_category"]
    ).collect()
    assert [step.inputs for step in steps] == [
        "is_weekend,merchant_category",
        "merchant_category",
    ]
    assert risk_learner.call_count == 1


def test_promotion_requires_better_challenger_and_successful_registration(
    spark, warehouse, monkeypatch
):
    # The few labels from before June 2020 are inverted, so the first champion performs poorly.
    rows = generate_learnable_payments(1200, seed=2)
    january = [
        row for row in rows if row["trans_date_trans_time"] < datetime(2019, 2, 1)
    ]
    inverted = [{**row, "is_fraud": 1 - row["is_fraud"]} for row in january]
    staged = make_staged_df(
        spark,
        inverted
        + [row for row in rows if row["trans_date_trans_time"] >= datetime(2020, 6, 1)],
    )

    def get_active_model_cutoff() -> date:
        return warehouse.table(layout.ACTIVE_MODEL).read().first().trained_before

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ModelRegistry, "register", lambda *_, **__: 1 / 0)
        promotion.retrain_and_promote(warehouse, staged)
    assert get_active_model_cutoff() == date(2020, 6, 1)

    for winner, entry_count in (("challenger", 1), ("champion", 2)):
        comparison = promotion.retrain_and_promote(warehouse, staged)
        assert values(
            comparison.where("in_service"), "model_role", "registry_rows"
        ) == [(winner, entry_count)]
        assert get_active_model_cutoff() == TRAINING_CUTOFF

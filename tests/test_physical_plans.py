"""Tests for the physical plans that most affect performance on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from cardsift import layout
from cardsift.models.feature_sets import BASELINE, FULL, LABEL
from cardsift.operators import splits
from cardsift.operators.features import build_features, find_changes
from cardsift.operators.monitoring import fraud_cube
from cardsift.operators.segments import SMALL_GROUP_SETTING
from cardsift.periods import TRAINING_CUTOFF
from cardsift.plans.loading import merge_feed
from cardsift.queries import all_queries
from cardsift.queries.inputs import (
    baseline_inputs,
    feature_rows,
    monthly_model_inputs,
    staged_transactions,
)
from cardsift.sources.responses import parse_responses
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_table
from tests.support import (
    after,
    assert_same_rows,
    make_feed_df,
    message,
    make_payment,
    make_raw_df,
    session_settings,
    make_staged_df,
    values,
)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def assert_shuffled_once_for_all_windows(features: DataFrame) -> None:
    """Assert that the windows and downstream joins reuse a single shuffle on customer_id."""
    downstream, _, upstream = get_query_plan(features).rpartition("Window [")
    assert "Exchange hashpartitioning" not in downstream
    assert "Exchange hashpartitioning(customer_id" in upstream.splitlines()[2]


def test_feature_rows_are_shuffled_once(spark, data_dir):
    assert_shuffled_once_for_all_windows(feature_rows(spark, data_dir))


def test_feature_rows_are_shuffled_once_when_card_is_segmented(spark, data_dir):
    with session_settings(spark, {SMALL_GROUP_SETTING: "1"}):
        features = feature_rows(spark, data_dir)
    assert "_slot" in get_query_plan(features)
    assert_shuffled_once_for_all_windows(features)


def compute_refreshed_rates(spark) -> DataFrame:
    features = materialize(
        build_features(
            make_staged_df(spark, [make_payment("fixed"), make_payment("old")])
        )
    )
    return find_changes(
        features,
        make_staged_df(spark, [make_payment("fixed", is_fraud=1), make_payment("new")]),
    ).rates


def test_merchant_rate_refresh_aggregates_before_joining(spark, oversized):
    downstream, _, upstream = get_query_plan(compute_refreshed_rates(spark)).partition(
        "functions=[partial_"
    )
    assert "Join [merchant_name" in downstream and "Join" not in upstream
    assert "transaction_id" not in upstream


def test_small_refresh_aggregates_only_affected_merchants(spark):
    downstream, _, upstream = get_query_plan(compute_refreshed_rates(spark)).partition(
        "functions=[partial_"
    )
    assert "Join" not in downstream
    assert set(re.findall(r"(\w+Join) \[(\w+)", upstream)) == {
        ("BroadcastHashJoin", "merchant_name")
    }


def test_merge_joins_only_affected_month_partitions(spark, warehouse, oversized):
    stored = [make_payment("fixed"), make_payment("old", after(days=-400))]
    warehouse.table(layout.RAW_TRANSACTIONS).replace(make_raw_df(spark, stored))
    merged = merge_feed(
        warehouse, make_feed_df(spark, [message(1, "fixed"), message(2, "new")])
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        passthrough_plan, _, join_plan = get_query_plan(merged).partition("Join")
    assert "_period=201901" in passthrough_plan and "_period=201901" not in join_plan
    assert join_plan.count("_period=202003") == 1 and "Join" not in join_plan


def test_segmented_trailing_counts_use_one_scan_and_no_higher_order_functions(
    spark, data_dir, oversized
):
    plan = get_query_plan(all_queries()["multi_window_velocity"](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[trans_num", plan)) == 1
    assert "_slot" in plan and "lambdafunction" not in plan


def test_baseline_inputs_match_features_without_window_functions(spark, data_dir):
    inputs = baseline_inputs(spark, data_dir)
    columns = [*FULL.identifiers, *BASELINE.inputs, LABEL]
    assert "Window" not in get_query_plan(inputs)
    assert_same_rows(
        values(inputs, *columns), values(feature_rows(spark, data_dir), *columns)
    )


def test_cube_does_not_shuffle_by_customer_after_explode(spark, data_dir):
    downstream, _, _ = get_query_plan(
        fraud_cube(staged_transactions(spark, data_dir))
    ).partition("Generate")
    (exchange,) = re.findall(r"Exchange .*", downstream)
    assert "customer_id" not in exchange


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(
        all_queries()["class_balance_weights"](spark, data_dir), "formatted"
    )
    assert "LessThan(trans_date_trans_time,2020-10-01T00:00)" in plan
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<trans_num:string,trans_date_trans_time:timestamp_ntz,is_fraud:int>"
    }


def test_period_filter_prunes_month_partitions(spark, data_dir):
    plan = get_query_plan(
        splits.filter_since(monthly_model_inputs(spark, data_dir), TRAINING_CUTOFF),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*_period#\d+ >= 202010", plan)


@pytest.mark.parametrize(
    "condition", ["fraud_probability >= 0.9", "fraud_probability IS NULL"]
)
def test_probability_filter_limits_parser_expression_duplication(
    spark, data_dir, condition
):
    parsed = parse_responses(read_table(spark, data_dir, "classifier_responses"))
    (predicate,) = re.findall(r"Filter .*", get_query_plan(parsed.filter(condition)))
    # The range check references the probability three times, each inlining the parser four times to inspect its shape; the completeness check adds two.
    assert 0 < predicate.count("regexp_replace(prediction_result") <= 3 * 4 + 2


def test_top_alerts_avoid_global_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        all_queries()["critical_alert_message"](spark, data_dir)
    )


def test_daily_top_cards_are_limited_before_the_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(all_queries()["daily_card_precision"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["threshold_sweep", "business_impact_by_threshold", "candidate_disagreement"],
)
def test_queries_avoid_nested_loop_and_cartesian_joins(spark, data_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian", get_query_plan(all_queries()[name](spark, data_dir))
    )

"""Edge-case tests for the feature table and point-in-time features."""

import random
from datetime import date, datetime

import pytest

from cardsift import layout, schemas
from cardsift.models.feature_sets import FULL
from cardsift.operators import behaviour, point_in_time, rings
from cardsift.operators.features import FEATURE_COLUMNS, build_features
from cardsift.periods import TRAINING_CUTOFF
from cardsift.plans.features import build_feature_table, refresh_feature_table
from cardsift.sources import feature_table
from tests.support import (
    after,
    assert_same_rows,
    collect_by_key,
    make_feed_df,
    generate_learnable_payments,
    message,
    make_payment,
    make_raw_df,
    make_staged_df,
    values,
)


@pytest.fixture(scope="module")
def features(spark) -> dict:
    """Return feature rows keyed by transaction ID, with one edge case per card."""
    rows = [
        make_payment("alone", cc_num=1),
        make_payment("day before", after(days=-1), cc_num=2),
        make_payment("twin a", cc_num=2),
        make_payment("twin b", cc_num=2, amt=20.0),
        make_payment("just over a week", after(days=7, microseconds=1), cc_num=2),
        make_payment("before the minute", datetime(2020, 1, 1, 23, 59, 59), cc_num=3),
        make_payment("after the minute", datetime(2020, 1, 2, 0, 0, 1), cc_num=3),
        make_payment(
            "new year", datetime(2001, 1, 1), cc_num=4, dob=date(2000, 12, 31)
        ),
        *(
            make_payment(f"day {day}", datetime(2020, 3, day), cc_num=5)
            for day in (6, 7, 8, 9)
        ),
        *(
            make_payment(f"hour {hour}", datetime(2020, 3, 8, hour, 59, 59), cc_num=6)
            for hour in (1, 2, 5, 6)
        ),
        make_payment("no card 1", cc_num=None, merchant=None),
        make_payment("no card 2", after(hours=1), cc_num=None, amt=30.0),
        *(
            make_payment(f"city {n}", cc_num=7, city=city)
            for n, city in enumerate(["b", "b", "B", "B", None, None, None])
        ),
        make_payment("zero", cc_num=8, amt=0.0),
        *(
            make_payment(f"equal {n}", after(hours=n), cc_num=9, amt=0.1)
            for n in range(7)
        ),
        make_payment("dated", cc_num=10, merchant="Kiosk", is_fraud=2),
        *(
            make_payment(
                f"undated {n}", None, cc_num=10, merchant="Kiosk", is_fraud=[0, None][n]
            )
            for n in range(2)
        ),
        make_payment(None, cc_num=1, amt=1e6),
    ]
    features_df = build_features(make_staged_df(spark, rows))
    assert features_df.columns == FEATURE_COLUMNS
    return collect_by_key(features_df)


def test_first_transaction_has_no_history(features):
    row = features["alone"]
    assert (
        row.customer_avg_amount,
        row.customer_stddev_amount,
        row.amount_z_score,
    ) == (10.0, None, 0.0)
    assert (row.txns_last_24h, row.minutes_since_last_txn, row.previous_max_amount) == (
        0,
        None,
        None,
    )
    assert row.is_new_max_amount
    assert not features["zero"].is_new_max_amount


def test_velocity_includes_window_boundary_and_tied_timestamps(features):
    ids = ["day before", "twin a", "twin b", "just over a week"]
    counts = [
        (features[txn_id].txns_last_24h, features[txn_id].txns_last_7d)
        for txn_id in ids
    ]
    assert counts == [(0, 0), (2, 2), (2, 2), (0, 0)]
    assert [features[txn_id].minutes_since_last_txn for txn_id in ids[1:3]] == [1440, 0]
    assert [features[txn_id].is_new_max_amount for txn_id in ids[1:]] == [
        False,
        True,
        False,
    ]


def test_time_differences_count_unit_boundaries_crossed(features):
    after_midnight = features["after the minute"]
    assert (after_midnight.minutes_since_last_txn, after_midnight.account_age_days) == (
        1,
        1,
    )
    assert features["new year"].customer_age == 1


def test_weekend_and_late_night_flags(features):
    assert [features[f"day {day}"].is_weekend for day in (6, 7, 8, 9)] == [
        False,
        True,
        True,
        False,
    ]
    assert [features[f"hour {hour}"].is_late_night for hour in (1, 2, 5, 6)] == [
        False,
        True,
        True,
        False,
    ]


def test_null_card_rows_share_window_partition_but_have_no_profile(features):
    row = features["no card 2"]
    assert (row.customer_avg_amount, row.customer_home_city, row.account_age_days) == (
        None,
        None,
        None,
    )
    assert (row.txns_last_24h, row.minutes_since_last_txn, row.amount_z_score) == (
        1,
        60,
        0.0,
    )
    assert features["no card 1"].merchant_fraud_rate is None


def test_home_city_is_non_null_mode_with_ties_broken_by_sort_order(features):
    assert features["city 0"].customer_home_city == "B"
    assert [features[f"city {n}"].is_different_city for n in (0, 2, 4)] == [
        True,
        False,
        False,
    ]


def test_equal_amounts_have_exactly_zero_stddev(features):
    rows = [features[f"equal {n}"] for n in range(7)]
    assert {(row.customer_stddev_amount, row.amount_z_score) for row in rows} == {
        (0.0, 0.0)
    }


def test_null_timestamps_sort_last_and_form_separate_velocity_window(features):
    first = features["undated 0"]
    second = features["undated 1"]
    assert (
        first.txns_last_7d,
        second.txns_last_7d,
        features["dated"].txns_last_7d,
    ) == (1, 1, 0)
    assert (
        first.previous_transaction_timestamp,
        second.previous_transaction_timestamp,
    ) == (after(), None)
    assert (first.hour_of_day, first.is_weekend, first.is_late_night) == (
        None,
        False,
        False,
    )
    assert first.merchant_fraud_rate == 1.0


def test_build_preserves_existing_predictions_and_duplicate_rows(spark, warehouse):
    assert (
        build_feature_table(
            warehouse, make_raw_df(spark, [make_payment("same")] * 3)
        ).count()
        == 3
    )
    predictions = warehouse.table(layout.PREDICTIONS)
    assert (predictions.read().schema, predictions.read().count()) == (
        schemas.PREDICTIONS,
        0,
    )
    assert build_feature_table(warehouse, make_raw_df(spark, [])).count() == 0
    assert len(predictions.commits()) == 1


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, warehouse, monkeypatch):
    existing_rows = [
        *generate_learnable_payments(120),
        make_payment("moved", cc_num=1, merchant="Only Shop", is_fraud=1),
        make_payment("unlabelled now", cc_num=77, merchant="Quiet Shop", is_fraud=1),
        make_payment("stays", cc_num=78, merchant="Quiet Shop", is_fraud=None),
        make_payment("no card", cc_num=None),
    ]
    changes = [
        make_payment("moved", after(days=-400), cc_num=2, amt=999.0),
        make_payment("unlabelled now", cc_num=77, merchant="Quiet Shop", is_fraud=None),
        make_payment("late, no card", after(hours=-1), cc_num=None, merchant=None),
        make_payment("new card", cc_num=500, merchant="New Shop"),
    ]
    later_messages = [{**message(n + 1, ""), **row} for n, row in enumerate(changes)]
    feed_df = make_feed_df(spark, [message(0, "moved", amt=1.0), *later_messages])
    changed_ids = {row["trans_num"] for row in changes}
    merged_rows = [
        row for row in existing_rows if row["trans_num"] not in changed_ids
    ] + changes
    rebuilt_rows = build_features(make_staged_df(spark, merged_rows)).collect()

    build_feature_table(warehouse, make_raw_df(spark, existing_rows))
    monkeypatch.setattr(feature_table, "COMPACT_AT", 100)
    refresh_feature_table(warehouse, feed_df.filter("feed_id IN (0, 2)"))
    assert_same_rows(
        refresh_feature_table(warehouse, feed_df.filter("feed_id != 2")).collect(),
        rebuilt_rows,
    )
    assert len(warehouse.location(layout.FEATURES).commits()) == 1

    monkeypatch.setattr(feature_table, "COMPACT_AT", 0)
    assert_same_rows(refresh_feature_table(warehouse, feed_df).collect(), rebuilt_rows)
    assert len(warehouse.location(layout.FEATURES).commits()) == 2


@pytest.mark.parametrize("broadcast", [True, False])
def test_refresh_matches_full_rebuild_with_duplicate_ids_nulls_and_empty_feed(
    spark, warehouse, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("oversized")
    unchanged_rows = [
        *[make_payment("copied", cc_num=2, is_fraud=1)] * 9,
        make_payment("other card", cc_num=3, merchant="Second Shop", is_fraud=7),
        make_payment("untouched", cc_num=4, merchant="Far Shop"),
        make_payment("unlabelled", cc_num=5, merchant="Quiet Shop", is_fraud=None),
        make_payment("undated", None, cc_num=None, merchant=None),
        make_payment(None, is_fraud=1),
    ]
    replaced_rows = [
        *[make_payment("booked thrice", is_fraud=1)] * 2,
        make_payment(
            "booked thrice",
            after(days=-60),
            cc_num=2,
            merchant="Second Shop",
            is_fraud=-(2**31),
        ),
        make_payment("last label", cc_num=6, merchant="Quiet Shop", is_fraud=1),
        make_payment("last row", cc_num=7, merchant="Closed Shop"),
        make_payment(
            "blank", None, cc_num=None, merchant=None, amt=None, is_fraud=None
        ),
    ]
    changes = [
        make_payment("booked thrice", amt=5.0),
        make_payment("last label", cc_num=None, merchant=None),
        make_payment("last row", merchant=""),
        make_payment("blank", is_fraud=None),
        make_payment("new", after(hours=1), is_fraud=1),
    ]
    feed_df = make_feed_df(
        spark,
        [
            {**message(n, None), **row}
            for n, row in enumerate([*changes, make_payment(None)])
        ],
    )

    initial_rows = build_feature_table(
        warehouse, make_raw_df(spark, unchanged_rows + replaced_rows)
    ).collect()
    assert_same_rows(
        refresh_feature_table(warehouse, make_feed_df(spark, [])).collect(),
        initial_rows,
    )
    rebuilt_rows = build_features(
        make_staged_df(spark, unchanged_rows + changes)
    ).collect()
    assert_same_rows(refresh_feature_table(warehouse, feed_df).collect(), rebuilt_rows)


def test_leak_free_features_ignore_future_rows_and_test_labels(spark):
    rows = [
        *generate_learnable_payments(400),
        make_payment(
            "no card", datetime(2020, 10, 5), cc_num=None, amt=None, merchant=None
        ),
    ]
    as_of = datetime(2020, 11, 15)
    altered_rows = [
        (
            {**row, "is_fraud": 1 - row["is_fraud"]}
            if row["trans_date_trans_time"].date() >= TRAINING_CUTOFF
            else row
        )
        for row in rows
        if row["trans_date_trans_time"] < as_of
    ]

    def collect_features(payments: list[dict]) -> list:
        features_df = point_in_time.leak_free_features(
            make_staged_df(spark, payments), TRAINING_CUTOFF
        )
        return (
            features_df.filter(f"transaction_timestamp < '{as_of}'")
            .select("transaction_id", *FULL.inputs)
            .collect()
        )

    assert_same_rows(collect_features(altered_rows), collect_features(rows))


def test_leak_free_features_exclude_rows_with_same_timestamp(spark):
    rows = [
        make_payment("first", after(hours=-3), amt=10.0, is_fraud=1),
        make_payment("second", after(hours=-2), amt=20.0),
        make_payment("now", amt=45.0, city="Elsewhere"),
        make_payment("also now", amt=500.0, is_fraud=1),
    ]
    row = collect_by_key(
        point_in_time.leak_free_features(make_staged_df(spark, rows), TRAINING_CUTOFF)
    )["now"]
    assert (row.customer_avg_amount, row.merchant_fraud_rate, row.txns_last_24h) == (
        15.0,
        0.5,
        2,
    )
    assert row.amount_z_score == pytest.approx(30 / 50**0.5)
    assert (
        row.minutes_since_last_txn,
        row.is_new_max_amount,
        row.is_different_city,
    ) == (120, True, True)


def test_leak_free_versions_use_only_labels_before_their_cutoff(spark):
    rows = [
        make_payment(f"t{month}", datetime(2020, month, 1), is_fraud=int(month > 6))
        for month in (6, 7, 10, 11)
    ]
    staged_df = make_staged_df(spark, rows)
    july_cutoff = datetime(2020, 7, 1).date()
    versions = point_in_time.leak_free_versions(
        staged_df, [july_cutoff, TRAINING_CUTOFF]
    )
    assert [
        collect_by_key(version_df)["t11"].merchant_fraud_rate
        for version_df in versions.values()
    ] == [0.0, 0.5]
    single_cutoff_df = point_in_time.leak_free_features(staged_df, july_cutoff)
    assert (
        versions[july_cutoff].columns
        == versions[TRAINING_CUTOFF].columns
        == single_cutoff_df.columns
    )
    assert_same_rows(versions[july_cutoff].collect(), single_cutoff_df.collect())


def test_training_window_fraud_rate_excludes_current_row_and_its_duplicates(spark):
    rows = [
        *[make_payment("fraud", is_fraud=1)] * 2,
        make_payment("honest", amt=40.0),
        make_payment("later", datetime(2020, 10, 1), amt=1e6, is_fraud=1),
    ]
    features_df = point_in_time.training_window_features(
        make_staged_df(spark, rows), TRAINING_CUTOFF
    )
    assert_same_rows(
        values(
            features_df,
            "transaction_id",
            "split_name",
            "customer_avg_amount",
            "merchant_fraud_rate",
        ),
        [
            *[("fraud", "train", 20.0, 0.0)] * 2,
            ("honest", "train", 20.0, 1.0),
            ("later", "test", 20.0, 2 / 3),
        ],
    )


def test_impossible_travel_requires_both_distance_and_speed(spark):
    km_per_degree = 111.19492664455873
    rows = [
        make_payment("start", merch_lat=0.0, merch_long=0.0),
        make_payment("start", merch_lat=0.0, merch_long=0.0),
        make_payment("near", after(seconds=1), merch_lat=0.5, merch_long=0.0),
        make_payment("off the globe", after(seconds=2), merch_lat=999.0),
        make_payment("too fast", after(hours=1), merch_lat=10.5, merch_long=0.0),
        make_payment("by plane", after(hours=3), merch_lat=20.5, merch_long=0.0),
    ]
    flagged_df = behaviour.impossible_travel(
        make_staged_df(spark, rows, *behaviour.MERCHANT_POINT)
    )
    assert_same_rows(
        flagged_df.collect(),
        [(1, "near", "too fast", after(hours=1), 10 * km_per_degree, 3599.0)],
    )


def test_long_chain_of_linked_cards_forms_one_fraud_ring(spark):
    cards = random.Random(3).sample(range(1000, 9000), 60)
    linked_rows = [
        make_payment(f"{day} {card}", after(days=day), cc_num=card, is_fraud=1)
        for day in range(len(cards) - 1)
        for card in cards[day : day + 2]
    ]
    unlinked_rows = [
        make_payment("lone", cc_num=5, merchant="Kiosk", is_fraud=1),
        make_payment("nameless", cc_num=6, merchant="", is_fraud=1),
    ]
    rings_by_card = collect_by_key(
        rings.fraud_rings(
            make_staged_df(spark, linked_rows + linked_rows[:1] + unlinked_rows)
        ),
        "customer_id",
    )
    assert tuple(rings_by_card.pop(5)) == (5, 5, 1, 1, 1)
    assert set(rings_by_card) == set(cards)
    assert {
        (row.ring_id, row.ring_size, row.ring_frauds) for row in rings_by_card.values()
    } == {(min(cards), 60, len(linked_rows))}

"""Test window aggregates over segmented groups against a brute-force reference implementation."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cardsift.operators.history import (
    Earlier,
    Overall,
    Preceding,
    Trailing,
    with_history,
    with_previous,
)
from cardsift.operators.lookup import Lookup, lookup
from cardsift.operators.measures import Count, Max, Min, Moments, Sum
from cardsift.operators.segments import find_skewed_groups, plan_segments
from cardsift.schemas import BIGINT, DOUBLE, STRING, build_schema
from cardsift.sources.tables import from_records
from tests.support import (
    after,
    assert_same_rows,
    make_payment,
    make_raw_df,
    session_settings,
    values,
)

SCHEMA = build_schema(card=STRING, time=BIGINT, id=BIGINT, amount=DOUBLE, weight=BIGINT)


def generate_skewed_events(distribution: str, num_rows: int = 900) -> list[dict]:
    """Generate events with about a third on one hot card, a sixth with a null card, and the rest on many cards."""
    rng = random.Random(distribution)
    time_generators = {
        "spread": lambda: rng.randrange(-2000, 2000),
        "burst then silence": lambda: (
            rng.randrange(40) if rng.random() < 0.8 else rng.randrange(5000)
        ),
        "one crowded instant": lambda: (
            100 if rng.random() < 0.6 else rng.choice([89, 90, 99, 101, 110, 111, 400])
        ),
    }
    return [
        {
            "card": rng.choice(
                ["hot", "hot", None, *(f"card {rng.randrange(40)}" for _ in range(3))]
            ),
            "time": time_generators[distribution](),
            "id": event_id,
            "amount": None if rng.random() < 0.1 else round(rng.uniform(-50, 500), 2),
            "weight": rng.randrange(4),
        }
        for event_id in range(num_rows)
    ]


TIME_DISTRIBUTIONS = ["spread", "burst then silence", "one crowded instant"]


def brute_force_window_aggregates(rows: list[dict]) -> list[tuple]:
    def get_non_null_amounts(frame_rows: list[dict]) -> list[float]:
        return [other["amount"] for other in frame_rows if other["amount"] is not None]

    expected = []
    for row in rows:
        group = [other for other in rows if other["card"] == row["card"]]
        preceding = [
            other
            for other in group
            if (other["time"], other["id"]) < (row["time"], row["id"])
        ]
        earlier_amounts = get_non_null_amounts(
            [other for other in group if other["time"] < row["time"]]
        )
        trailing = {
            span: [other for other in group if 0 <= row["time"] - other["time"] <= span]
            for span in (0, 10, 300)
        }
        expected.append(
            (
                row["id"],
                len(preceding),
                max(get_non_null_amounts(preceding), default=None),
                min(earlier_amounts, default=None),
                statistics.fmean(earlier_amounts) if earlier_amounts else None,
                statistics.stdev(earlier_amounts) if len(earlier_amounts) > 1 else None,
                sum(other["weight"] for other in group),
                len(trailing[0]),
                len(trailing[10]),
                sum(other["weight"] for other in trailing[300]),
            )
        )
    return expected


def collect_window_aggregates(spark, rows: list[dict]) -> list:
    frames = {
        "position": Preceding(Count()),
        "highest": Preceding(Max("amount")),
        "lowest_earlier": Earlier(Min("amount")),
        "moments": Earlier(Moments("amount")),
        "all_weight": Overall(Sum("weight")),
        "same_instant": Trailing(Count(), 0),
        "last_10": Trailing(Count(), 10),
        "weight_300": Trailing(Sum("weight"), 300),
    }
    result_df = with_history(
        from_records(spark, rows, SCHEMA), ["card"], ["time", "id"], frames
    )
    assert result_df.columns == [*SCHEMA.fieldNames(), *frames]
    return result_df.select(
        "id",
        "position",
        "highest",
        "lowest_earlier",
        "moments.mean",
        Moments.sample_deviation("moments"),
        "all_weight",
        "same_instant",
        "last_10",
        "weight_300",
    ).collect()


def test_window_aggregates_over_unsegmented_groups(spark):
    rows = generate_skewed_events("burst then silence")
    assert_same_rows(
        collect_window_aggregates(spark, rows), brute_force_window_aggregates(rows)
    )


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_window_aggregates_over_segmented_groups(spark, oversized, shape):
    rows = generate_skewed_events(shape)
    assert_same_rows(
        collect_window_aggregates(spark, rows), brute_force_window_aggregates(rows)
    )


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_lag_values_cross_segment_boundaries(spark, oversized, shape):
    rows = generate_skewed_events(shape)
    expected, ids_by_card = [], {}
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        ids = ids_by_card.setdefault(row["card"], [None, None])
        expected.append((row["id"], ids[-1], ids[-2]))
        ids.append(row["id"])
    result_df = with_previous(
        from_records(spark, rows, SCHEMA),
        ["card"],
        ["time", "id"],
        col("id"),
        ["one", "two"],
    )
    assert_same_rows(values(result_df, "id", "one", "two"), expected)


@pytest.mark.parametrize("shape", [*TIME_DISTRIBUTIONS, "identical copies"])
def test_segmentation_limits_partition_skew(spark, oversized, shape):
    rows = (
        generate_skewed_events("spread")[:1] * 400 + generate_skewed_events("spread")
        if shape == "identical copies"
        else generate_skewed_events(shape)
    )
    events_df, segments = plan_segments(
        from_records(spark, rows, SCHEMA), ["card"], ["time", "id"]
    )
    max_segment_size = (
        segments.assign(events_df)
        .groupBy(segments.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_segment_size < len(rows) / 10


def test_duplicate_rows_get_distinct_positions(spark, oversized):
    duplicates_df = from_records(
        spark, generate_skewed_events("spread")[:1] * 300, SCHEMA
    )
    frames = {"position": Preceding(Count()), "recent": Trailing(Count(), 5)}
    result_df = with_history(duplicates_df, ["card"], ["time"], frames)
    assert values(result_df, *frames) == [(position, 300) for position in range(300)]


def test_per_group_table_is_joined_to_every_segment(spark, oversized):
    rows = generate_skewed_events("one crowded instant")
    events_df = from_records(spark, rows, SCHEMA)
    sizes_df = events_df.groupBy("card").agg(count("*").alias("size"))
    joined_df = with_history(
        events_df,
        ["card"],
        ["time", "id"],
        {"recent": Trailing(Count(), 10)},
        per_group=sizes_df,
    )
    cards = [row["card"] for row in rows]
    assert_same_rows(
        values(joined_df, "card", "size"),
        [(card, card and cards.count(card)) for card in cards],
    )


def test_merged_stddev_is_numerically_stable_with_large_mean(spark, oversized):
    rows = [
        {"card": "hot", "time": time, "amount": 1e9 + time % 3} for time in range(300)
    ]
    result_df = with_history(
        from_records(spark, rows, SCHEMA),
        ["card"],
        ["time"],
        {"all": Overall(Moments("amount"))},
    )
    stddev = result_df.select(Moments.sample_deviation("all")).first()[0]
    assert stddev == pytest.approx(
        statistics.stdev(row["amount"] for row in rows), rel=1e-6
    )


def test_empty_input_returns_no_rows(spark, oversized):
    assert collect_window_aggregates(spark, []) == []


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, oversized, how):
    events_df = from_records(spark, generate_skewed_events("spread"), SCHEMA)
    lookup_df = (
        events_df.filter("card != 'card 3'")
        .groupBy("card")
        .agg(F.max("amount").alias("highest"))
    )
    assert find_skewed_groups(events_df, ["card"])
    assert_same_rows(
        lookup(events_df, lookup_df, ["card"], how).collect(),
        events_df.join(lookup_df, "card", how).collect(),
    )


def test_salting_redistributes_hot_key_from_single_partition(spark, oversized):
    raw_df = make_raw_df(
        spark, [make_payment(f"t{n}", after(seconds=n)) for n in range(900)]
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            raw_df, raw_df.groupBy("cc_num").agg(F.max("amt")), ["cc_num"]
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < (450,)


def test_lookup_is_broadcast_only_within_threshold(spark, request):
    lookup_df = spark.range(100).withColumnRenamed("id", "key")
    assert Lookup(lookup_df, ["key"]).is_small
    request.getfixturevalue("oversized")
    assert not Lookup(lookup_df, ["key"]).is_small


def test_segmentation_is_exact_for_times_beyond_double_precision(spark, oversized):
    rows = [
        {**row, "time": row["time"] + (1 << 60)}
        for row in generate_skewed_events("spread")
    ]
    assert_same_rows(
        collect_window_aggregates(spark, rows), brute_force_window_aggregates(rows)
    )

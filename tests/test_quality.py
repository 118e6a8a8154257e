"""Tests for data quality rules, the quality gate and quarantine, using rows with known violations."""

from cardsift import layout
from cardsift.operators import quality
from cardsift.plans.features import data_test_report
from cardsift.plans.loading import quarantine_transactions
from cardsift.schemas import RAW_COLUMNS
from tests.support import (
    after,
    collect_by_key,
    make_payment,
    make_raw_df,
    make_staged_df,
    values,
)

DIRTY_PAYMENTS = [
    make_payment("clean"),
    make_payment("zero", amt=0.0),
    *[make_payment("thrice")] * 3,
    make_payment(None),
    make_payment("no card", cc_num=None),
    make_payment("undated", None),
    make_payment("no amount", amt=None),
    make_payment("unlabelled", is_fraud=None),
    make_payment("much wrong", amt=-1.0, cc_num=None, is_fraud=2),
]


def test_every_rule_reports_its_own_violations(spark):
    staged = make_staged_df(spark, DIRTY_PAYMENTS)
    assert values(data_test_report({"features": staged}).drop("layer")) == [
        ("customer_id", "not_null", 2, False),
        ("is_fraud", "accepted_values", 1, False),
        ("is_fraud", "not_null", 1, False),
        ("transaction_amount", "no_negative_amounts", 1, False),
        ("transaction_amount", "not_null", 1, False),
        ("transaction_id", "not_null", 0, True),
        ("transaction_id", "unique", 1, False),
    ]
    rules = [*quality.DATA_TESTS["staged"], *quality.DATA_TESTS["features"]]
    assert quality.validate_rows(staged, rules).failing_rows == 8


def test_empty_tables_pass_all_checks(spark):
    empty = make_staged_df(spark, [])
    assert (
        values(data_test_report(dict.fromkeys(quality.DATA_TESTS, empty)), "passed")
        == [(True,)] * 14
    )
    assert values(quality.gate(empty)) == [(0, 0, 0, 0, 0, True, False)]


def test_quality_gate_fails_on_negative_amounts_and_null_cards_but_warns_on_duplicates(
    spark,
):
    assert values(quality.gate(make_staged_df(spark, DIRTY_PAYMENTS))) == [
        (10, 8, 2, 1, 2, False, True)
    ]
    assert values(
        quality.gate(make_staged_df(spark, DIRTY_PAYMENTS[:5])),
        "passed",
        "duplicate_warning",
    ) == [(True, True)]


def test_union_of_quarantined_and_clean_rows_equals_input(spark, warehouse):
    raw = make_raw_df(spark, DIRTY_PAYMENTS)
    quarantined = quarantine_transactions(warehouse, raw)
    clean = warehouse.table(layout.CLEAN_TRANSACTIONS).read()
    assert values(clean.union(quarantined.select(RAW_COLUMNS))) == values(raw)
    assert set(collect_by_key(clean, "trans_num")) == {"clean", "zero"}
    reasons = dict(values(quarantined, "trans_num", "broken_rules"))
    assert (reasons[None], reasons["thrice"]) == ("null_id", "duplicate_id")
    assert reasons["much wrong"] == "null_customer,negative_amount,bad_label"


def test_distinguishes_exact_from_conflicting_duplicates(spark):
    rows = [
        *[make_payment("copy", job=None)] * 2,
        make_payment("signed zero", amt=0.0),
        make_payment("signed zero", amt=-0.0),
        make_payment("swapped null", first=None, last="x"),
        make_payment("swapped null", first="x", last=None),
        make_payment("microsecond", after(microseconds=1)),
        make_payment("microsecond"),
        *[make_payment(None)] * 2,
    ]
    assert values(
        quality.duplicate_ids(make_raw_df(spark, rows)), "transaction_id", "conflicting"
    ) == [
        ("copy", False),
        ("microsecond", True),
        ("signed zero", False),
        ("swapped null", True),
    ]


def test_profile_compares_exactly_and_counts_code_points(spark):
    cities = ["é", "é", "", "", None, "\U0001f3e0" * 3]
    rows = [
        make_payment("t", city=city, amt=[0.0, -0.0][n % 2], job=None)
        for n, city in enumerate(cities)
    ]
    profile = collect_by_key(
        quality.profile_columns(make_raw_df(spark, rows)), "column_name"
    )
    assert tuple(profile["city"]) == ("city", 6, 1, 4, 2, 2, 3)
    assert tuple(profile["amt"]) == ("amt", 6, 0, 1, 6, None, None)
    assert tuple(profile["job"]) == ("job", 6, 6, 0, 0, 0, None)
    assert quality.profile_columns(make_raw_df(spark, [])).count() == len(RAW_COLUMNS)

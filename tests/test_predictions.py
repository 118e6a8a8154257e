"""Tests for risk tiers and for parsing and merging external classifier responses. Malformed cases are synthetic."""

from cardsift import layout, schemas
from cardsift.functions import risk
from cardsift.operators import predictions
from cardsift.plans import alerting, scoring
from cardsift.sources.responses import parse_responses
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import from_records
from tests.support import NOON, after, make_scored_df, values, verdict

# Each case is (response text, expected class, expected probability).
RESPONSE_CASES = [
    ('{"class": "1", "probability": {"0": 0.1, "1": 0.9}}', 1, 0.9),
    ('{"prediction": 0, "probability": [0.75, 0.25]}', 0, 0.25),
    ('\n{ "probability" : {"1": "0.5"},\n"class": 1.0 }\n', 1, 0.5),
    ('{"class": null, "prediction": "1", "probability": [0, 1, 7]}', 1, 1.0),
    ('{"class": "fraud", "prediction": 1, "probability": [0.5, 1e-3]}', None, 0.001),
    ('{"class": true, "probability": [0.5]}', None, None),
    ('{"class": 2, "probability": {"1": 1.5}}', None, None),
    ('{"class": 1, "probability": 0.9}', 1, None),
    ('{"class": 1, "probability": {"1": "NaN"}}', 1, None),
    ('{"Class": 1, "Probability": [0.1, 0.9]}', None, None),
    ('{"meta": {"class": 1, "probability": [0.1, 0.9]}}', None, None),
    ('{"class": 1, "probability": [0.1, 0.9]', None, None),
    ('{"class": 1, "probability": [0.1, 0.9]} and more', None, None),
    ('{"class": 1, "probability": [0.1, 0.9]}]', None, None),
    ('{"class": 1, "probability": [0.1, 0.9]},{}]', None, None),
    ('[{"class": 1, "probability": [0.1, 0.9]}]', None, None),
    ("{'class': 1}", None, None),
    ("service unavailable", None, None),
    ("", None, None),
    (None, None, None),
]


def make_responses_df(spark, *responses: tuple[str, str | None]):
    records = [
        {
            **verdict(transaction_id, None),
            "response_id": response_id,
            "prediction_result": text,
        }
        for response_id, (transaction_id, text) in enumerate(responses)
    ]
    return from_records(spark, records, schemas.CLASSIFIER_RESPONSES)


def make_response_json(probability: float) -> str:
    return f'{{"prediction": {int(probability >= 0.5)}, "probability": [0, {probability}]}}'


def test_risk_category_thresholds_are_exclusive_and_level_thresholds_inclusive(spark):
    scored = make_scored_df(
        spark, [verdict(str(n), p) for n, p in enumerate([None, 0.5, 0.7, 0.8, 0.9])]
    )
    tiers = scored.select("transaction_id", risk.risk_category(), risk.risk_level())
    assert [row[1:] for row in values(tiers)] == [
        ("low_risk", "LOW"),
        ("low_risk", "MEDIUM"),
        ("medium_risk", "HIGH"),
        ("medium_risk", "HIGH"),
        ("high_risk", "CRITICAL"),
    ]


def test_outcomes_require_valid_label_and_prediction(spark):
    cases = [(0.9, 1), (0.1, 0), (0.1, 1), (0.9, 0), (0.9, 2), (0.9, None), (None, 1)]
    scored = make_scored_df(
        spark, [verdict(str(n), *case) for n, case in enumerate(cases)]
    )
    outcomes = [
        outcome
        for _, outcome in values(
            predictions.classify_outcomes(scored), "transaction_id", "outcome"
        )
    ]
    assert outcomes == [
        "Correct - Caught Fraud",
        "Correct - Normal",
        "Missed Fraud",
        "False Alarm",
        None,
        None,
        None,
    ]


def test_high_risk_table_is_written_in_descending_probability_order(spark, warehouse):
    rows = [
        verdict("b", 0.6),
        verdict("unsure", None, predicted_fraud=1),
        verdict("a", 0.99),
        verdict("honest", 0.1),
    ]
    stored = scoring.publish_high_risk(warehouse, make_scored_df(spark, rows))
    parts = [spark.read.parquet(uri) for uri in sorted(stored.inputFiles())]
    ids_in_file_order = [row.transaction_id for part in parts for row in part.collect()]
    assert ids_in_file_order == ["a", "b", "unsure"]


def test_only_complete_json_objects_with_valid_fields_are_parsed(spark):
    parsed = parse_responses(
        make_responses_df(spark, *(("t", text) for text, _, _ in RESPONSE_CASES))
    ).orderBy("response_id")
    actual = parsed.select(
        "prediction_result", "predicted_fraud", "fraud_probability", "parsed"
    ).collect()
    assert list(map(tuple, actual)) == [
        (*case, None not in case[1:]) for case in RESPONSE_CASES
    ]


def test_probability_filters_handle_malformed_and_duplicate_responses(spark):
    edge_cases = [
        ('{"probability": [0, " 0.95 "]}', None, 0.95),
        ('{"probability": [0, "0.95d"]}', None, None),
        ('{"probability": [0, "0.95\\n1"]}', None, None),
        ('{"probability": [0, ""]}', None, None),
        ('{"probability": [0, 0.95]},{"class": "1"}', None, None),
    ]
    cases = [*RESPONSE_CASES, *edge_cases] * 2
    parsed = parse_responses(
        materialize(make_responses_df(spark, *(("t", text) for text, _, _ in cases)))
    )
    critical_ids = [
        (n,)
        for n, (*_, probability) in enumerate(cases)
        if (probability or 0) >= risk.CRITICAL_PROBABILITY
    ]
    unparseable_ids = [
        (n,) for n, (*_, probability) in enumerate(cases) if probability is None
    ]
    assert values(parsed.filter(risk.is_critical()), "response_id") == critical_ids
    assert (
        values(parsed.filter("fraud_probability IS NULL"), "response_id")
        == unparseable_ids
    )
    assert (
        parse_responses(make_responses_df(spark)).filter(risk.is_critical()).isEmpty()
    )


def test_merge_preserves_alert_flags_and_quarantines_invalid_responses(
    spark, warehouse
):
    stored = [
        verdict("alerted", 0.95, alert_sent=True),
        verdict("alerted", 0.4),
        *[verdict("other", 0.2)] * 2,
    ]
    warehouse.table(layout.PREDICTIONS).replace(
        predictions.prediction_table(make_scored_df(spark, stored))
    )
    responses = make_responses_df(
        spark,
        ("alerted", make_response_json(0.9)),
        ("alerted", make_response_json(0.6)),
        ("alerted", "cut off"),
        ("new", make_response_json(0.85)),
    )
    merged = scoring.merge_responses(warehouse, responses)
    assert values(
        merged, "transaction_id", "risk_category", "alert_sent", "origin"
    ) == [
        ("alerted", "medium_risk", True, "updated"),
        ("new", "high_risk", False, "inserted"),
        *[("other", "low_risk", False, "kept")] * 2,
    ]
    assert values(
        warehouse.table(layout.UNUSABLE_RESPONSES).read(), "prediction_result"
    ) == [("cut off",)]
    assert values(
        scoring.merge_responses(warehouse, responses).drop("origin")
    ) == values(merged.drop("origin"))


def test_merge_preserves_delivery_status_when_row_changes_partition(spark, warehouse):
    stored = [
        verdict("rescored", 0.9, transaction_timestamp=after(days=-40)),
        verdict("other", 0.9),
    ]
    scoring.publish_predictions(warehouse, make_scored_df(spark, stored))
    receipts = [
        {"transaction_id": transaction_id, "sent_at": NOON, "http_status": 200}
        for transaction_id in ("rescored", "other")
    ]
    alerting.apply_receipts(
        warehouse, from_records(spark, receipts, schemas.ALERT_RECEIPTS)
    )
    merged = scoring.merge_responses(
        warehouse, make_responses_df(spark, ("rescored", make_response_json(0.2)))
    )
    assert values(
        merged,
        "transaction_id",
        "fraud_probability",
        "alert_sent",
        "attempts",
        "first_delivered_at",
    ) == [
        ("other", 0.9, True, 1, NOON),
        ("rescored", 0.2, True, 1, NOON),
    ]


def test_mark_alerted_does_not_rewrite_unaffected_partitions(spark, warehouse):
    stored = [
        verdict("march", 0.95),
        verdict("april", 0.2, transaction_timestamp=after(days=40)),
    ]
    published = scoring.publish_predictions(warehouse, make_scored_df(spark, stored))
    alerting.mark_alerted(warehouse, alerting.send_critical_alert(warehouse, published))
    table = warehouse.table(layout.PREDICTIONS)
    assert values(table.read(), "transaction_id", "alert_sent") == [
        ("april", False),
        ("march", True),
    ]
    (unchanged_file,) = set(published.inputFiles()) & set(table.read().inputFiles())
    assert "=202004/" in unchanged_file and table.superseded() == []

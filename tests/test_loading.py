"""Tests for CSV ingestion, sampling and feed upserts. The malformed lines are synthetic."""

import gzip
from collections import Counter
from datetime import date, datetime

import pytest

from cardsift import layout, schemas
from cardsift.errors import DeliveryRejectedError, MissingColumnsError
from cardsift.operators.sampling import sample_rows, downsample_negatives
from cardsift.operators.staging import stage_transactions
from cardsift.plans import loading
from cardsift.plans.features import STAGED_VIEW, publish_staged_view
from cardsift.plans.merging import merge_into
from cardsift.schemas import RAW_COLUMNS
from cardsift.sources import csv_delivery
from cardsift.sources.csv_delivery import CsvDelivery, read_lines
from cardsift.sources.tables import from_records
from tests.support import (
    after,
    assert_same_rows,
    collect_by_key,
    csv_line,
    make_feed_df,
    message,
    make_payment,
    make_raw_df,
    session_settings,
    make_staged_df,
    values,
)

HEADER = ",".join(RAW_COLUMNS)


def make_csv_lines_df(spark, **files: list[str]):
    records = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return from_records(spark, records, schemas.CSV_LINES)


def test_conform_to_schema_accepts_reordered_and_extra_columns(spark):
    empty_df = (
        make_raw_df(spark, [])
        .select(*reversed(RAW_COLUMNS))
        .selectExpr("*", "1 AS extra")
    )
    assert (
        schemas.conform_to_schema(empty_df, schemas.RAW_TRANSACTIONS).schema
        == schemas.RAW_TRANSACTIONS
    )


def test_missing_columns_error_lists_columns_in_order(spark):
    with pytest.raises(MissingColumnsError, match="Missing required columns: amt, zip"):
        stage_transactions(make_raw_df(spark, []).drop("zip", "amt"))


def test_fractional_labels_are_rounded_not_truncated(spark):
    labels_df = spark.sql("SELECT explode(array(0.9999D, 0.0001D)) AS is_fraud")
    assert values(
        schemas.conform_to_schema(labels_df, schemas.build_schema(is_fraud=schemas.INT))
    ) == [(0,), (1,)]


def test_staged_view_excludes_name_and_street_columns_and_null_ids(spark):
    publish_staged_view(make_raw_df(spark, [make_payment(""), make_payment(None)]))
    staged_df = spark.table(STAGED_VIEW)
    assert values(staged_df, "transaction_id") == [("",)]
    assert not {"first", "last", "street"} & set(staged_df.columns)


def test_csv_fields_are_mapped_by_header_and_preserve_text(spark):
    reordered_columns = ["", *reversed(RAW_COLUMNS), "amt"]
    row = make_payment(
        " t1 ",
        merchant='"Smith, ""Jo"" & Co"',
        job="",
        zip="00042",
        dob=None,
        cc_num=9007199254740993,
    )
    line = csv_line(row, reordered_columns[:-1]) + ",not a number"
    (parsed_row,) = (
        CsvDelivery(
            make_csv_lines_df(spark, file=[",".join(reordered_columns), line, ""])
        )
        .rows()
        .collect()
    )
    assert parsed_row.asDict() == {**row, "merchant": 'Smith, "Jo" & Co', "zip": 42}


def test_malformed_lines_are_rejected_with_reason(spark):
    bad_values = [
        {"amt": "NaN"},
        {"amt": "1e999"},
        {"amt": "12d"},
        {"zip": " 12"},
        {"zip": "2147483648"},
        {"is_fraud": "1.0"},
        {"dob": "2019-02-29"},
        {"dob": "2019-2-3"},
        {"trans_date_trans_time": "2019-01-01 24:00:00"},
        {"trans_date_trans_time": "2019-01-01T10:00:00"},
        {"cc_num": "x", "amt": "y"},
    ]
    valid_line = csv_line(make_payment("t"))
    bad_structures = [
        valid_line + ",",
        valid_line.rpartition(",")[0],
        csv_line(make_payment("t", job='"open')),
        " ",
    ]
    lines = [
        HEADER,
        *(csv_line({**make_payment("t"), **overrides}) for overrides in bad_values),
        *bad_structures,
        valid_line,
    ]
    delivery = CsvDelivery(make_csv_lines_df(spark, file=lines))

    reasons = [("bad_value", ",".join(sorted(overrides))) for overrides in bad_values]
    reasons += [("bad_structure", None)] * len(bad_structures)
    expected = [
        ("file", line_no, *reason, lines[line_no - 1])
        for line_no, reason in enumerate(reasons, start=2)
    ]
    assert_same_rows(delivery.rejected_lines().collect(), expected)
    assert delivery.rows().count() == 1


def test_file_report_includes_rejected_and_empty_files(spark):
    legit_line, fraud_line = (
        csv_line(make_payment("t", is_fraud=label)) for label in (0, 1)
    )
    files = {
        "good": [HEADER, legit_line, legit_line, legit_line, fraud_line, "", HEADER],
        "header_only": ["," + HEADER],
        "shouting": [HEADER.replace("zip", "ZIP").replace("amt", "AMT"), legit_line],
        "headless": ["", legit_line],
    }
    assert values(
        CsvDelivery(make_csv_lines_df(spark, **files), check_only=True).file_report()
    ) == [
        ("good", True, "", 0, 5, 4, 1, 25.0),
        ("header_only", True, "", 1, 0, 0, 0, None),
        ("headless", False, ",".join(sorted(RAW_COLUMNS)), 1, 1, 0, 0, None),
        ("shouting", False, "amt,zip", 2, 1, 0, 0, None),
    ]


def test_line_numbers_are_stable_across_input_splits_and_config_changes(
    spark, tmp_path
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 501)]
    (tmp_path / "big file+1.CSV").write_text("\r\n".join(lines) + "\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (tmp_path / "more").mkdir()
    for name, text in {
        "more/notes.txt": "c",
        "_hidden.csv": "d",
        "empty.csv": "",
        "_SUCCESS": "",
    }.items():
        (tmp_path / name).write_text(text)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
    assert values(lines_df) == [
        ("_hidden.csv", 1, ""),
        *(
            ("big file+1.CSV", line_no, text)
            for line_no, text in enumerate(lines, start=1)
        ),
        ("empty.csv", 1, ""),
        ("more/notes.txt", 1, "c"),
        ("packed.csv.gz", 1, "a"),
        ("packed.csv.gz", 2, "b"),
    ]


def test_skipped_files_in_subdirectories_are_reported(spark, tmp_path):
    skipped_files = {
        "_held/all.csv": "b",
        "day/_late.csv": "c",
        "day/night/empty.csv": "",
    }
    for name, text in {
        **skipped_files,
        "day/read.csv": "a",
        "day/_SUCCESS": "",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    (tmp_path / "vacant").mkdir()
    assert values(read_lines(spark, str(tmp_path))) == [
        *((name, 1, "") for name in skipped_files),
        ("day/read.csv", 1, "a"),
    ]
    assert values(read_lines(spark, str(tmp_path / "day/read.csv"))) == [
        ("read.csv", 1, "a")
    ]


def test_restored_files_load_same_rows_as_source_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_delivery, "LINES_PER_RESTORED_FILE", 3)
    rows = [csv_line(make_payment(f"t{n}")) for n in range(7)]
    lines_df = make_csv_lines_df(
        spark, long=[HEADER, *rows], headless=["lost", HEADER, *rows]
    ).filter("line_text != 'lost'")
    csv_delivery.restore_files(lines_df, str(tmp_path / "restored"))
    assert values(
        CsvDelivery(read_lines(spark, str(tmp_path / "restored"))).rows(), "trans_num"
    ) == [(f"t{n}",) for n in range(7)]


def test_load_delivery_raises_when_all_files_are_rejected(spark, warehouse):
    with pytest.raises(DeliveryRejectedError):
        loading.load_delivery(
            warehouse, make_csv_lines_df(spark, bad=["trans_num", "t"])
        )


def test_load_delivery_is_idempotent(spark, warehouse, caplog):
    caplog.set_level("INFO", "cardsift")
    lines_df = make_csv_lines_df(
        spark,
        good=[HEADER, csv_line(make_payment("t", is_fraud=1)), "short"],
        bad=["trans_num", "t"],
    )
    for _ in range(2):
        loading.load_delivery(warehouse, lines_df)
    assert warehouse.table(layout.RAW_TRANSACTIONS).read().count() == 1
    assert values(warehouse.table(layout.REJECTED_LINES).read(), "line_text") == [
        ("short",)
    ]
    assert "Refused bad: it lacks the columns amt,category" in caplog.text
    assert "Loaded 1 rows into raw/transactions; 100.0% are fraud" in caplog.text


def test_exported_sample_round_trips(spark, tmp_path):
    rows = [
        make_payment(
            "t1",
            datetime(2020, 3, 8, 2, 30),
            merchant=' Smith, "Jo" ',
            dob=date(1900, 1, 1),
        ),
        make_payment("t2", None, amt=None, cc_num=9007199254740993, job=""),
    ]
    output_dir = tmp_path / "sample"
    loading.export_sample(make_raw_df(spark, rows), str(output_dir))
    assert len(list(output_dir.glob("*.csv"))) == 1
    assert_same_rows(
        CsvDelivery(read_lines(spark, str(output_dir))).rows().collect(),
        make_raw_df(spark, rows).collect(),
    )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    raw_df = make_raw_df(
        spark, [make_payment(None)] * 600 + [make_payment(f"t{n}") for n in range(1200)]
    )
    sample = values(sample_rows(raw_df, 300), "trans_num")
    sample_counts = Counter(sample)
    assert len(sample) == 300
    assert 70 <= sample_counts.pop((None,)) <= 130
    assert set(sample_counts.values()) == {1}
    assert values(sample_rows(raw_df.repartition(7), 300), "trans_num") == sample
    assert values(sample_rows(raw_df, 300, seed=1), "trans_num") != sample


def test_sampling_small_table_returns_all_rows(spark):
    raw_df = make_raw_df(
        spark, [make_payment("a"), make_payment("a"), make_payment(None)]
    )
    assert values(sample_rows(raw_df)) == values(raw_df)


def test_downsampling_keeps_all_fraud_and_samples_negatives_by_id(spark):
    negative_rows = [
        make_payment(f"h{n}", amt=float(copy_index))
        for n in range(2000)
        for copy_index in range(2)
    ]
    other_rows = [make_payment("f", is_fraud=1)] * 2 + [
        make_payment("unlabelled", is_fraud=None),
        make_payment("odd", is_fraud=2),
    ]
    sample_counts = Counter(
        values(
            downsample_negatives(make_staged_df(spark, negative_rows + other_rows)),
            "transaction_id",
            "sample_weight",
        )
    )
    assert sample_counts.pop(("f", 1.0)) == 2
    assert abs(len(sample_counts) - 200) <= 1.5 * 2000**0.5
    assert {(weight, count) for (_, weight), count in sample_counts.items()} == {
        (10.0, 2)
    }
    deduplicated_sample_df = downsample_negatives(
        make_staged_df(spark, negative_rows[::2])
    )
    assert set(
        values(deduplicated_sample_df, "transaction_id", "sample_weight")
    ) == set(sample_counts)


def test_latest_message_replaces_all_rows_with_same_id(spark, warehouse):
    table = warehouse.table(layout.RAW_TRANSACTIONS)
    table.replace(
        make_raw_df(
            spark,
            [
                make_payment("fixed"),
                make_payment("fixed"),
                make_payment("old"),
                make_payment(None),
            ],
        )
    )
    feed_df = make_feed_df(
        spark,
        [
            message(1, "fixed", amt=None, arrived_at=after(days=9)),
            message(2, "fixed", amt=2.0),
            message(3, "new", amt=3.0, arrived_at=after(days=1)),
            message(4, "new", amt=4.0, arrived_at=after(days=1)),
            message(5, None),
        ],
    )
    merged_df = loading.merge_feed(warehouse, feed_df)
    assert values(merged_df, "trans_num", "amt", "origin") == [
        (None, 10.0, "kept"),
        ("fixed", None, "updated"),
        ("new", 4.0, "inserted"),
        ("old", 10.0, "kept"),
    ]
    assert list(
        collect_by_key(warehouse.table(layout.UNMERGED_MESSAGES).read(), "feed_id")
    ) == [5]
    assert values(loading.merge_feed(warehouse, feed_df), *RAW_COLUMNS) == values(
        merged_df, *RAW_COLUMNS
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_merge_result_matches_table_with_duplicate_ids_nulls_and_changed_dates(
    spark, warehouse, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("oversized")
    unchanged_rows = [
        *[make_payment(None), make_payment("copied")] * 9,
        make_payment("undated", None),
        make_payment("far", after(days=-400)),
    ]
    replaced_rows = [
        *[make_payment("moved", after(days=-40))] * 2,
        make_payment("moved"),
        make_payment("", None),
    ]
    updated_rows = [make_payment("moved", after(days=40)), make_payment("", amt=None)]
    inserted_rows = [make_payment("new", None, cc_num=None)]
    table = warehouse.table(layout.RAW_TRANSACTIONS)
    table.replace(make_raw_df(spark, unchanged_rows + replaced_rows))
    feed_df = make_feed_df(
        spark,
        [
            {**message(n, None), **row}
            for n, row in enumerate(updated_rows + inserted_rows)
        ],
    )

    merged_df = loading.merge_feed(warehouse, feed_df)
    assert merged_df.columns == [*RAW_COLUMNS, "origin"]
    assert values(merged_df, *RAW_COLUMNS) == values(table.read())
    # Overwriting the table must not affect the DataFrame returned by the merge.
    table.replace(make_raw_df(spark, []))
    for origin, rows in (
        ("kept", unchanged_rows),
        ("updated", updated_rows),
        ("inserted", inserted_rows),
    ):
        assert values(
            merged_df.filter(merged_df.origin == origin), *RAW_COLUMNS
        ) == values(make_raw_df(spark, rows))


def test_merge_handles_empty_source_empty_target_and_null_keys(spark, warehouse):
    table = warehouse.table(layout.RAW_TRANSACTIONS)
    table.create_if_absent(schemas.RAW_TRANSACTIONS)

    def merge_and_collect_origins(*changes: dict) -> list[tuple]:
        return values(
            merge_into(table, make_raw_df(spark, changes), "trans_num"),
            "trans_num",
            "origin",
        )

    assert merge_and_collect_origins() == []
    assert merge_and_collect_origins(make_payment("new"), make_payment(None)) == [
        (None, "kept"),
        ("new", "inserted"),
    ]
    assert merge_and_collect_origins() == [(None, "kept"), ("new", "kept")]

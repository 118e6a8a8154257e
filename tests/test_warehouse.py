"""Tests for warehouse storage: durability after job failures and scratch space in the shared folder."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from cardsift import Warehouse, layout
from cardsift.errors import NotStoredError
from cardsift.schemas import BIGINT, build_schema
from cardsift.sources import daily_log, files, keyed_table, scratch
from cardsift.sources.keyed_table import KeyedTable
from tests.support import after, make_scored_df, session_settings, values, verdict


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 90, "stopped").isNull())
        )
    assert values(table.read()) == [(0,), (1,)]


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert values(table.read()) == [(10,), (11,)]
    assert values(spark.read.parquet(*table.superseded())) == [(0,), (1,)]


def test_failed_partition_overwrite_preserves_existing_data(spark, warehouse):
    table = warehouse.table(layout.PREDICTIONS)
    df = make_scored_df(
        spark,
        [verdict("dated", 0.1), verdict("undated", 0.2, transaction_timestamp=None)],
    )
    table.replace(df)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace_periods(
            table.read().filter("assert_true(alert_sent, 'stopped') IS NULL"), [202003]
        )
    assert values(table.read()) == values(df)
    assert values(table.replace_periods(df.limit(0), [202003]), "transaction_id") == [
        ("undated",)
    ]


def test_daily_log_scans_only_requested_days_and_uncompacted_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(daily_log, "COMPACT_AFTER", 2)
    timestamps = [after(days=day) for day in (0, 1, 0, 2, 3)]
    batches = [
        make_scored_df(spark, [verdict(str(n), 0.1, transaction_timestamp=ts)])
        for n, ts in enumerate(timestamps)
    ]
    log = daily_log.DailyLog(
        warehouse, "past", batches[0].schema, "transaction_timestamp"
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        log.append(batches[batch_id], f"batch-{batch_id}")
    first_day_df = log.read(log.days_of(batches[0]))
    assert values(first_day_df, "transaction_id") == [("0",), ("2",)]
    assert len({uri.rpartition("/")[0] for uri in first_day_df.inputFiles()}) == 2
    assert values(log.read_since(*log.days_of(batches[3])), "transaction_id") == [
        ("3",),
        ("4",),
    ]


def test_missing_table_raises_and_missing_log_with_schema_is_empty(warehouse):
    with pytest.raises(NotStoredError):
        warehouse.table("numbers").read()
    assert warehouse.log("entries", build_schema(id=BIGINT)).read().count() == 0


def test_log_append_is_idempotent_per_tag(spark, warehouse):
    log = warehouse.log("entries")
    for tag in ("one", "one", None, None):
        log.append(spark.range(1), tag)
    assert log.read().count() == 3
    with pytest.raises(ValueError, match="A tag may hold only"):
        log.append(spark.range(1), "../elsewhere")


def test_keyed_table_upserts_deletes_and_compacts(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    table = KeyedTable(warehouse, "totals", ["key"])

    def make_df(*pairs):
        return spark.sql(f"SELECT * FROM VALUES {', '.join(pairs)} AS t(key, total)")

    table.upsert(make_df("('a', 1)", "('b', 1)", "(NULL, 1)"), "first")
    table.upsert(
        make_df("('a', 2)"), "second", replacing=make_df("('a', 0)", "('b', 0)")
    )
    table.upsert(make_df("('c', 3)", "(NULL, 3)"), "third")
    table.upsert(make_df("('a', 99)"), "second")
    assert values(table.read()) == [(None, 3), ("a", 2), ("c", 3)]


def test_scratch_uses_configured_folder_and_is_cleaned_up_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with scratch.scope(spark):
        assert scratch.materialize(spark.range(3)).count() == 3
        assert list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())


def test_shared_folder_is_read_from_session_config(spark):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {scratch.SHARED_FOLDER_SETTING: "hdfs://shared/"}
    ):
        assert scratch.shared_folder(spark) == "hdfs://shared"


def test_deletes_only_temp_folders_created_by_current_run(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_folder(spark, str(tmp_path))
    files.delete_temp_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_list_names_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "north, {south}"
    names = ["a b", "c,d", "e}"]
    assert files.list_names(spark, str(folder)) == []
    folder.mkdir()
    assert files.list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).touch()
    assert files.list_names(spark, str(folder)) == names


def test_warehouse_root_supports_special_characters(spark, tmp_path: Path):
    table = Warehouse(spark, str(tmp_path / "fraud team 100%")).table("numbers")
    table.replace(spark.range(2))
    assert table.read().count() == 2
    assert files.fits_size_threshold(table.read(), "spark.sql.files.maxPartitionBytes")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10b"}):
        assert not files.fits_size_threshold(
            table.read(), "spark.sql.autoBroadcastJoinThreshold"
        )

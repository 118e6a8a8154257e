"""End-to-end CLI tests that follow a typical workflow, from CSV ingestion to alerting."""

from collections.abc import Callable

import pytest

from cardsift import Warehouse, layout
from cardsift.cli import main
from cardsift.cli.reports import REPORTS
from cardsift.plans.scoring import publish_predictions
from cardsift.queries import all_queries
from cardsift.schemas import RAW_COLUMNS
from cardsift.sources.feature_table import FeatureTable
from tests.support import (
    csv_line,
    generate_learnable_payments,
    make_payment,
    make_scored_df,
    values,
    verdict,
)


@pytest.fixture
def cardsift(warehouse: Warehouse) -> Callable[..., int]:
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    rows = [*generate_learnable_payments(600), make_payment("refund", amt=-5.0)]
    (input_dir / "cards.csv").write_text(
        "\n".join([",".join(RAW_COLUMNS), *map(csv_line, rows), "a broken line"])
    )
    return input_dir


def test_pipeline_runs_from_csv_ingestion_to_alerting(
    cardsift, warehouse, delivery, tmp_path, capsys
):
    outbox = warehouse.outbox(layout.CRITICAL_ALERT_OUTBOX)
    assert cardsift("load", delivery, "--sample-to", tmp_path / "sample") == 0
    assert warehouse.table(layout.RAW_TRANSACTIONS).read().count() == 601

    assert cardsift("daily") == 1
    assert cardsift("check") == 1
    assert (
        cardsift("daily", "--quarantine", "--skip-alerts", "--cutoff", "2020-06-01")
        == 0
    )
    assert cardsift("alert", "--dry-run") == 0
    assert not outbox.exists()
    assert cardsift("alert", "--limit", 2) == 0
    alerted_df = warehouse.table(layout.PREDICTIONS).read().filter("alert_sent")
    assert outbox.read().first().alert_count == alerted_df.count() == 2

    assert cardsift("importance") == 0
    assert (
        cardsift("evaluate", "--skip-registry")
        == cardsift("evaluate")
        == cardsift("watch-drift")
        == 0
    )
    assert warehouse.log(layout.MODEL_REGISTRY).read().count() == 1
    capsys.readouterr()
    assert cardsift("history", "runs") == 0
    output = capsys.readouterr().out
    assert output.index("SUCCESS") < output.index("FAILED")


def test_feed_updates_raw_table_features_and_stream_output(
    spark, cardsift, warehouse, delivery, data_dir, tmp_path
):
    feed_dir = tmp_path / "feed"
    spark.read.parquet(f"{data_dir}/transaction_feed.parquet").write.parquet(
        str(feed_dir)
    )
    assert cardsift("load", delivery) == cardsift("build-features") == 0
    assert (
        cardsift("merge-feed", "--feed", feed_dir)
        == cardsift("refresh-features", "--feed", feed_dir)
        == 0
    )
    assert (
        FeatureTable(warehouse).read().count()
        == warehouse.table(layout.RAW_TRANSACTIONS).read().count()
    )
    for _ in range(2):
        assert cardsift("stream", "enrich", feed_dir) == 0
    non_null_id_df = spark.read.parquet(str(feed_dir)).filter("trans_num IS NOT NULL")
    assert warehouse.log(layout.LIVE_ENRICHED).read().count() == non_null_id_df.count()


def test_sql_and_report_commands_read_warehouse_tables(
    spark, cardsift, warehouse, delivery, tmp_path
):
    assert (
        cardsift("init")
        == cardsift("load", delivery)
        == cardsift("build-features")
        == 0
    )
    publish_predictions(
        warehouse,
        make_scored_df(spark, [verdict("caught", 0.9, 1), verdict("refund", 0.2)]),
    )
    for name in REPORTS:
        assert cardsift("report", name) == 0
    assert (
        cardsift("periods")
        == cardsift("tables")
        == cardsift("tables", "--superseded")
        == 0
    )

    statement = "SELECT amt FROM raw_transactions JOIN marts_fraud_predictions ON trans_num = transaction_id"
    assert cardsift("sql", statement, "--output", tmp_path / "result") == 0
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [(-5.0,)]
    assert cardsift("sql", "SELECT * FROM no_such_table") == 1


def test_backtest_and_tune_use_date_options(cardsift, delivery, capsys, caplog):
    assert cardsift("load", delivery) == 0
    assert cardsift("backtest", "--bounds", "2020-02-01", "2020-05-01") == 0
    assert "|2020-02-01|" in capsys.readouterr().out
    assert (
        cardsift("tune", "--validation-start", "2030-01-01", "--cutoff", "2031-01-01")
        == 1
    )
    assert "no fraud between 2030-01-01 and 2031-01-01" in caplog.text


def test_scoring_does_not_reuse_model_with_different_cutoff(
    cardsift, warehouse, delivery
):
    def score_and_count_distinct_probabilities(*options: str) -> int:
        assert cardsift("score", *options) == 0
        return (
            warehouse.table(layout.PREDICTIONS)
            .read()
            .select("fraud_probability")
            .distinct()
            .count()
        )

    assert cardsift("load", delivery) == cardsift("build-features") == 0
    assert cardsift("train", "full_features", "--trees", 1, "--max-depth", 1) == 0
    assert score_and_count_distinct_probabilities("--cutoff", "2020-06-01") > 2
    assert score_and_count_distinct_probabilities() <= 2


def test_invalid_input_leaves_raw_table_unchanged(
    cardsift, warehouse, delivery, tmp_path
):
    invalid_dir = tmp_path / "wrong"
    invalid_dir.mkdir()
    assert cardsift("load", delivery) == 0
    assert cardsift("load", invalid_dir) == 1
    (invalid_dir / "stock.csv").write_text("item,count\nbolt,3")
    assert cardsift("load", invalid_dir) == 1
    assert warehouse.table(layout.RAW_TRANSACTIONS).read().count() == 601


def test_missing_table_is_reported_without_traceback(cardsift, caplog):
    assert cardsift("score") == 1
    assert "Nothing is stored at" in caplog.text


def test_lists_queries_and_writes_query_results(spark, data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    assert (
        main(
            [
                "query",
                "threshold_sweep",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "sweep"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 9

"""Command that runs a Structured Streaming job on Parquet file sources."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cardsift import schemas
from cardsift.cli import stored
from cardsift.cli.command import WAREHOUSE_OPTION, command, option
from cardsift.errors import CardsiftError
from cardsift.sources.warehouse import Warehouse
from cardsift.streaming import dispatch, feed, scores, scoring

FEED_JOBS = {
    "ingest": feed.ingest,
    "profiles": feed.maintain_profiles,
    "velocity": feed.count_velocity,
    "hourly-volume": feed.track_hourly_volume,
    "bursts": feed.detect_bursts,
}
# These jobs also read the raw table, to compare each message against the transaction history.
HISTORY_JOBS = {"enrich": scoring.enrich, "score": scoring.score}
SCORE_JOBS = {"alerts": scores.raise_alerts, "performance": scores.track_performance}
DELIVERIES_JOB = "deliveries"
DISPATCH_JOB = "dispatch"
JOBS_WITH_OUTBOX = ("score", "alerts", DISPATCH_JOB)


@command(
    WAREHOUSE_OPTION,
    option(
        "job",
        "the job to run",
        choices=[*FEED_JOBS, *HISTORY_JOBS, *SCORE_JOBS, DELIVERIES_JOB, DISPATCH_JOB],
    ),
    option(
        "folder",
        "where messages arrive; scores for alerts, performance and deliveries; answers for dispatch",
    ),
    option(
        "--receipts", "for deliveries: where delivery receipts arrive", metavar="FOLDER"
    ),
    option(
        "--every",
        "keep running, with a batch this often, such as '1 minute'",
        metavar="INTERVAL",
    ),
    option(
        "--per-day",
        "most notices per card and day (default: 2 for dispatch, else no limit)",
        type=int,
    ),
)
def stream(
    warehouse: Warehouse,
    job: str,
    folder: str,
    receipts: str | None,
    every: str | None,
    per_day: int | None,
) -> None:
    """Run a streaming job from its last checkpoint; by default, stop once all available data is processed."""
    if per_day is not None and job not in JOBS_WITH_OUTBOX:
        raise CardsiftError(f"The {job} job sends no notices, so it takes no --per-day")
    writer = _build_stream_writer(
        warehouse,
        job,
        folder,
        receipts,
        {} if per_day is None else {"per_day": per_day},
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _build_stream_writer(
    warehouse: Warehouse,
    job: str,
    folder: str,
    receipts: str | None,
    limit_kwargs: dict,
) -> DataStreamWriter:
    def read_stream(path: str, schema: StructType) -> DataFrame:
        return warehouse.spark.readStream.schema(schema).parquet(path)

    if job in FEED_JOBS:
        return FEED_JOBS[job](warehouse, read_stream(folder, schemas.TRANSACTION_FEED))
    if job in HISTORY_JOBS:
        feed_df = read_stream(folder, schemas.TRANSACTION_FEED)
        return HISTORY_JOBS[job](
            warehouse, feed_df, stored.staged(warehouse), **limit_kwargs
        )
    if job == DISPATCH_JOB:
        responses_df = read_stream(folder, schemas.CLASSIFIER_RESPONSES)
        return dispatch.dispatch_alerts(
            warehouse, responses_df, stored.predictions(warehouse), **limit_kwargs
        )
    scored_df = read_stream(folder, schemas.SCORED_TRANSACTIONS)
    if job in SCORE_JOBS:
        return SCORE_JOBS[job](warehouse, scored_df, **limit_kwargs)
    if not receipts:
        raise CardsiftError(f"The {DELIVERIES_JOB} job needs --receipts")
    return scores.track_deliveries(
        warehouse, scored_df, read_stream(receipts, schemas.ALERT_RECEIPTS)
    )


COMMANDS = (stream,)

"""Streaming archival of raw API responses, with hourly counts per source."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR, floor_to_slot
from playmeter.operators.keys import union_by_name
from playmeter.plans.ingestion.archive import archive_calls
from playmeter.sources.answers import payload_bytes
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.tables import TableSpec
from playmeter.streaming.runner import RunningStream, make_merge_handler

HOURLY_CALLS = TableSpec(
    "hourly_calls",
    "source string, hour_start timestamp, received bigint, archived bigint, failed bigint, payload_bytes bigint",
    key=("source", "hour_start"),
)


def keep_archive(lake: Lake, calls: DataFrame, every: timedelta | None = None) -> None:
    """Append new calls to the raw archive (first write wins) and update ``hourly_calls``.

    If a batch is retried after a failure between the two writes, the archive returns the rows from
    the first attempt, so the counts stay consistent with it.
    """
    merge_counts = make_merge_handler(lake, HOURLY_CALLS, _sum_hourly_counts)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        inserted_df = archive_calls(lake, batch_df, datetime.now(UTC), batch).read()
        archived_df = inserted_df.withColumns(
            {
                "archived": F.lit(1),
                "failed": F.isnotnull("call_error").cast("int"),
                "payload_bytes": payload_bytes(),
            }
        )
        counts_df = union_by_name(
            [batch_df.withColumn("received", F.lit(1)), archived_df]
        )
        merge_counts(
            counts_df.withColumn("hour_start", floor_to_slot("collected_at", HOUR)),
            batch,
        )

    RunningStream(lake, HOURLY_CALLS.name, calls, write_batch, every).wait()


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    metric_cols = [
        name for name in HOURLY_CALLS.schema.names if name not in HOURLY_CALLS.key
    ]
    return counts.groupBy(*HOURLY_CALLS.key).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )

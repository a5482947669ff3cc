"""Streaming sources backed by Parquet folders, and replay of historical data through them."""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playmeter.functions.exact import truncated_div
from playmeter.functions.instants import EPOCH, MICROSECOND, to_micros
from playmeter.operators.keys import union_by_name
from playmeter.session import run_in_parallel
from playmeter.sources.files import Folder, create_scratch_folder
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    API_CALLS,
    JOB_RUNS,
    PLAYER_EVENTS,
    TOPIC_MESSAGES,
    VIEWER_EVENTS,
    TableSpec,
)

# Arrival time expression for each table. API calls are ordered by ID instead, which is immune to clock skew.
ARRIVAL_TIME_COLUMNS = {
    API_CALLS: "received_at",
    TOPIC_MESSAGES: "published_at",
    PLAYER_EVENTS: "ingested_at",
    VIEWER_EVENTS: "ingested_at",
    JOB_RUNS: "greatest(ended_at, started_at)",
}

# Process a backlog in batches of about this size, so that a failure only reprocesses one batch.
BYTES_PER_BATCH = 64 << 30


def follow(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in ``folder`` and its subfolders, oldest first, using the schema of ``spec``."""
    Folder(spark, folder).make()
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(spec.schema)
        .options(**options)
        .parquet(folder, recursiveFileLookup=True)
    )


def publish_to_inbox(rows: DataFrame, folder: str, name: str) -> None:
    """Atomically publish ``rows`` to the inbox subfolder ``name``, unless it already exists."""
    spark = rows.sparkSession
    if not Folder(spark, f"{folder}/{name}").exists():
        # Readers skip folders whose name begins with an underscore.
        staging_dir = Folder(spark, f"{folder}/_drafts")
        temp_name = uuid.uuid4().hex
        rows.write.parquet(f"{staging_dir.path}/{temp_name}")
        staging_dir.move(temp_name, Folder(spark, folder), name)


def replay(
    lake: Lake,
    specs: Sequence[TableSpec],
    run_job: Callable,
    instalments: int = 2,
    span: timedelta | None = None,
) -> list:
    """Backfill a streaming job by replaying whole tables through it in arrival order.

    Rows are staged in scratch folders as ``instalments`` chunks of equal arrival range, with the same
    boundaries for all tables. After each non-empty chunk is delivered, ``run_job`` is called with one stream
    per table, so the job also stops and resumes between chunks. Returns the results of those calls.

    Files within a chunk are unordered. For an order-sensitive job, set ``span`` to the maximum time range
    of a batch: each chunk is then processed as a single batch that covers at most that range.
    """
    spark = lake.spark
    dfs = [_add_arrival_columns(lake.read(spec), spec) for spec in specs]
    extent = _get_arrival_bounds(
        union_by_name(df.select("arrival", "arrived_micros") for df in dfs)
    )
    num_chunks = (
        max(instalments, extent.duration // to_micros(span) + 1)
        if span
        else instalments
    )
    staging_dirs = run_in_parallel(
        spark,
        *(
            partial(_write_replay_chunks, df.drop("arrived_micros"), extent, num_chunks)
            for df in dfs
        ),
    )
    inboxes = [Folder(spark, create_scratch_folder(spark)) for _ in specs]
    batch_bytes = None if span else BYTES_PER_BATCH
    streams = [
        follow(spark, inbox.path, spec, batch_bytes)
        for inbox, spec in zip(inboxes, specs, strict=True)
    ]
    results = []
    chunk_ids = {
        int(name.removeprefix("instalment="))
        for staging_dir in staging_dirs
        for name in staging_dir.names()
    }
    for name in (f"instalment={chunk_id}" for chunk_id in sorted(chunk_ids or {0})):
        for staging_dir, inbox in zip(staging_dirs, inboxes, strict=True):
            if name in staging_dir.names():
                staging_dir.move(name, inbox)
        results.append(run_job(*streams))
    return results


def get_first_arrival_time(lake: Lake, specs: Sequence[TableSpec]) -> datetime | None:
    """Return the earliest arrival time across the tables, or ``None`` if they are all empty."""
    arrivals_df = union_by_name(
        _add_arrival_columns(lake.read(spec), spec).select("arrived_micros")
        for spec in specs
    )
    min_micros = arrivals_df.agg(F.min("arrived_micros")).first()[0]
    return None if min_micros is None else EPOCH + min_micros * MICROSECOND


def _add_arrival_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    micros = F.unix_micros(F.expr(ARRIVAL_TIME_COLUMNS[spec]))
    return rows.withColumns(
        {
            "arrival": F.col("call_id") if spec == API_CALLS else micros,
            "arrived_micros": micros,
        }
    )


def _get_arrival_bounds(rows: DataFrame) -> Row:
    bounds_df = rows.agg(
        F.min("arrival"),
        F.max("arrival"),
        F.max("arrived_micros") - F.min("arrived_micros"),
    )
    return bounds_df.toDF("first", "last", "duration").fillna(0).first()


def _write_replay_chunks(rows: DataFrame, extent: Row, instalments: int) -> Folder:
    """Write ``rows`` to a new scratch folder, partitioned into chunks by arrival range."""
    folder = f"{create_scratch_folder(rows.sparkSession)}/instalments"
    chunk_id = truncated_div(
        F.col("arrival") - extent.first, (extent.last - extent.first) // instalments + 1
    )
    rows.withColumn("instalment", chunk_id).drop("arrival").write.partitionBy(
        "instalment"
    ).parquet(folder)
    return Folder(rows.sparkSession, folder)

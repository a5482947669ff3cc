"""Raw archive that stores every poll response as received, valid or not, so downstream tables can be rebuilt."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import any_of
from playmeter.functions.instants import HOUR, timestamp_lit, utc_day
from playmeter.operators.lookup import broadcast_if_small
from playmeter.outcome import Outcome
from playmeter.sources.answers import (
    POLLED_SOURCES,
    PRICES,
    VIEWERS,
    payload_bytes,
    with_reject_reason,
)
from playmeter.sources.lake import MicroBatch, Lake, WriteResult
from playmeter.sources.sinks import collect_partition_days, filter_new_rows
from playmeter.sources.tables import API_CALLS, RAW_ARCHIVE, TableSpec

# Retention period per source. Stream lists are by far the largest payloads; unlisted sources never expire.
RETENTION = {VIEWERS: 24 * HOUR, PRICES: 120 * HOUR}


def read_incoming_calls(
    lake: Lake,
    sources: Sequence[str],
    since: datetime | None = None,
    table: TableSpec = API_CALLS,
) -> DataFrame:
    """Read the API calls for ``sources``, optionally limited to those collected at or after ``since``."""
    source_filter = F.col("source").isin(*sources)
    if since is None:
        return lake.read(table).filter(source_filter)
    return lake.read_recent(table, since).filter(
        source_filter & (F.col("collected_at") >= timestamp_lit(since))
    )


def archive_calls(
    lake: Lake, calls: DataFrame, as_of: datetime, batch: MicroBatch | None = None
) -> WriteResult:
    """Append new calls to the archive with their validation result. Retries never overwrite archived calls.

    New calls are selected using only the key and ``call_id``, so payloads are read once and never sorted, and
    only new ones are parsed. The join shuffles payloads only if there are too many new call IDs to broadcast.
    """
    archive = lake.table(RAW_ARCHIVE)
    attempts = calls.groupBy(*RAW_ARCHIVE.key, "call_id").agg(
        F.count("*").alias("deliveries")
    )
    new_keys = broadcast_if_small(
        filter_new_rows(archive, attempts, ["call_id"]).select(
            *API_CALLS.key, "deliveries"
        )
    )
    new_calls = calls.join(new_keys, list(API_CALLS.key), "left_semi")
    if not new_keys.filter("deliveries > 1").isEmpty():
        new_calls = new_calls.distinct()
    elif calls.rdd.getNumPartitions() == 1:
        # A single input partition is cheap to repartition and would otherwise be parsed on one core.
        new_calls = new_calls.repartition(
            lake.spark.sparkContext.defaultParallelism, RAW_ARCHIVE.folder
        )
    validated_calls = with_reject_reason(new_calls).drop("cause")
    return archive.append(
        validated_calls.withColumns(
            {"usable": F.isnull("reject_reason"), "archived_at": timestamp_lit(as_of)}
        ),
        batch,
        usable=F.count_if("usable"),
        rejected=F.count("reject_reason"),
    )


def usable_answers(lake: Lake) -> DataFrame:
    """Read the archived responses that contain a usable measurement."""
    return lake.read(RAW_ARCHIVE).filter("usable")


def rejected_answers(lake: Lake) -> DataFrame:
    """Read the archived responses that failed validation, with their ``reject_reason``."""
    return lake.read(RAW_ARCHIVE).filter("NOT usable")


def archive_polls(
    lake: Lake, as_of: datetime, since: datetime | None = None
) -> Outcome:
    """Archive the calls to the three polled sources and return the rows added by this run."""
    write_result = archive_calls(
        lake, read_incoming_calls(lake, POLLED_SOURCES, since), as_of
    )
    output_cols = (
        "source",
        "identifier",
        "collected_at",
        "call_id",
        "http_status",
        "usable",
        "reject_reason",
    )
    return Outcome(write_result.read().select(*output_cols), write_result.metrics)


def apply_retention(
    lake: Lake,
    as_of: datetime,
    retention: Mapping[str, timedelta] = RETENTION,
    table: TableSpec = RAW_ARCHIVE,
) -> Outcome:
    """Delete expired calls and report the rows and bytes retained and removed per source and day.

    The table is partitioned by source and day, and only partitions with expired calls are rewritten.
    """
    is_expired = any_of(
        (F.col("source") == source)
        & (F.col("collected_at") < timestamp_lit(as_of - period))
        for source, period in retention.items()
    )
    calls = lake.read(table)
    rewritten_days = lake.table(table).remove(is_expired)
    report = calls.groupBy("source", utc_day("collected_at").alias("day")).agg(
        F.count_if(~is_expired).alias("kept_rows"),
        F.count_if(is_expired).alias("expired_rows"),
        F.sum(F.when(~is_expired, payload_bytes()).otherwise(0)).alias("kept_bytes"),
        F.sum(F.when(is_expired, payload_bytes()).otherwise(0)).alias("freed_bytes"),
    )
    return Outcome(report, {"days_rewritten": len(rewritten_days)})

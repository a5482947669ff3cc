"""Sessionize failed runs from the run journal stream into incidents per component."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.instants import (
    HOUR,
    to_micros,
    micros_between,
    timestamp_lit,
    add_duration,
    slot_index,
)
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.tables import TableSpec
from playmeter.streaming.runner import RunningStream

# Failures at most this far apart belong to the same incident, which resolves this long after its last failure.
INCIDENT_GAP = 24 * HOUR

FAILURE_INCIDENTS = TableSpec(
    "failure_incidents",
    """component string, opened_at timestamp, last_failure_at timestamp, failures bigint,
    first_error string, resolved_at timestamp""",
    key=("component", "opened_at"),
)


def aggregate_failures_by_slot(runs: DataFrame) -> DataFrame:
    """Aggregate failed runs by component and ``INCIDENT_GAP``-sized slot. Each group falls within one incident."""
    return (
        runs.filter("status = 'failed'")
        .groupBy("component", slot_index("started_at", INCIDENT_GAP).alias("slot"))
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.count("*").alias("runs"),
            F.min_by("error_message", F.struct("started_at", "run_id")).alias("error"),
        )
    )


def sessionize_failures(slots_df: DataFrame, as_of: datetime) -> DataFrame:
    """Merge slots whose failures are at most ``INCIDENT_GAP`` apart. Each window partition has one row per slot."""
    window = Window.partitionBy("component").orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(window), "first_at")
    resolves_at = add_duration(F.max("last_at"), INCIDENT_GAP)
    return (
        slots_df.withColumn(
            "opening",
            F.when(gap_micros <= to_micros(INCIDENT_GAP), None).otherwise(
                F.col("first_at")
            ),
        )
        .withColumn("opened_at", F.max("opening").over(window))
        .groupBy("component", "opened_at")
        .agg(
            F.max("last_at").alias("last_failure_at"),
            F.sum("runs").alias("failures"),
            F.min_by("error", "slot").alias("first_error"),
            F.when(resolves_at <= timestamp_lit(as_of), resolves_at).alias(
                "resolved_at"
            ),
        )
    )


def keep_failure_incidents(
    lake: Lake,
    runs: DataFrame,
    every: timedelta | None = None,
    as_of: datetime | None = None,
) -> None:
    """Maintain ``failure_incidents``, including open ones, as of each batch's processing time or a fixed ``as_of``.

    The streaming state holds the slot aggregates, one row per component and day. Incidents are recomputed
    from it after each batch, so a late failure can extend an incident or merge two.
    """

    def write_batch(slots_df: DataFrame, _: MicroBatch) -> None:
        lake.table(FAILURE_INCIDENTS).replace(
            sessionize_failures(slots_df, as_of or datetime.now(UTC))
        )

    RunningStream(
        lake,
        FAILURE_INCIDENTS.name,
        aggregate_failures_by_slot(runs),
        write_batch,
        every,
        mode="complete",
    ).wait()

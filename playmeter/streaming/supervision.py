"""Live monitoring: streams maintain small summary tables, and alert rules are evaluated on a timer.

The timer is deliberately independent of the streams. The most important alerts concern missing data,
and an idle stream triggers no micro-batch.

Summaries are bucketed by arrival minute and collection minute, latencies keep microsecond precision, and
rules are evaluated on minute boundaries, so all values match the batch cycle exactly. Micro-batches only
append to the summaries. Missed cycles and cycles in a historical replay are backfilled in a single pass.
"""

import logging
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from functools import cached_property
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    timestamp_lit,
    ceil_slot_index,
    slot_index,
    slot_start,
)
from playmeter.operators.keys import union_by_name
from playmeter.operators.schedule import Schedule
from playmeter.plans.supervision.alerts import apply_rules
from playmeter.plans.supervision.gauges import RUNS_LOOKBACK, MetricSource
from playmeter.plans.supervision.indicators import event_latency
from playmeter.plans.supervision.notices import (
    Channel,
    DeliveryError,
    format_resolved_message,
    notify,
    format_opened_message,
    enqueue_notifications,
)
from playmeter.plans.supervision.replay import (
    History,
    incidents_to_alerts,
    detect_incidents,
)
from playmeter.plans.supervision.rules import is_open
from playmeter.session import run_in_parallel
from playmeter.settings import RECENT_WINDOW
from playmeter.sources.inline import materialize_locally
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.tables import ALERTS, FACT_POPULARITY, GAME_MAPPING, TableSpec
from playmeter.streaming.runner import (
    BatchHandler,
    RunningStream,
    make_append_handler,
    wait_for_all,
)

log = logging.getLogger(__name__)

TITLE_OBSERVATIONS = TableSpec(
    "watched_titles",
    "steam_appid bigint, ingested_at timestamp, collected_at timestamp",
    key=("steam_appid", "ingested_at"),
    dated_by="collected_at",
)
LATENCY_COUNTS = TableSpec(
    "watched_latencies",
    "collected_at timestamp, ingested_at timestamp, latency bigint, readings bigint",
    key=("collected_at", "ingested_at", "latency"),
    dated_by="collected_at",
)
RUN_COUNTS = TableSpec(
    "watched_runs",
    "started_at timestamp, arrived_at timestamp, component string, failures bigint",
    key=("started_at", "arrived_at", "component"),
    dated_by="started_at",
)

# Key under which the alert log records the last 15-minute slot evaluated by a backfill.
_EVALUATION_PROGRESS_KEY = "quarter_hours"


class LiveSignals(MetricSource):
    """Metric source backed by the streaming summary tables."""

    @cached_property
    def readings(self) -> DataFrame:
        return self.lake.table(TITLE_OBSERVATIONS).read_recent(
            self.as_of - RECENT_WINDOW
        )

    @cached_property
    def latencies(self) -> DataFrame:
        return self.lake.table(LATENCY_COUNTS).read_recent(self.as_of - RECENT_WINDOW)

    @cached_property
    def runs(self) -> DataFrame:
        return self.lake.table(RUN_COUNTS).read_recent(self.as_of - RUNS_LOOKBACK)


def start_summary_streams(
    lake: Lake, players: DataFrame, runs: DataFrame, every: timedelta | None = None
) -> list[RunningStream]:
    """Start the two streams that maintain the summary tables used by the alert rules."""

    def make_summary_handler(spec: TableSpec, agg_expr: Column) -> BatchHandler:
        return make_append_handler(
            lake,
            spec,
            lambda df: df.groupBy(*spec.key).agg(agg_expr.alias(spec.schema.names[-1])),
        )

    write_titles = make_summary_handler(TITLE_OBSERVATIONS, F.max("collected_at"))
    write_latencies = make_summary_handler(LATENCY_COUNTS, F.sum("readings"))

    def write_event_summaries(batch_df: DataFrame, batch: MicroBatch) -> None:
        by_minute_df = batch_df.withColumn(
            "collected_at", _ceil_to_minute("collected_at")
        )
        run_in_parallel(
            lake.spark,
            lambda: write_titles(batch_df, batch),
            lambda: write_latencies(by_minute_df, batch),
        )

    events_df = players.withColumns(
        {
            "latency": event_latency(),
            "readings": F.lit(1),
            "ingested_at": _ceil_to_minute("ingested_at"),
        }
    )
    run_outcomes_df = runs.select(
        "component",
        _ceil_to_minute("started_at").alias("started_at"),
        _ceil_to_minute(F.greatest("ended_at", "started_at")).alias("arrived_at"),
        (F.col("status") == "failed").cast("int").alias("failures"),
    )
    return [
        RunningStream(
            lake, TITLE_OBSERVATIONS.name, events_df, write_event_summaries, every
        ),
        RunningStream(
            lake,
            RUN_COUNTS.name,
            run_outcomes_df,
            make_summary_handler(RUN_COUNTS, F.sum("failures")),
            every,
        ),
    ]


def catch_up(lake: Lake, players: DataFrame, runs: DataFrame) -> None:
    """Update the summary tables with all available data."""
    wait_for_all(start_summary_streams(lake, players, runs))


def follow_arrivals(
    lake: Lake, players: DataFrame, runs: DataFrame, since: datetime, until: datetime
) -> None:
    """Update the summaries and evaluate the 15-minute ticks before the latest arrival, within the given range.

    Both streams must have been delivered up to the same timestamp.
    """
    catch_up(lake, players, runs)
    observations_df = lake.table(TITLE_OBSERVATIONS).read()
    run_counts_df = lake.table(RUN_COUNTS).read()
    arrivals_df = observations_df.select("ingested_at").union(
        run_counts_df.select("arrived_at")
    )
    if latest_arrival_micros := arrivals_df.agg(
        F.unix_micros(F.max("ingested_at"))
    ).first()[0]:
        evaluate_backlog(
            lake,
            min(until, EPOCH + latest_arrival_micros * MICROSECOND - MINUTE),
            since,
        )


def evaluate_backlog(
    lake: Lake, until: datetime, since: datetime | None = None
) -> None:
    """Backfill alerts and notifications for all 15-minute ticks up to ``until`` that the log does not cover.

    Each tick uses only data that had arrived by then. An empty log is backfilled from ``since``, or else from
    the start of the history. Notifications are stale by now, so they are only written to the outbox.
    """
    alerts_table = lake.table(ALERTS)
    alerts = alerts_table.read()
    last_alert_id, last_change_slot = alerts.agg(
        F.zeroifnull(F.max("alert_id")),
        slot_index(F.max(F.greatest("opened_at", "resolved_at")), QUARTER_HOUR),
    ).first()
    last_evaluated_slot = max(
        alerts_table.last_batch(_EVALUATION_PROGRESS_KEY), last_change_slot or -1
    )
    resume_at = EPOCH + (last_evaluated_slot + 1) * QUARTER_HOUR
    history = _load_history(lake, resume_at)
    start = max(
        resume_at,
        since or (resume_at if last_evaluated_slot >= 0 else history.start() or until),
    )
    schedule = Schedule(start, until, QUARTER_HOUR)
    if schedule.first <= schedule.last:
        updated_df = materialize_locally(
            _extend_alert_log(
                alerts,
                materialize_locally(detect_incidents(history, schedule)),
                schedule,
                last_alert_id,
            )
        )
        # Enqueue first: the outbox deduplicates notifications, so a crash between the two writes is safe to retry.
        enqueue_notifications(
            lake, _build_notifications_since(updated_df, start), until
        )
        alerts_table.replace(
            updated_df, batch=MicroBatch(_EVALUATION_PROGRESS_KEY, schedule.last)
        )


def run_alert_cycle(
    lake: Lake, now: datetime, channel: Channel | None = None
) -> DataFrame:
    """Evaluate all rules against the summaries, update the alert log and send notifications for the changes.

    Return each rule's evaluation result with its counts of opening and closing notifications.
    """
    as_of = _floor_to_minute(now)
    evaluation_df = apply_rules(LiveSignals(lake, as_of)).rows
    notification_counts_df = (
        notify(lake, as_of, channel=channel)
        .rows.groupBy("rule")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}s_announced")
                for kind in ("opening", "closing")
            )
        )
    )
    report_df = evaluation_df.join(notification_counts_df, "rule", "left").fillna(
        0, notification_counts_df.columns
    )
    return report_df.select(timestamp_lit(as_of).alias("evaluated_at"), "*")


def watch(
    lake: Lake,
    players: DataFrame,
    runs: DataFrame,
    every: timedelta | None = None,
    channel: Channel | None = None,
    clock: Iterable[datetime] | None = None,
    backlog: bool = False,
) -> None:
    """Update the summaries and run an alert cycle. If ``every`` is set, keep streaming and repeat at that interval.

    ``clock`` yields the timestamp of each cycle, blocking as needed, and defaults to wall-clock time. If
    ``backlog`` is true, cycles missed before the first one are backfilled.
    """

    def try_alert_cycle(now: datetime) -> None:
        try:
            run_alert_cycle(lake, now, channel)
        except DeliveryError as error:
            log.warning("%s; they will be tried again in the next cycle", error)

    ticks = iter(clock or _generate_clock_ticks(every))
    start = _floor_to_minute(next(ticks))
    catch_up(lake, players, runs)
    if backlog:
        evaluate_backlog(lake, start - MINUTE)
    try_alert_cycle(start)
    if not every:
        return
    streams = start_summary_streams(lake, players, runs, every)
    try:
        for now in ticks:
            try_alert_cycle(now)
            for stream in streams:
                if not stream.query.isActive:
                    stream.wait()
    finally:
        for stream in streams:
            stream.query.stop()


def _load_history(lake: Lake, start: datetime) -> History:
    """Load the summaries for cycles from ``start`` on. Read all observations, as the latest may be arbitrarily old."""
    signals = LiveSignals(lake, start)
    runs = signals.runs.withColumns(
        dict.fromkeys(["start_known_at", "end_known_at"], F.col("arrived_at"))
    )
    observations_df, mapping_df, facts_df = (
        lake.table(spec).read()
        for spec in (TITLE_OBSERVATIONS, GAME_MAPPING, FACT_POPULARITY)
    )
    return History(observations_df, signals.latencies, runs, mapping_df, facts_df)


def _extend_alert_log(
    alerts: DataFrame, incidents_df: DataFrame, schedule: Schedule, last_alert_id: int
) -> DataFrame:
    """Merge incidents into the alert log. An incident at the first tick continues its rule's open alert, if any."""
    first_tick = timestamp_lit(EPOCH + schedule.first * schedule.step)
    open_rules_df = alerts.filter(is_open()).select(
        "rule", first_tick.alias("opened_at")
    )
    ongoing_df = incidents_df.filter(F.col("opened_at") == first_tick).select(
        "rule", F.struct("resolved_at").alias("going_on")
    )
    resolved_at = F.when(
        is_open(),
        F.when(F.isnull("going_on"), first_tick).otherwise(
            F.col("going_on.resolved_at")
        ),
    )
    existing_alerts_df = alerts.join(ongoing_df, "rule", "left").withColumns(
        {
            "resolved_at": F.coalesce("resolved_at", resolved_at),
            "resolution_notified_at": F.coalesce(
                "resolution_notified_at",
                F.when(F.isnotnull("notified_at"), resolved_at),
            ),
        }
    )
    new_alerts_df = incidents_to_alerts(
        incidents_df.join(open_rules_df, ["rule", "opened_at"], "left_anti"),
        last_alert_id,
    )
    return union_by_name(
        df.select(*ALERTS.schema.names) for df in (existing_alerts_df, new_alerts_df)
    )


def _build_notifications_since(alerts: DataFrame, start: datetime) -> DataFrame:
    notification_kinds = {
        "opening": ("notified_at", format_opened_message()),
        "closing": ("resolution_notified_at", format_resolved_message()),
    }
    return union_by_name(
        alerts.filter(F.col(timestamp_col) >= timestamp_lit(start))
        .select(F.lit(kind), "alert_id", body)
        .toDF("kind", "subject", "body")
        for kind, (timestamp_col, body) in notification_kinds.items()
    )


def _generate_clock_ticks(every: timedelta | None) -> Iterator[datetime]:
    yield datetime.now(UTC)
    while every:
        sleep(every.total_seconds())
        yield datetime.now(UTC)


def _floor_to_minute(instant: datetime) -> datetime:
    return instant.replace(second=0, microsecond=0)


def _ceil_to_minute(instant: Column | str) -> Column:
    """Round a timestamp up to the minute. This preserves whether it is strictly after any given minute boundary."""
    return slot_start(ceil_slot_index(instant, MINUTE), MINUTE)

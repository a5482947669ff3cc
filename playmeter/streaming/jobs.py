"""Entry points that connect the streaming jobs to their live sources.

Each job reads from a broker, the journal or an *inbox*, a landing folder for Parquet files with a table's
schema. The consumer populates the player and viewer inboxes when ``forward_dir`` is set. A job
processes the available data and returns, or keeps running if ``every`` sets a trigger interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.outcome import JobError, Outcome
from playmeter.plans.ingestion.collectors import folder_broker
from playmeter.plans.supervision.alerts import get_open_critical_rules
from playmeter.sources.brokers import Broker
from playmeter.sources.journal import CONSUMER, read_journal_stream, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.messages import TOPICS
from playmeter.sources.tables import (
    ALERTS,
    API_CALLS,
    GAME_MAPPING,
    JOB_RUNS,
    PLAYER_EVENTS,
    TOPIC_MESSAGES,
    VIEWER_EVENTS,
    TableSpec,
)
from playmeter.streaming import archive, dedup, incidents, live_tables, supervision
from playmeter.streaming.consumer import BATCH_REPORTS, Consumer
from playmeter.streaming.inbox import publish_to_inbox, follow
from playmeter.streaming.runner import reset_checkpoint, wait_for_all


def consume_topics(
    lake: Lake,
    broker: Broker | None = None,
    messages_inbox: str | None = None,
    strict: bool = False,
    rewind: str | None = None,
    forward_dir: str | None = None,
    every: timedelta | None = None,
) -> Outcome:
    """Consume both topics into the event tables, effectively once, and return the per-batch reports.

    Each broker topic has its own checkpoint, so it can be rewound independently.
    An inbox of mixed-topic messages uses a single checkpoint named 'inbox'.
    """
    if messages_inbox:
        streams = {"inbox": follow(lake.spark, messages_inbox, TOPIC_MESSAGES)}
    else:
        streams = {
            topic.name: (broker or folder_broker(lake)).subscribe(topic.name)
            for topic in TOPICS
        }
    if rewind:
        if rewind not in streams:
            raise JobError(f"cannot rewind {rewind}; choose from {', '.join(streams)}")
        reset_checkpoint(lake, rewind)
    with journaled(lake, CONSUMER) as run:
        consumer = Consumer(lake, run, strict=strict, forward_dir=forward_dir)
        try:
            wait_for_all(
                [
                    consumer.start(messages, checkpoint, every)
                    for checkpoint, messages in streams.items()
                ]
            )
        finally:
            consumer.save_reports()
    reports_df = (
        lake.table(BATCH_REPORTS)
        .read()
        .filter(F.col("run_id") == run.run_id)
        .drop("run_id")
    )
    return Outcome(
        reports_df, {"received": run.records_in, "inserted": run.records_written}
    )


def forward_history(lake: Lake, table: TableSpec, forward_dir: str) -> Outcome:
    """Publish a table's existing rows to its inbox, once, to backfill downstream streams.

    Run this while the consumer is stopped and before it first forwards, or readings will be duplicated.
    """
    history_df = lake.read(table)
    publish_to_inbox(history_df, f"{forward_dir}/{table.name}", "history")
    return Outcome(history_df)


def follow_calls(
    lake: Lake, calls_inbox: str, every: timedelta | None = None
) -> Outcome:
    """Archive raw API responses as they arrive and maintain hourly counts per source."""
    archive.keep_archive(lake, follow(lake.spark, calls_inbox, API_CALLS), every)
    return Outcome(lake.table(archive.HOURLY_CALLS).read())


def follow_distinct_readings(
    lake: Lake, messages_inbox: str, every: timedelta | None = None
) -> Outcome:
    """Deduplicate player messages, retaining only one day of keys in state."""
    late_count = dedup.keep_distinct_readings(
        lake, follow(lake.spark, messages_inbox, TOPIC_MESSAGES), every
    )
    return Outcome(
        lake.table(dedup.DISTINCT_READINGS).read(), {"dropped_as_too_late": late_count}
    )


def follow_hourly_events(
    lake: Lake, players_inbox: str, every: timedelta | None = None
) -> Outcome:
    """Maintain hourly event counts and maximum latency."""
    live_tables.keep_hourly_events(
        lake, follow(lake.spark, players_inbox, PLAYER_EVENTS), every
    )
    return Outcome(lake.table(live_tables.HOURLY_EVENTS).read())


def follow_latest_readings(
    lake: Lake, players_inbox: str, every: timedelta | None = None
) -> Outcome:
    """Maintain the latest, previous and peak player count for each title."""
    live_tables.keep_latest_readings(
        lake, follow(lake.spark, players_inbox, PLAYER_EVENTS), every
    )
    return Outcome(live_tables.latest_readings(lake))


def follow_daily_popularity(
    lake: Lake, players_inbox: str, viewers_inbox: str, every: timedelta | None = None
) -> Outcome:
    """Maintain the daily popularity facts from the player and viewer streams."""
    streams = follow(lake.spark, players_inbox, PLAYER_EVENTS), follow(
        lake.spark, viewers_inbox, VIEWER_EVENTS
    )
    live_tables.keep_daily_popularity(lake, *streams, every)
    return Outcome(live_tables.read_daily_popularity(lake, lake.read(GAME_MAPPING)))


def follow_feed_pairs(
    lake: Lake, players_inbox: str, viewers_inbox: str, every: timedelta | None = None
) -> Outcome:
    """Join the player and viewer streams by title and 15-minute window."""
    streams = follow(lake.spark, players_inbox, PLAYER_EVENTS), follow(
        lake.spark, viewers_inbox, VIEWER_EVENTS
    )
    live_tables.keep_feed_pairs(lake, *streams, every)
    return Outcome(live_tables.feed_pairs(lake))


def follow_failures(
    lake: Lake, runs_inbox: str | None = None, every: timedelta | None = None
) -> Outcome:
    """Sessionize each component's failed runs into incidents."""
    incidents.keep_failure_incidents(lake, _read_runs_stream(lake, runs_inbox), every)
    return Outcome(lake.table(incidents.FAILURE_INCIDENTS).read())


def supervise_live(
    lake: Lake,
    players_inbox: str,
    runs_inbox: str | None = None,
    every: timedelta | None = None,
    backlog: bool = False,
) -> Outcome:
    """Open, resolve and send alerts based on the event and run streams, even when they are idle."""
    streams = follow(lake.spark, players_inbox, PLAYER_EVENTS), _read_runs_stream(
        lake, runs_inbox
    )
    supervision.watch(lake, *streams, every, backlog=backlog)
    alerts_df = lake.table(ALERTS).read()
    return Outcome(
        alerts_df.filter("resolved_at IS NULL"),
        failures=get_open_critical_rules(alerts_df),
    )


def _read_runs_stream(lake: Lake, runs_inbox: str | None) -> DataFrame:
    return (
        follow(lake.spark, runs_inbox, JOB_RUNS)
        if runs_inbox
        else read_journal_stream(lake)
    )

"""Replay a directory of tables through the streaming jobs on a scratch branch, with a restart partway through."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.functions.instants import DAY, HOUR
from playmeter.operators.keys import union_by_name
from playmeter.plans.supervision.alerts import get_alerts_before
from playmeter.settings import AS_OF
from playmeter.sources.files import create_scratch_folder
from playmeter.sources.journal import CONSUMER, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.messages import TOPICS, VIEWER_TOPIC
from playmeter.sources.tables import (
    ALERTS,
    API_CALLS,
    GAME_MAPPING,
    JOB_RUNS,
    PLAYER_EVENTS,
    READING_KEY,
    TOPIC_MESSAGES,
    VIEWER_EVENTS,
)
from playmeter.streaming import archive, dedup, incidents, live_tables, supervision
from playmeter.streaming.consumer import Consumer
from playmeter.streaming.drill import recovery_drill
from playmeter.streaming.inbox import get_first_arrival_time, replay


def consume_topics_to_silver(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Consume all messages and return the union of both event tables, with new rows flagged as ``inserted``."""
    lake = Lake(spark, data_dir).branch()
    initial_snapshots = {topic: lake.table(topic.events) for topic in TOPICS}
    with journaled(lake, CONSUMER) as run:
        replay(
            lake,
            [TOPIC_MESSAGES],
            partial(Consumer(lake, run, as_of).drain, position="topics"),
            span=2 * DAY,
        )
    events_df = union_by_name(
        df.withColumns({"topic": F.lit(topic.name), "inserted": F.lit(inserted)})
        for topic, snapshot in initial_snapshots.items()
        for df, inserted in (
            (snapshot.read(), False),
            (lake.table(topic.events).added_since(snapshot), True),
        )
    )
    payload_cols = ("player_count", "twitch_game_id", "viewer_count", "stream_count")
    return events_df.select(
        "topic",
        *READING_KEY,
        *payload_cols,
        "kafka_partition",
        "kafka_offset",
        "inserted"
    )


def stream_replay_one_topic(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report what the consumer receives and inserts on an initial run, a restart and a viewer topic replay."""
    run_drill = partial(
        recovery_drill,
        Lake(spark, create_scratch_folder(spark)),
        rewound=VIEWER_TOPIC,
        as_of=as_of,
    )
    [report_df] = replay(
        Lake(spark, data_dir), [TOPIC_MESSAGES], run_drill, instalments=1
    )
    return report_df


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player readings after streaming deduplication with one day of state retention."""
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        Lake(spark, data_dir),
        [TOPIC_MESSAGES],
        partial(dedup.keep_distinct_readings, lake),
        span=dedup.STATE_RETENTION,
    )
    return lake.table(dedup.DISTINCT_READINGS).read()


def stream_archive_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all API calls into an empty archive and count those received, archived and failed per source and hour."""
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        Lake(spark, data_dir),
        [API_CALLS],
        partial(archive.keep_archive, lake),
        span=2 * DAY,
    )
    return lake.table(archive.HOURLY_CALLS).read()


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, late event count and maximum latency per hour from the player stream."""
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        Lake(spark, data_dir),
        [PLAYER_EVENTS],
        partial(live_tables.keep_hourly_events, lake),
    )
    return lake.table(live_tables.HOURLY_EVENTS).read()


def stream_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily popularity of active titles from both event streams."""
    source_lake = Lake(spark, data_dir)
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        source_lake,
        [PLAYER_EVENTS, VIEWER_EVENTS],
        partial(live_tables.keep_daily_popularity, lake),
    )
    return live_tables.read_daily_popularity(lake, source_lake.read(GAME_MAPPING))


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's latest, previous and peak player counts from the player stream."""
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        Lake(spark, data_dir),
        [PLAYER_EVENTS],
        partial(live_tables.keep_latest_readings, lake),
    )
    return live_tables.latest_readings(lake)


def stream_player_viewer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the player and viewer counts from both streams per title and 15-minute slot."""
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        Lake(spark, data_dir),
        [PLAYER_EVENTS, VIEWER_EVENTS],
        partial(live_tables.keep_feed_pairs, lake),
    )
    return live_tables.feed_pairs(lake)


def stream_failure_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sessionize each component's failures from the job run stream and return one row per incident."""
    lake = Lake(spark, create_scratch_folder(spark))
    replay(
        Lake(spark, data_dir),
        [JOB_RUNS],
        partial(incidents.keep_failure_incidents, lake, as_of=as_of),
    )
    return lake.table(incidents.FAILURE_INCIDENTS).read()


def stream_supervision(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return the alert log after replaying all player events and job runs, followed by ``span`` with no data.

    Monitoring starts from the stored log as of the first arrival and evaluates the rules every 15 minutes.
    """
    lake = Lake(spark, data_dir).branch()
    monitored_specs = [PLAYER_EVENTS, JOB_RUNS]
    end = as_of + span
    start = get_first_arrival_time(lake, monitored_specs) or as_of
    alerts_table = lake.table(ALERTS)
    alerts_table.replace(get_alerts_before(alerts_table.read(), start))
    replay(
        lake,
        monitored_specs,
        partial(supervision.follow_arrivals, lake, since=start, until=end),
    )
    supervision.evaluate_backlog(lake, end, start)
    return lake.read(ALERTS)

"""Entry points for running ingestion jobs and reports against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmeter.plans.ingestion import (
    archive,
    collectors,
    cycle,
    deliveries,
    repair,
    source_reports,
)
from playmeter.settings import AS_OF, RECENT_WINDOW
from playmeter.sources.journal import read_all_runs
from playmeter.sources.lake import Lake
from playmeter.sources.messages import decode_valid_messages
from playmeter.sources.tables import (
    API_CALLS,
    GAME_MAPPING,
    PLAYER_EVENTS,
    TOPIC_MESSAGES,
    VIEWER_EVENTS,
)


def archive_api_calls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive the polls and return each with its validation status and reject reason."""
    return archive.archive_polls(Lake(spark, data_dir).branch(), as_of).rows


def archive_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the raw calls and bytes that the retention policy keeps and removes, per source and day."""
    return archive.apply_retention(
        Lake(spark, data_dir).branch(), as_of, table=API_CALLS
    ).rows


def _publish_and_read_back(
    spark: SparkSession, data_dir: str, feed: collectors.Feed, as_of: datetime
) -> DataFrame:
    lake = Lake(spark, data_dir).branch()
    collectors.publish_feed(lake, feed, as_of)
    return decode_valid_messages(
        collectors.folder_broker(lake).read(feed.topic.name, feed.topic.header_columns),
        feed.topic,
    )


def collect_player_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the player collector and read its messages back from the topic."""
    return _publish_and_read_back(spark, data_dir, collectors.PLAYER_FEED, as_of)


def collect_viewer_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the viewer collector and read its messages back from the topic."""
    return _publish_and_read_back(
        spark, data_dir, collectors.VIEWER_FEED, as_of
    ).select(
        "call_id",
        "steam_appid",
        "topic",
        "message_key",
        "twitch_game_id",
        "unified_name",
        "viewer_count",
        "stream_count",
        "truncated",
        "collected_at",
    )


def collect_price_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the price collector and return the snapshot table with the new rows flagged."""
    return collectors.collect_prices(Lake(spark, data_dir).branch(), as_of).rows.select(
        "steam_appid",
        "collected_at",
        "price_final",
        "price_initial",
        "discount_percent",
        "currency",
        "inserted",
    )


def ingestion_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a full ingestion cycle and report published and inserted counts and check results per topic."""
    return cycle.run_ingestion(Lake(spark, data_dir).branch(), as_of).rows


def ingestion_exit_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that the last ingestion wrote fresh rows and was recorded in the journal."""
    lake = Lake(spark, data_dir)
    return cycle.run_exit_checks(
        lake.table(PLAYER_EVENTS).read(),
        lake.table(VIEWER_EVENTS).read(),
        read_all_runs(lake),
        as_of,
    )


def rebuild_silver_from_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the values recomputed from raw responses with those in the silver layer before repair."""
    return repair.repair_silver(Lake(spark, data_dir).branch(), as_of).rows


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages with their reject reasons."""
    return deliveries.sort_out_messages(Lake(spark, data_dir).branch()).rows


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition and when pending messages start to expire."""
    lake = Lake(spark, data_dir)
    return deliveries.compute_consumer_lag(
        lake.read(TOPIC_MESSAGES), lake.read(PLAYER_EVENTS), lake.read(VIEWER_EVENTS)
    )


def absorbed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by outcome for each topic and day."""
    lake = Lake(spark, data_dir)
    return deliveries.reconcile_deliveries(
        lake.read(TOPIC_MESSAGES),
        lake.read(GAME_MAPPING),
        lake.read(PLAYER_EVENTS),
        lake.read(VIEWER_EVENTS),
    )


def source_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the percentage of valid responses per polled source over the last day."""
    return source_reports.compute_poll_success_rate(
        Lake(spark, data_dir).read_recent(API_CALLS, as_of - RECENT_WINDOW), as_of
    )


def archive_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected responses by source, day and cause to help detect a degrading source."""
    return source_reports.count_rejects_by_cause(Lake(spark, data_dir).read(API_CALLS))


def delisted_title_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose requests are repeatedly refused, which usually means they were delisted."""
    return source_reports.find_persistent_refusals(
        Lake(spark, data_dir).read(API_CALLS)
    )


def storage_growth_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly archive growth per source."""
    return source_reports.estimate_yearly_volume(Lake(spark, data_dir).read(API_CALLS))

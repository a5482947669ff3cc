"""End-to-end ingestion cycle and its post-run checks.

A run can finish without an error and still write nothing. The checks therefore query the
tables and the journal instead of relying on the status reported by each stage.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import MINUTE, timestamp_lit, rounded_minutes_between
from playmeter.operators.checks import report_to_outcome
from playmeter.operators.keys import union_by_name
from playmeter.outcome import Outcome
from playmeter.plans.ingestion.collectors import (
    FEEDS,
    Feed,
    folder_broker,
    publish_feed,
)
from playmeter.session import run_in_parallel
from playmeter.sources.brokers import Broker
from playmeter.sources.inline import create_local_df, materialize_locally
from playmeter.sources.journal import (
    CONSUMER,
    PLAYER_PRODUCER,
    read_all_runs,
    journaled,
    read_local_runs,
)
from playmeter.sources.lake import Lake
from playmeter.streaming.consumer import Consumer

log = logging.getLogger(__name__)

RECENT_WINDOW = 10 * MINUTE
MAX_AGE_MINUTES = 90
REQUIRED_COMPONENTS = (PLAYER_PRODUCER, CONSUMER)


def run_exit_checks(
    players: DataFrame, viewers: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Run five checks covering recent writes, data freshness, and recent producer and consumer runs."""

    def build_check(
        name: str, df: DataFrame, value: Column, passed: Column, *detail_cols: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("check_name"),
            value.alias("value"),
            passed.alias("passed"),
            *detail_cols,
        )

    is_recent = _is_recent("ingested_at", as_of)
    row_count = F.count("*")
    age_minutes = _age_minutes(as_of)
    title_count = F.count_distinct("steam_appid").alias("titles")
    checks = union_by_name(
        [
            build_check(
                "player_rows",
                players.filter(is_recent),
                row_count,
                row_count > 0,
                title_count,
            ),
            build_check(
                "viewer_rows",
                viewers.filter(is_recent),
                row_count,
                F.lit(True),
                title_count,
            ),
            build_check("freshness", players, age_minutes, _is_fresh(age_minutes)),
            _check_component_runs(runs, as_of),
        ]
    )
    return checks.select(
        "check_name",
        F.col("value").cast("decimal(18,1)"),
        "titles",
        "top_status",
        "passed",
    )


def check_ingestion(lake: Lake, as_of: datetime) -> Outcome:
    """Check that the last ingestion wrote fresh player rows and was recorded in the journal."""
    players, viewers = (lake.table(feed.topic.events).read() for feed in FEEDS)
    return report_to_outcome(
        run_exit_checks(players, viewers, read_all_runs(lake), as_of),
        failed="NOT passed",
    )


def run_ingestion(
    lake: Lake,
    as_of: datetime,
    since: datetime | None = None,
    broker: Broker | None = None,
    forward_dir: str | None = None,
) -> Outcome:
    """Archive and publish both feeds, drain both topics into the event tables, and check the result.

    A failure in the optional viewer feed is recorded in the journal and does not block the player feed.
    """
    broker = broker or folder_broker(lake)

    def produce(feed: Feed) -> dict:
        try:
            return dict(publish_feed(lake, feed, as_of, since, broker).counts)
        except Exception:
            if not feed.optional:
                raise
            log.exception("the optional feed %s failed", feed.topic.name)
            return {"calls": 0, "published": 0}

    def drain(feed: Feed) -> None:
        consumer.drain(broker.subscribe(feed.topic.name), position=feed.topic.name)

    producer_counts = run_in_parallel(
        lake.spark, *(partial(produce, feed) for feed in FEEDS)
    )
    with journaled(lake, CONSUMER) as run:
        consumer = Consumer(lake, run, as_of, forward_dir=forward_dir)
        run_in_parallel(lake.spark, *(partial(drain, feed) for feed in FEEDS))
    load_summary = union_by_name(
        _summarize_feed_load(
            lake,
            feed,
            {**counts, "inserted": consumer.inserted[feed.topic.name]},
            as_of,
        )
        for feed, counts in zip(FEEDS, producer_counts, strict=True)
    )
    report, component_checks = run_in_parallel(
        lake.spark,
        lambda: materialize_locally(load_summary),
        _check_component_runs(read_local_runs(lake), as_of).collect,
    )
    failed_topics = [row.topic for row in report.collect() if not row.passed]
    return Outcome(
        report,
        failures=failed_topics
        + [row.check_name for row in component_checks if not row.passed],
    )


def _is_recent(timestamp_col: str, as_of: datetime) -> Column:
    return F.col(timestamp_col) >= timestamp_lit(as_of - RECENT_WINDOW)


def _age_minutes(as_of: datetime) -> Column:
    return rounded_minutes_between(F.max("collected_at"), timestamp_lit(as_of))


def _is_fresh(age_minutes: Column) -> Column:
    return age_minutes.isNotNull() & (age_minutes <= MAX_AGE_MINUTES)


def _check_component_runs(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Check that each required component ran recently. ``top_status`` is its alphabetically last status."""
    expected = create_local_df(
        runs.sparkSession, [(name,) for name in REQUIRED_COMPONENTS], "component string"
    )
    recent_runs = runs.filter(
        F.col("component").isin(*REQUIRED_COMPONENTS) & _is_recent("started_at", as_of)
    )
    return (
        union_by_name([expected, recent_runs])
        .groupBy(F.col("component").alias("check_name"))
        .agg(F.count("started_at").alias("value"), F.max("status").alias("top_status"))
        .withColumn("passed", F.col("value") > 0)
    )


def _summarize_feed_load(
    lake: Lake, feed: Feed, counts: dict[str, int], as_of: datetime
) -> DataFrame:
    """Combine a feed's counters with the current row counts and freshness of its event table."""
    events = lake.table(feed.topic.events).read()
    recent_count = F.count_if(_is_recent("ingested_at", as_of))
    age_minutes = _age_minutes(as_of)
    return events.agg(
        F.lit(feed.topic.name).alias("topic"),
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        F.count("*").alias("rows_after"),
        recent_count.alias("recent_rows"),
        age_minutes.alias("age_minutes"),
        (((recent_count > 0) & _is_fresh(age_minutes)) | feed.optional).alias("passed"),
    )

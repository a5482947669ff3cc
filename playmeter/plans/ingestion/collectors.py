"""Player, viewer and price collectors. Each archives its source's responses, then forwards the valid ones.

Player and viewer readings are published to topics. Prices change slowly and are written directly to
the snapshot table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmeter.outcome import Outcome
from playmeter.plans.ingestion.archive import archive_calls, read_incoming_calls
from playmeter.plans.ingestion.readings import (
    to_silver_rows,
    title_offers,
    title_players,
    title_viewers,
)
from playmeter.session import cached, run_in_parallel
from playmeter.sources.answers import PLAYERS, PRICES, VIEWERS
from playmeter.sources.brokers import Broker, FolderBroker
from playmeter.sources.files import Folder
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import (
    PLAYER_PRODUCER,
    PRICE_COLLECTOR,
    VIEWER_PRODUCER,
    journaled,
)
from playmeter.sources.lake import Lake
from playmeter.sources.messages import PLAYER_TOPIC, VIEWER_TOPIC, Topic, encode
from playmeter.sources.sinks import filter_new_rows, collect_time_ranges
from playmeter.sources.tables import GAME_MAPPING, PRICE_SNAPSHOTS, TableSpec

REJECTED_OFFERS = TableSpec(
    "rejected_offers",
    """call_id bigint, steam_appid bigint, collected_at timestamp, final_cents bigint,
    initial_cents bigint, discount_percent bigint, reason string""",
    key=("call_id",),
)


@dataclass(frozen=True)
class Feed:
    """Configuration for a live feed: its polled source, response parser and destination topic."""

    component: str
    source: str
    readings: Callable[[DataFrame, DataFrame], DataFrame]
    topic: Topic
    optional: bool = False


PLAYER_FEED = Feed(PLAYER_PRODUCER, PLAYERS, title_players, PLAYER_TOPIC)
VIEWER_FEED = Feed(VIEWER_PRODUCER, VIEWERS, title_viewers, VIEWER_TOPIC, optional=True)
FEEDS = (PLAYER_FEED, VIEWER_FEED)


def folder_broker(lake: Lake) -> FolderBroker:
    """Create a file-based broker that stores its topics in the lake, for use without Kafka."""
    return FolderBroker(lake.spark, f"{lake.root}/topics")


def publish_feed(
    lake: Lake,
    feed: Feed,
    as_of: datetime,
    since: datetime | None = None,
    broker: Broker | None = None,
) -> Outcome:
    """Archive a feed's responses and publish one message per valid response and active title.

    Retried calls are published too, since deduplication is left to the consumer. The producer resumes
    after the last processed ``call_id``, which it checkpoints after publishing. If ``since`` is given, it
    instead processes all calls collected at or after that time and leaves the checkpoint unchanged.
    """
    checkpoint_dir = Folder(lake.spark, f"{lake.root}/positions/{feed.component}")
    with journaled(lake, feed.component) as run:
        calls, last_checkpoint = read_incoming_calls(
            lake, [feed.source], since
        ), checkpoint_dir.last_name("[0-9]*")
        if last_checkpoint and since is None:
            calls = calls.filter(
                F.col("call_id") > int(checkpoint_dir.read_text(last_checkpoint))
            )
        _, (run.records_in, last_call_id) = run_in_parallel(
            lake.spark,
            lambda: archive_calls(lake, calls, as_of),
            calls.agg(F.count("*"), F.max("call_id")).first,
        )
        readings = feed.readings(calls, lake.read(GAME_MAPPING).filter("is_active"))
        observation = Observation()
        messages = encode(readings, feed.topic).observe(
            observation, F.count("*").alias("messages")
        )
        (broker or folder_broker(lake)).publish(feed.topic.name, messages)
        run.records_written = observation.get["messages"]
        if run.records_in and since is None:
            checkpoint_dir.publish_text(
                f"{int(last_checkpoint or 0) + 1:012d}", str(last_call_id)
            )
    counts = {"calls": run.records_in, "published": run.records_written}
    row = (feed.topic.name, *counts.values())
    return Outcome(
        create_local_df(
            lake.spark, [row], "topic string, calls bigint, published bigint"
        ),
        counts,
    )


def collect_players(
    lake: Lake,
    as_of: datetime,
    since: datetime | None = None,
    broker: Broker | None = None,
) -> Outcome:
    """Archive the player-count responses and publish the valid ones to the player topic."""
    return publish_feed(lake, PLAYER_FEED, as_of, since, broker)


def collect_viewers(
    lake: Lake,
    as_of: datetime,
    since: datetime | None = None,
    broker: Broker | None = None,
) -> Outcome:
    """Archive the live stream lists and publish their viewer counts to the viewer topic."""
    return publish_feed(lake, VIEWER_FEED, as_of, since, broker)


def collect_prices(
    lake: Lake, as_of: datetime, since: datetime | None = None
) -> Outcome:
    """Archive the store's price responses, append new snapshots and quarantine invalid offers.

    Returns the updated snapshot table, with ``inserted`` flagging the rows added by this run.
    """
    with journaled(lake, PRICE_COLLECTOR) as run:
        calls = read_incoming_calls(lake, [PRICES], since)
        _, time_ranges = run_in_parallel(
            lake.spark,
            lambda: archive_calls(lake, calls, as_of),
            lambda: collect_time_ranges(calls, "collected_at"),
        )
        snapshots = lake.table(PRICE_SNAPSHOTS)
        quarantine = lake.table(REJECTED_OFFERS)
        existing = snapshots.read()
        with cached(title_offers(calls, lake.read(GAME_MAPPING))) as offers:
            new_offers = filter_new_rows(
                snapshots, offers.filter("reason IS NULL"), ["call_id"], time_ranges
            )
            invalid_offers = offers.filter("reason IS NOT NULL").select(
                *REJECTED_OFFERS.schema.names
            )
            inserted, quarantined = run_in_parallel(
                lake.spark,
                lambda: snapshots.append(
                    to_silver_rows(new_offers, PRICE_SNAPSHOTS, as_of)
                ),
                lambda: quarantine.append(
                    filter_new_rows(quarantine, invalid_offers, ["reason"])
                ),
            )
        run.records_in, run.records_written = (
            sum(time_range.rows for time_range in time_ranges),
            inserted.metrics["rows"],
        )
    rows = existing.withColumn("inserted", F.lit(False)).unionByName(
        inserted.read().withColumn("inserted", F.lit(True))
    )
    return Outcome(
        rows,
        {
            "inserted": inserted.metrics["rows"],
            "quarantined": quarantined.metrics["rows"],
        },
    )

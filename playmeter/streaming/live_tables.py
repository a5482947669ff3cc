"""Streaming tables built from the event streams: hourly counts, daily popularity, latest readings and feed pairs.

Late data is never dropped, and results do not depend on event order or batch boundaries. Tables that grow
with the number of titles only append partial aggregates per batch, which are merged on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.instants import (
    HOUR,
    QUARTER_HOUR,
    SECOND,
    floor_to_slot,
    to_micros,
)
from playmeter.operators.keys import union_by_name
from playmeter.plans.supervision.indicators import event_latency, micros_to_seconds
from playmeter.plans.warehouse.daily import (
    PLAYER_MEASURES,
    TITLE_DAY_KEY,
    VIEWER_MEASURES,
    add_up,
    to_partial_aggregates,
)
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.tables import POPULARITY_COLUMNS, TableSpec
from playmeter.streaming.runner import RunningStream, make_append_handler

LATENESS_THRESHOLD = 300 * SECOND

HOURLY_EVENTS = TableSpec(
    "hourly_events",
    "hour_start timestamp, events bigint, late_events bigint, max_latency_s decimal(16,2)",
)
LIVE_POPULARITY = TableSpec(
    "live_popularity",
    f"""steam_appid bigint, day date, {POPULARITY_COLUMNS}, player_sum bigint, player_readings bigint,
    viewer_sum bigint, viewer_readings bigint""",
    key=tuple(TITLE_DAY_KEY),
    dated_by="day",
)
LATEST_READINGS = TableSpec(
    "latest_readings",
    """steam_appid bigint, last_collected_at timestamp, player_count int, previous_count int,
    peak_count int, peak_at timestamp, readings bigint, previous_at timestamp""",
    key=("steam_appid",),
)
FEED_PAIRS = TableSpec(
    "feed_pairs",
    """steam_appid bigint, slot_start timestamp, player_count int, player_at timestamp,
    viewer_count int, viewer_at timestamp""",
    key=("steam_appid", "slot_start"),
    dated_by="slot_start",
)


def keep_hourly_events(
    lake: Lake, players: DataFrame, every: timedelta | None = None
) -> None:
    """Maintain ``hourly_events``: event count, late event count and maximum latency per collection hour.

    The state and the table hold only one row per hour, so the table is overwritten after each batch.
    """
    latency = event_latency()
    hourly_df = players.groupBy(
        floor_to_slot("collected_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(latency > to_micros(LATENESS_THRESHOLD)).alias("late_events"),
        micros_to_seconds(F.max(latency)).alias("max_latency_s"),
    )

    def overwrite_table(batch_df: DataFrame, _: MicroBatch) -> None:
        lake.table(HOURLY_EVENTS).replace(batch_df)

    RunningStream(
        lake, HOURLY_EVENTS.name, hourly_df, overwrite_table, every, mode="complete"
    ).wait()


def keep_daily_popularity(
    lake: Lake, players: DataFrame, viewers: DataFrame, every: timedelta | None = None
) -> None:
    """Maintain ``live_popularity`` from both feeds. Sums are stored with the averages to keep them exact."""
    handler = make_append_handler(lake, LIVE_POPULARITY, add_up)
    RunningStream(
        lake,
        LIVE_POPULARITY.name,
        to_partial_aggregates(players, viewers),
        handler,
        every,
    ).wait()


def read_daily_popularity(lake: Lake, mapping_df: DataFrame) -> DataFrame:
    """Return the live popularity facts of active titles for days with player readings.

    The underlying table also holds viewer data with no matching player readings yet, as well as
    inactive titles, so that their metrics are complete if they are reactivated.
    """
    with_players_df = read_merged_rows(lake, LIVE_POPULARITY).filter(
        "player_readings > 0"
    )
    facts_df = with_players_df.join(
        mapping_df.filter("is_active"), "steam_appid", "left_semi"
    )
    return facts_df.select(
        *TITLE_DAY_KEY, *PLAYER_MEASURES, "player_readings", *VIEWER_MEASURES
    )


def keep_latest_readings(
    lake: Lake, players: DataFrame, every: timedelta | None = None
) -> None:
    """Maintain ``latest_readings``: the latest, previous and peak reading for each title."""
    summaries = players.select(
        "steam_appid",
        "player_count",
        F.col("collected_at").alias("last_collected_at"),
        F.col("player_count").alias("peak_count"),
        F.col("collected_at").alias("peak_at"),
        F.lit(1).alias("readings"),
        F.lit(None).cast("timestamp").alias("previous_at"),
        F.lit(None).cast("int").alias("previous_count"),
    )
    handler = make_append_handler(lake, LATEST_READINGS, _merge_latest_readings)
    RunningStream(lake, LATEST_READINGS.name, summaries, handler, every).wait()


def latest_readings(lake: Lake) -> DataFrame:
    """Return the latest, previous and peak player counts for each title."""
    return read_merged_rows(lake, LATEST_READINGS).drop("previous_at")


def keep_feed_pairs(
    lake: Lake, players: DataFrame, viewers: DataFrame, every: timedelta | None = None
) -> None:
    """Maintain ``feed_pairs``: the latest reading from each feed per title and 15-minute slot.

    A stream-stream outer join would delay player rows until the viewer watermark passed.
    Instead, each side is written as soon as it arrives and the other is merged in later.
    """
    partial_pairs_df = union_by_name(
        events_df.select(
            "steam_appid",
            f"{feed}_count",
            floor_to_slot("collected_at", QUARTER_HOUR).alias("slot_start"),
            F.col("collected_at").alias(f"{feed}_at"),
        )
        for feed, events_df in (("player", players), ("viewer", viewers))
    )
    RunningStream(
        lake,
        FEED_PAIRS.name,
        partial_pairs_df,
        make_append_handler(lake, FEED_PAIRS, _merge_feed_pairs),
        every,
    ).wait()


def feed_pairs(lake: Lake) -> DataFrame:
    """Return the slots that have a player reading, with the viewer reading where available."""
    return read_merged_rows(lake, FEED_PAIRS).filter("player_at IS NOT NULL")


def read_merged_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    """Read a table of partial aggregates and merge them into one row per key."""
    return MERGE_FUNCTIONS[spec](lake.table(spec).read()).select(*spec.schema.names)


def _merge_latest_readings(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per title.

    Spark applies the row number limit within each task before the shuffle, so at most two readings
    per title and task are shuffled, however many the title has.
    """
    readings_df = summaries.selectExpr(
        "steam_appid",
        "stack(2, last_collected_at, player_count, previous_at, previous_count) AS (seen_at, players)",
    )
    recency_window = Window.partitionBy("steam_appid").orderBy(
        F.desc("seen_at"), F.desc("players")
    )
    is_previous = F.col("place") == 2
    latest_df = (
        readings_df.filter("seen_at IS NOT NULL")
        .withColumn("place", F.row_number().over(recency_window))
        .filter("place <= 2")
        .groupBy("steam_appid")
        .agg(
            F.max("seen_at").alias("last_collected_at"),
            F.min_by("players", "place").alias("player_count"),
            F.max(F.when(is_previous, F.col("seen_at"))).alias("previous_at"),
            F.max(F.when(is_previous, F.col("players"))).alias("previous_count"),
        )
    )
    totals_df = summaries.groupBy("steam_appid").agg(
        F.max("peak_count").alias("peak_count"),
        F.max_by("peak_at", F.struct("peak_count", -F.unix_micros("peak_at"))).alias(
            "peak_at"
        ),
        F.sum("readings").alias("readings"),
    )
    return latest_df.join(totals_df, "steam_appid")


def _merge_feed_pairs(halves: DataFrame) -> DataFrame:
    """Return each feed's latest reading per title and slot, breaking timestamp ties by the highest count."""
    agg_exprs = []
    for feed in ("player", "viewer"):
        count_col = f"{feed}_count"
        timestamp_col = f"{feed}_at"
        # Pack timestamp and count into one integer ordering key. A struct would force a sort-based aggregation.
        order_key = F.pmod(
            F.unix_micros(timestamp_col), to_micros(QUARTER_HOUR)
        ) * 2**32 + F.col(count_col)
        agg_exprs += [
            F.max_by(count_col, order_key).alias(count_col),
            F.max(timestamp_col).alias(timestamp_col),
        ]
    return halves.groupBy(*FEED_PAIRS.key).agg(*agg_exprs)


MERGE_FUNCTIONS = {
    LIVE_POPULARITY: add_up,
    LATEST_READINGS: _merge_latest_readings,
    FEED_PAIRS: _merge_feed_pairs,
}

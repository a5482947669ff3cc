"""Aggregate readings to one row per title and UTC day, the grain used by all downstream steps.

Aggregation runs before any join, so frequently polled titles do not cause data skew in
later steps.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.exact import mean, decimal_div
from playmeter.functions.instants import date_range, utc_day, in_date_range
from playmeter.operators.keys import union_by_name
from playmeter.sources.inline import create_local_df

TITLE_DAY_KEY = ["steam_appid", "day"]
PLAYER_MEASURES = ("avg_player_count", "max_player_count")
VIEWER_MEASURES = ("avg_viewer_count", "max_viewer_count")
MEASURES = (*PLAYER_MEASURES, *VIEWER_MEASURES)


def with_day(events: DataFrame) -> DataFrame:
    """Add a ``day`` column with the UTC date of ``collected_at``."""
    return events.withColumn("day", utc_day("collected_at"))


def aggregate_daily_players(players: DataFrame) -> DataFrame:
    """Compute the average, max and min player count and the number of readings per title and day."""
    return (
        with_day(players)
        .groupBy(*TITLE_DAY_KEY)
        .agg(
            mean("player_count").alias("avg_player_count"),
            F.max("player_count").alias("max_player_count"),
            F.min("player_count").alias("min_player_count"),
            F.count("*").alias("observation_count"),
        )
    )


def aggregate_daily_viewers(viewers: DataFrame) -> DataFrame:
    """Compute average and max viewers, average streams and the number of readings per title and day."""
    return (
        with_day(viewers)
        .groupBy(*TITLE_DAY_KEY)
        .agg(
            mean("viewer_count").alias("avg_viewer_count"),
            F.max("viewer_count").alias("max_viewer_count"),
            mean("stream_count").alias("avg_stream_count"),
            F.count("*").alias("observation_count"),
        )
    )


def join_mapped_titles(daily_stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """Inner join daily stats to the title mapping and add ``unified_name``."""
    measure_cols = [name for name in daily_stats.columns if name not in TITLE_DAY_KEY]
    return daily_stats.join(mapping, "steam_appid").select(
        *TITLE_DAY_KEY, "unified_name", *measure_cols
    )


def to_partial_aggregates(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Convert each player or viewer reading to a partial aggregate row for ``add_up``."""
    return union_by_name(
        with_day(events).select(
            *TITLE_DAY_KEY,
            F.col(f"{feed}_count").cast("bigint").alias(f"{feed}_sum"),
            F.lit(1).alias(f"{feed}_readings"),
            F.col(f"{feed}_count").alias(f"max_{feed}_count"),
        )
        for feed, events in (("player", players), ("viewer", viewers))
    )


def add_up(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates per title and day and compute exact averages. The result can be re-aggregated."""
    agg_exprs = []
    for feed in ("player", "viewer"):
        total = F.sum(f"{feed}_sum")
        reading_count = F.sum(f"{feed}_readings")
        agg_exprs += [
            decimal_div(total, reading_count).alias(f"avg_{feed}_count"),
            F.max(f"max_{feed}_count").alias(f"max_{feed}_count"),
            total.alias(f"{feed}_sum"),
            reading_count.alias(f"{feed}_readings"),
        ]
    return totals.groupBy(*TITLE_DAY_KEY).agg(*agg_exprs)


def aggregate_title_days(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Aggregate both feeds per title and day in one shuffle. A feed with no readings has null measures."""
    return add_up(to_partial_aggregates(players, viewers))


def aggregate_played_days(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Return the ``aggregate_title_days`` rows with player readings. Viewer data alone never creates a fact."""
    return aggregate_title_days(players, viewers).filter("player_readings > 0")


def check_promotable_days(
    players: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count player events and titles for each day in the range, and flag days with events as promotable."""
    date_spine = create_local_df(
        players.sparkSession,
        [(day,) for day in date_range(first_day, last_day)],
        "day date",
    )
    events = with_day(
        players.filter(in_date_range(F.col("collected_at"), first_day, last_day))
    )
    return (
        union_by_name(
            [
                events.groupBy(*TITLE_DAY_KEY).agg(F.count("*").alias("readings")),
                date_spine,
            ]
        )
        .groupBy("day")
        .agg(
            F.zeroifnull(F.sum("readings")).alias("events"),
            F.count("readings").alias("titles"),
        )
        .withColumn("promotable", F.col("events") > 0)
    )

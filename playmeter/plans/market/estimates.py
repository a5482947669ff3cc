"""Approximate full-history aggregates using bounded-size sketches, where exact results are too expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.instants import SECOND, to_micros
from playmeter.operators.keys import union_by_name
from playmeter.outcome import Outcome
from playmeter.plans.supervision.indicators import event_latency
from playmeter.plans.warehouse.daily import with_day
from playmeter.sources.answers import parse_stream_broadcasters
from playmeter.sources.lake import Lake
from playmeter.sources.tables import PLAYER_EVENTS, TableSpec

QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A HyperLogLog (HLL) sketch has 2 ** SKETCH_PRECISION registers: 8 kB, with a standard error of 0.8%.
SKETCH_PRECISION = 14

TITLE_SKETCHES = TableSpec(
    "title_sketches", "day date, events bigint, titles binary", key=("day",)
)


def estimate_latency_quantiles(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute the event count and approximate latency ``QUANTILES`` in seconds per feed and day."""
    feeds = {"players": players, "viewers": viewers}
    latencies = union_by_name(
        with_day(events).select(
            F.lit(feed).alias("feed"),
            "day",
            (event_latency() / to_micros(SECOND)).alias("seconds"),
        )
        for feed, events in feeds.items()
    )
    estimates = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return latencies.groupBy("feed", "day").agg(
        F.count("*").alias("events"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def build_daily_title_sketches(players: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HLL sketch of distinct titles for each day."""
    sketch = F.hll_sketch_agg("steam_appid", SKETCH_PRECISION)
    return (
        with_day(players)
        .groupBy("day")
        .agg(F.count("*").alias("events"), sketch.alias("titles"))
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct title counts from one sketch per day."""

    def rolling_distinct_count(start: int) -> Column:
        window = Window.orderBy(F.unix_date("day")).rangeBetween(
            start, Window.currentRow
        )
        return F.hll_sketch_estimate(F.hll_union_agg("titles").over(window))

    return sketches.select(
        "day",
        "events",
        F.hll_sketch_estimate("titles").alias("titles_day"),
        rolling_distinct_count(-6).alias("titles_week"),
        rolling_distinct_count(Window.unboundedPreceding).alias("titles_to_date"),
    )


def sketch_titles(lake: Lake, days: Sequence[date] | None = None) -> Outcome:
    """Refresh the sketches for ``days`` (default: all) and estimate distinct titles from stored sketches only."""
    table = lake.table(TITLE_SKETCHES)
    sketches = build_daily_title_sketches(lake.read(PLAYER_EVENTS, days))
    if days is not None:
        sketches = sketches.unionByName(
            table.read().filter(~F.col("day").isin(list(days)))
        )
    write_result = table.replace(sketches)
    return Outcome(estimate_distinct_titles(write_result.read()), write_result.metrics)


def estimate_broadcasters_per_category(calls: DataFrame) -> DataFrame:
    """Count live stream observations and estimate distinct broadcasters per category."""
    # Hash the id first so that empty strings are counted; the sketch would otherwise skip them.
    broadcaster_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION)
    )
    by_category = parse_stream_broadcasters(calls).groupBy(
        F.col("identifier").alias("twitch_game_id")
    )
    return by_category.agg(
        F.count("*").alias("sightings"), broadcaster_count.alias("broadcasters")
    )

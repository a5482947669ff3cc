"""Data quality metrics: freshness, completeness, ingestion latency and warehouse lag.

Every indicator returns its rows even when the input tables are empty, using nulls, because a
missing value itself indicates a problem.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.exact import percent, decimal_div
from playmeter.functions.instants import (
    DAY,
    HOUR,
    SECOND,
    to_utc_date,
    floor_to_slot,
    mean_duration,
    to_micros,
    micros_between,
    timestamp_lit,
    rounded_minutes_between,
    utc_day,
    whole_minutes_between,
)
from playmeter.operators.keys import combine_single_rows, union_by_name
from playmeter.operators.ordering import exact_percentile
from playmeter.settings import RECENT_WINDOW

LATENCY_PERCENTILE = 95
SECONDS_TYPE = "decimal(16,2)"


def is_recent(timestamp_col: str, as_of: datetime) -> Column:
    """Return whether a timestamp is strictly after ``as_of`` minus 24 hours, with no upper bound."""
    return F.col(timestamp_col) > timestamp_lit(as_of - RECENT_WINDOW)


def event_latency() -> Column:
    """Return the latency from collection to ingestion, in microseconds."""
    return micros_between("collected_at", "ingested_at")


def micros_to_seconds(duration_micros: Column) -> Column:
    """Convert microseconds to seconds, rounded to two decimal places."""
    return decimal_div(duration_micros, to_micros(SECOND), SECONDS_TYPE)


def compute_freshness(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the latest collection time, its age and the count of recent readings."""
    last_collected_at = F.max("collected_at")
    return readings.agg(
        last_collected_at.alias("last_collected_at"),
        rounded_minutes_between(last_collected_at, timestamp_lit(as_of)).alias(
            "age_minutes"
        ),
        F.count_if(is_recent("collected_at", as_of)).alias("events_24h"),
    )


def compute_freshness_by_feed(
    players: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply ``compute_freshness`` to the player and price feeds, returning one row per feed."""
    feeds = {"frequentation": players, "tarification": prices}
    return union_by_name(
        compute_freshness(df, as_of).select(F.lit(feed).alias("feed"), "*")
        for feed, df in feeds.items()
    )


def completeness(readings: DataFrame, mapping: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row comparing the count of recently collected titles, mapped or not, with the active title count."""
    recent_titles = (
        readings.filter(is_recent("collected_at", as_of))
        .select("steam_appid")
        .distinct()
    )
    expected = F.count_if("is_active")
    collected = F.count("steam_appid")
    return union_by_name([mapping.select("is_active"), recent_titles]).agg(
        expected.alias("expected_titles"),
        collected.alias("collected_titles"),
        (expected - collected).alias("missing_titles"),
        percent(collected, expected).alias("completeness_pct"),
    )


def compute_event_latencies(events: DataFrame) -> DataFrame:
    """Return each event's ingestion ``latency`` in microseconds, with a ``readings`` weight of 1."""
    return events.select(
        "collected_at", event_latency().alias("latency"), F.lit(1).alias("readings")
    )


def compute_latency_p95(latencies: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with ``p95_s``, the exact 95th percentile of recent latencies in seconds."""
    recent = latencies.filter(is_recent("collected_at", as_of))
    p95 = exact_percentile(recent, "latency", LATENCY_PERCENTILE, weight="readings")
    return p95.select(micros_to_seconds(F.col("percentile")).alias("p95_s"))


def latency(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the count of recent events and their mean, maximum and p95 latency."""
    latencies = compute_event_latencies(events)
    summary = latencies.filter(is_recent("collected_at", as_of)).agg(
        F.count("*").alias("events"),
        mean_duration(F.col("latency"), SECOND, SECONDS_TYPE).alias("mean_s"),
        micros_to_seconds(F.max("latency")).alias("max_s"),
    )
    return combine_single_rows(summary, compute_latency_p95(latencies, as_of))


def promotion_lag(as_of: datetime) -> Column:
    """Return an aggregate expression for the calendar days from the latest promoted ``day`` to ``as_of``."""
    return F.datediff(F.lit(to_utc_date(as_of)), F.max("day"))


def get_warehouse_state(
    facts: DataFrame, games: DataFrame, control_day: date, as_of: datetime
) -> DataFrame:
    """Return one row with the latest promoted day, its lag, the dimension row count and the control day's fact count."""
    daily_counts = facts.groupBy("day").agg(F.count("*").alias("facts"))
    control_rows = F.zeroifnull(
        F.sum(F.when(F.col("day") == control_day, F.col("facts")))
    )
    return union_by_name([daily_counts, games.select(F.lit(True).alias("game"))]).agg(
        F.max("day").alias("last_day"),
        F.zeroifnull(F.max_by("facts", "day")).alias("last_day_rows"),
        F.count("game").alias("games"),
        promotion_lag(as_of).alias("lag_days"),
        control_rows.alias("control_day_rows"),
        (control_rows > 0).alias("control_day_present"),
    )


def count_hourly_events(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count the events collected per UTC hour between ``start`` and ``end``, inclusive."""
    in_range = events.filter(
        F.col("collected_at").between(timestamp_lit(start), timestamp_lit(end))
    )
    return in_range.groupBy(
        floor_to_slot("collected_at", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("events"))


def find_collection_gaps(
    players: DataFrame, mapping: DataFrame, as_of: datetime
) -> DataFrame:
    """Find collection gaps longer than 24 hours per active title. Titles with no readings get null gap columns.

    Such a gap cannot fall within one UTC day, so only each day's first and last readings are needed
    and each window partition holds one row per day.
    """
    now = timestamp_lit(as_of)
    daily_bounds = (
        players.filter(F.col("collected_at") <= now)
        .groupBy("steam_appid", utc_day("collected_at").alias("day"))
        .agg(
            F.min("collected_at").alias("first_seen_at"),
            F.max("collected_at").alias("last_seen_at"),
        )
        .withColumn(
            "next_seen_at",
            F.lead("first_seen_at").over(
                Window.partitionBy("steam_appid").orderBy("day")
            ),
        )
    )
    gap_end = F.coalesce("next_seen_at", now)
    return (
        mapping.filter("is_active")
        .join(daily_bounds, "steam_appid", "left")
        .filter(
            F.isnull("last_seen_at")
            | (micros_between("last_seen_at", gap_end) > to_micros(DAY))
        )
        .select(
            "steam_appid",
            "last_seen_at",
            "next_seen_at",
            whole_minutes_between("last_seen_at", gap_end).alias("gap_minutes"),
        )
    )

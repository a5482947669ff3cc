"""Metrics on viewership and its relationship to player counts.

All windows are partitioned by title over daily rows, so a partition holds at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmeter.functions.exact import mean_over, percent, decimal_div
from playmeter.functions.instants import utc_day
from playmeter.operators.keys import first_per_key
from playmeter.plans.warehouse.daily import (
    TITLE_DAY_KEY,
    aggregate_played_days,
    aggregate_title_days,
)
from playmeter.sources.answers import parse_stream_languages, parse_viewer_readings

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
MIN_SPIKE_VIEWERS = 10
SPIKE_FACTOR = 3

LAGS = range(4)
MIN_PAIRS = 7


def calendar_window(start: int, end: int) -> WindowSpec:
    """Return a per-title range window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy("steam_appid")
        .orderBy(F.unix_date("day"))
        .rangeBetween(start, end)
    )


def lead_by_days(column: str, days: int) -> Column:
    """Return a title's value exactly ``days`` calendar days later, or null if it has no row for that day."""
    return F.max(column).over(calendar_window(days, days))


def compute_viewer_player_ratio(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Divide mean viewers by mean players for each title-day with player data; null if the ratio is undefined."""
    avg_players = F.col("avg_player_count")
    avg_viewers = F.col("avg_viewer_count")
    ratio = decimal_div(avg_viewers, avg_players, "decimal(16,2)")
    return aggregate_played_days(players, viewers).select(
        *TITLE_DAY_KEY, avg_players, avg_viewers, ratio.alias("viewers_per_player")
    )


def detect_viewer_spikes(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Find title-days with viewers far above the prior week's baseline, with same-day and next-day player counts."""
    avg_viewers = F.col("avg_viewer_count")
    baseline_window = calendar_window(-BASELINE_DAYS, -1)
    return (
        aggregate_title_days(players, viewers)
        .select(
            *TITLE_DAY_KEY,
            avg_viewers,
            mean_over(avg_viewers, baseline_window).alias("baseline"),
            F.count(avg_viewers)
            .over(baseline_window)
            .cast("int")
            .alias("baseline_days"),
            F.col("avg_player_count").alias("players_that_day"),
            lead_by_days("avg_player_count", 1).alias("players_next_day"),
        )
        .filter(F.col("baseline_days") >= MIN_BASELINE_DAYS)
        .filter(
            (avg_viewers >= MIN_SPIKE_VIEWERS)
            & (avg_viewers > SPIKE_FACTOR * F.col("baseline"))
        )
    )


def compute_lagged_correlation(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between viewers and players ``lag_days`` later, per title and lag."""
    avg_viewers = F.col("avg_viewer_count")
    lead_players = F.col("playing")
    # Comparing the exact min and max distinguishes a constant series from one with near-zero variance.
    both_vary = (F.min(avg_viewers) < F.max(avg_viewers)) & (
        F.min(lead_players) < F.max(lead_players)
    )
    pearson = F.try_divide(
        F.covar_pop(avg_viewers, lead_players),
        F.stddev_pop(avg_viewers) * F.stddev_pop(lead_players),
    )
    return (
        aggregate_title_days(players, viewers)
        .withColumn(
            "later", F.array(*(lead_by_days("avg_player_count", lag) for lag in LAGS))
        )
        .select(
            "steam_appid",
            avg_viewers,
            F.posexplode("later").alias("lag_days", "playing"),
        )
        .dropna()
        .groupBy("steam_appid", "lag_days")
        .agg(
            F.count("*").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
        )
        .filter(F.col("pairs") >= MIN_PAIRS)
    )


def compute_viewer_concentration(calls: DataFrame) -> DataFrame:
    """Compute the top stream's share of viewers and the truncated response count per category and day."""
    total_viewers = F.sum("viewer_count")
    top_stream_viewers = F.sum("top_stream_viewers")
    return (
        _deduplicate_responses(parse_viewer_readings(calls))
        .groupBy("twitch_game_id", utc_day("collected_at").alias("day"))
        .agg(
            F.count("*").alias("answers"),
            F.count_if("truncated").alias("truncated_answers"),
            F.sum("stream_count").alias("streams"),
            total_viewers.alias("viewers"),
            top_stream_viewers.alias("top_stream_viewers"),
            percent(top_stream_viewers, total_viewers).alias("top_stream_pct"),
        )
    )


def get_top_language_per_category(calls: DataFrame) -> DataFrame:
    """Return each category's most-watched language and its share of viewers.

    Ties are broken by ascending language. Streams with a null language count only towards total viewers.
    """
    by_language = (
        _deduplicate_responses(parse_stream_languages(calls))
        .select("twitch_game_id", F.inline("streams"))
        .groupBy("twitch_game_id", "language")
        .agg(F.zeroifnull(F.sum("viewer_count")).alias("watching"))
    )
    top_language = F.min(
        F.when(
            F.isnotnull("language"),
            F.struct(-F.col("watching"), "language", "watching"),
        )
    )
    return by_language.groupBy("twitch_game_id").agg(
        F.count("language").alias("languages"),
        F.sum("watching").alias("viewers"),
        top_language["language"].alias("top_language"),
        percent(top_language["watching"], F.sum("watching")).alias("top_language_pct"),
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the first response per category and poll so that retries are not double-counted."""
    deduplicated = first_per_key(
        responses.drop("received_at"), ["identifier", "collected_at"], ["call_id"]
    )
    return deduplicated.withColumnRenamed("identifier", "twitch_game_id")

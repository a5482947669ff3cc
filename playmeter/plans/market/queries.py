"""Entry points for market reports and models over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmeter.functions.instants import DAY, to_utc_date
from playmeter.plans.market import (
    audience,
    discounts,
    estimates,
    forecast,
    genres,
    rhythms,
    rivals,
    scorecard,
)
from playmeter.settings import AS_OF
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    API_CALLS,
    GAME_MAPPING,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    VIEWER_EVENTS,
)


def _read_player_and_viewer_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, data_dir)
    return lake.read(PLAYER_EVENTS), lake.read(VIEWER_EVENTS)


def viewers_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewer-to-player ratio per title and day."""
    return audience.compute_viewer_player_ratio(
        *_read_player_and_viewer_events(spark, data_dir)
    )


def audience_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title-days with a viewer spike, with same-day and next-day player counts."""
    return audience.detect_viewer_spikes(
        *_read_player_and_viewer_events(spark, data_dir)
    )


def audience_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's correlation between viewers and players zero to three days later."""
    return audience.compute_lagged_correlation(
        *_read_player_and_viewer_events(spark, data_dir)
    )


def audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top stream's share of viewers per category and day."""
    return audience.compute_viewer_concentration(Lake(spark, data_dir).read(API_CALLS))


def audience_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's most-watched language, a proxy for viewer location."""
    return audience.get_top_language_per_category(Lake(spark, data_dir).read(API_CALLS))


def genre_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players, viewers and market share per genre and day, counting shared categories once."""
    return genres.compute_market_shares(
        *_read_player_and_viewer_events(spark, data_dir),
        Lake(spark, data_dir).read(GAME_MAPPING)
    )


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's history of discount periods."""
    return discounts.find_discount_periods(Lake(spark, data_dir).read(PRICE_SNAPSHOTS))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's mean player count when discounted and at full price."""
    lake = Lake(spark, data_dir)
    return discounts.compute_discount_effect(
        lake.read(PLAYER_EVENTS), lake.read(PRICE_SNAPSHOTS)
    )


def rival_promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player counts of a title's nearest full-price competitors in the weeks before and after a promotion launch."""
    lake = Lake(spark, data_dir)
    return rivals.compute_competitor_impact(
        lake.read(PRICE_SNAPSHOTS), lake.read(PLAYER_EVENTS), lake.read(GAME_MAPPING)
    )


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of player counts to discount depth per genre."""
    lake = Lake(spark, data_dir)
    return discounts.fit_discount_response(
        lake.read(PLAYER_EVENTS), lake.read(PRICE_SNAPSHOTS), lake.read(GAME_MAPPING)
    )


def title_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each active title's players, viewers, price and genre rank for the week ending on ``as_of``."""
    lake = Lake(spark, data_dir)
    since = as_of - 2 * scorecard.WEEK
    events = lake.read_recent(PLAYER_EVENTS, since), lake.read_recent(
        VIEWER_EVENTS, since
    )
    return scorecard.build_scorecard(
        lake.read(GAME_MAPPING), *events, lake.read(PRICE_SNAPSHOTS), to_utc_date(as_of)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per feed and day over the full history."""
    return estimates.estimate_latency_quantiles(
        *_read_player_and_viewer_events(spark, data_dir)
    )


def approx_titles_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct title counts from stored daily sketches."""
    return estimates.sketch_titles(Lake(spark, data_dir).branch()).rows


def approx_distinct_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct broadcasters per category."""
    return estimates.estimate_broadcasters_per_category(
        Lake(spark, data_dir).read(API_CALLS)
    )


def next_day_player_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest next-day forecasts for the week ending on ``as_of``, training only on earlier days."""
    return forecast.forecast_players(
        Lake(spark, data_dir).branch(), to_utc_date(as_of) - 6 * DAY
    ).rows


def player_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the next day's player count for every title with player data on the ``as_of`` date."""
    return forecast.forecast_day(
        Lake(spark, data_dir).branch(), to_utc_date(as_of) + DAY
    ).rows


def daily_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's time-of-day activity profile and its cluster assignment."""
    return rhythms.cluster_rhythms(Lake(spark, data_dir).branch()).rows

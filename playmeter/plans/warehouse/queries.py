"""Warehouse jobs and reports that run on the tables in a data directory."""

import calendar
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.functions.instants import DAY, to_utc_date
from playmeter.plans.warehouse import (
    backfill,
    daily,
    dashboard,
    dimensions,
    facts,
    history,
    nightly,
    ranking,
    rebuild,
)
from playmeter.plans.warehouse.catch_up import catch_up
from playmeter.settings import AS_OF
from playmeter.sources.inline import create_local_df
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    DIM_GAMES,
    FACT_POPULARITY,
    FACT_PRICES,
    GAME_MAPPING,
    PLAYER_EVENTS,
    VIEWER_EVENTS,
)


def _month_bounds(instant: datetime) -> tuple[date, date]:
    day = to_utc_date(instant)
    return day.replace(day=1), day.replace(
        day=calendar.monthrange(day.year, day.month)[1]
    )


def daily_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player stats per mapped title and UTC day."""
    lake = Lake(spark, data_dir)
    return daily.join_mapped_titles(
        daily.aggregate_daily_players(lake.read(PLAYER_EVENTS)), lake.read(GAME_MAPPING)
    )


def daily_viewer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewer stats per mapped title and UTC day."""
    lake = Lake(spark, data_dir)
    return daily.join_mapped_titles(
        daily.aggregate_daily_viewers(lake.read(VIEWER_EVENTS)), lake.read(GAME_MAPPING)
    )


def promotion_entry_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which days of the current month have player data and can be promoted."""
    return daily.check_promotable_days(
        Lake(spark, data_dir).read(PLAYER_EVENTS), *_month_bounds(as_of)
    )


def merge_dim_games(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the game dimension after upserting active titles, with each row's merge action."""
    return dimensions.load_games(Lake(spark, data_dir).branch(), as_of).rows.select(
        "game_id",
        F.when(F.col("action") != "inserted", F.col("game_id")).alias(
            "previous_game_id"
        ),
        "steam_appid",
        *dimensions.MAPPED_ATTRIBUTES,
        "metacritic_score",
        "gold_loaded_at",
        "action",
    )


def merge_popularity_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity facts after upserting the full history, with each row's merge action."""
    return facts.load_popularity(Lake(spark, data_dir).branch()).rows


def merge_price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price facts after upserting all snapshots, with each row's merge action."""
    return facts.load_prices(Lake(spark, data_dir).branch()).rows.select(
        "price_id",
        "game_id",
        "store_id",
        "collected_at",
        "price",
        "currency",
        "promotion_flag",
        "action",
    )


def promote_gold_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Promote yesterday's data and return a summary per title, or no rows if the day has no player events."""
    try:
        return nightly.promote_day(
            Lake(spark, data_dir).branch(), to_utc_date(as_of) - DAY, as_of
        ).rows
    except nightly.EmptyDay:
        return create_local_df(spark, [], nightly.PROMOTED_TITLE_SCHEMA)


def promote_warehouse_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Promote the full history, even if yesterday has no data, and return insert and update counts per table."""
    return history.promote_history(
        Lake(spark, data_dir).branch(), to_utc_date(as_of) - DAY, as_of, force=True
    ).rows


def promote_without_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote without staging viewer data and return daily counts of upserted rows and erased viewer measures."""
    return history.promote_players(Lake(spark, data_dir).branch()).rows


def backfill_gold_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the current month day by day and return the run journal."""
    return backfill.backfill_days(
        Lake(spark, data_dir).branch(), *_month_bounds(as_of)
    ).rows


def warehouse_catch_up(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a catch-up load for the current month and report inserts and corrections per day."""
    return catch_up(Lake(spark, data_dir).branch(), *_month_bounds(as_of), as_of).rows


def late_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title-day rows corrected by readings that arrived after their day was promoted."""
    lake = Lake(spark, data_dir).branch()
    backfill.promote_on_time(lake)
    return backfill.correct_late_days(lake).rows


def archive_to_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild each layer from the raw API responses and return the genre ranking."""
    return rebuild.rebuild_layers(Lake(spark, data_dir), as_of).rows


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games within their genre for the latest day in the warehouse, sorted by genre and rank."""
    lake = Lake(spark, data_dir)
    return ranking.build_latest_ranking(
        lake.read(FACT_POPULARITY), lake.read(DIM_GAMES)
    ).orderBy("genre", "genre_rank")


def genre_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily genre rankings from player events, with each title's rank change."""
    lake = Lake(spark, data_dir)
    return ranking.build_ranking_history(
        lake.read(PLAYER_EVENTS), lake.read(GAME_MAPPING)
    )


def popularity_dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The self-service view of daily popularity, also registered as ``popularity_dashboard``."""
    lake = Lake(spark, data_dir)
    return dashboard.publish_popularity_view(
        lake.read(DIM_GAMES), lake.read(FACT_POPULARITY)
    )


def dashboard_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top three rows by average player count and the top five for the latest day."""
    lake = Lake(spark, data_dir)
    return dashboard.build_top_n_lists(lake.read(DIM_GAMES), lake.read(FACT_POPULARITY))


def current_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently discounted games with their last regular price."""
    lake = Lake(spark, data_dir)
    return dashboard.get_active_discounts(lake.read(FACT_PRICES), lake.read(DIM_GAMES))

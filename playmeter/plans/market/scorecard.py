"""Per-title scorecard of players, viewers, price and genre rank."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.exact import mean, percent
from playmeter.functions.instants import DAY, in_date_range
from playmeter.operators.keys import last_per_key
from playmeter.operators.ordering import with_rank

WEEK = 7 * DAY


def build_scorecard(
    mapping: DataFrame,
    players: DataFrame,
    viewers: DataFrame,
    snapshots: DataFrame,
    last_day: date,
) -> DataFrame:
    """Return each active title's week-over-week metrics for the week ending on ``last_day``, with its latest price."""
    collected_at = F.col("collected_at")
    player_count = F.col("player_count")
    first_day = last_day + DAY - WEEK
    is_current_week = in_date_range(collected_at, first_day, last_day)
    weekly_players = (
        players.filter(in_date_range(collected_at, first_day - WEEK, last_day))
        .groupBy("steam_appid")
        .agg(
            mean(F.when(is_current_week, player_count)).alias("players_this_week"),
            mean(F.when(~is_current_week, player_count)).alias("players_last_week"),
        )
    )
    weekly_viewers = (
        viewers.filter(is_current_week)
        .groupBy("steam_appid")
        .agg(mean("viewer_count").alias("viewers_this_week"))
    )
    prices = snapshots.drop("price_initial", "ingested_at")
    active_titles = mapping.filter("is_active").select(
        "steam_appid", "unified_name", "genre"
    )
    current_players = F.col("players_this_week")
    previous_players = F.col("players_last_week")
    return (
        with_rank(
            active_titles.join(weekly_players, "steam_appid", "left"),
            ["genre"],
            "players_this_week",
            active_titles.count(),
        )
        .join(weekly_viewers, "steam_appid", "left")
        .join(
            last_per_key(prices, ["steam_appid"], ["collected_at", "snapshot_id"]),
            "steam_appid",
            "left",
        )
        .select(
            *active_titles.columns,
            current_players,
            previous_players,
            percent(
                current_players - previous_players, previous_players, "decimal(18,1)"
            ).alias("growth_pct"),
            "viewers_this_week",
            F.col("rank").cast("int").alias("genre_rank"),
            F.col("price_final").alias("price"),
            "currency",
            "discount_percent",
        )
    )

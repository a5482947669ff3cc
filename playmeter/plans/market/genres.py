"""Market metrics aggregated by genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.exact import percent
from playmeter.operators.keys import union_by_name
from playmeter.plans.warehouse.daily import (
    aggregate_daily_players,
    aggregate_daily_viewers,
)

_TOTAL_TYPE = "decimal(22,2)"


def compute_market_shares(
    players: DataFrame, viewers: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Sum the daily means of active titles per day and genre, and compute each genre's share of players.

    Editions that share a stream category all report that category's viewers, so each category is counted
    once per genre, using the highest mean among them. Each window partition holds one row per genre.
    """
    active_titles = mapping.filter("is_active")
    daily_players = (
        aggregate_daily_players(players)
        .join(active_titles, "steam_appid")
        .select("day", "genre", "avg_player_count")
    )
    daily_viewers = (
        aggregate_daily_viewers(viewers)
        .join(active_titles.filter("twitch_game_id IS NOT NULL"), "steam_appid")
        .groupBy("day", "genre", "twitch_game_id")
        .agg(F.max("avg_viewer_count").alias("audience"))
    )
    return (
        union_by_name([daily_players, daily_viewers])
        .groupBy("day", "genre")
        .agg(
            F.count("avg_player_count").alias("titles"),
            F.sum("avg_player_count").cast(_TOTAL_TYPE).alias("players"),
            F.count("audience").alias("categories"),
            F.sum("audience").cast(_TOTAL_TYPE).alias("viewers"),
        )
        .withColumn(
            "player_share_pct",
            percent(F.col("players"), F.sum("players").over(Window.partitionBy("day"))),
        )
    )

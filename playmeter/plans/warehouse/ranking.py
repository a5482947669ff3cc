"""Game rankings within each genre: rank, player share and trailing mean."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.exact import mean, mean_over, percent
from playmeter.operators.ordering import rows_at_maximum, with_rank
from playmeter.plans.warehouse.daily import aggregate_daily_players
from playmeter.plans.warehouse.dimensions import get_current_games
from playmeter.sources.tables import TableSpec

# Window size of the trailing mean in rows, not calendar days, so missing days do not shrink the window.
TRAILING_ROWS = 7

GENRE_RANKING = TableSpec(
    "genre_ranking",
    """game_id string, unified_name string, genre string, day date, avg_player_count decimal(12,2),
    trailing_mean decimal(12,2), genre_rank int, genre_share_pct decimal(18,1)""",
)


def with_genre_rank_and_share(daily_stats: DataFrame, game_count: int) -> DataFrame:
    """Add ``genre_rank`` and ``genre_share_pct`` by ``avg_player_count`` within each day and genre."""
    return with_rank(
        daily_stats, ["day", "genre"], "avg_player_count", largest_group=game_count
    ).select(
        *daily_stats.columns,
        F.col("rank").cast("int").alias("genre_rank"),
        percent(F.col("avg_player_count"), F.col("group_total"), "decimal(18,1)").alias(
            "genre_share_pct"
        ),
    )


def build_latest_ranking(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Build the genre ranking for the latest day that has facts for any game in the dimension.

    Facts are deduplicated by keeping the maximum value. The trailing mean is computed from each
    game's full history before filtering to the latest day, since its rows may be many days apart.
    """
    game_count = games.count()
    game_stats = (
        facts.groupBy("game_id", "day")
        .agg(F.max("avg_player_count").alias("players"))
        .withColumn(
            "rows_back",
            F.row_number().over(Window.partitionBy("game_id").orderBy(F.desc("day"))),
        )
        .filter(F.col("rows_back") <= TRAILING_ROWS)
        .groupBy("game_id")
        .agg(
            F.max("day").alias("day"),
            F.max_by("players", "day").alias("avg_player_count"),
            mean("players").alias("trailing_mean"),
        )
        .join(get_current_games(games), "game_id")
    )
    latest_stats = rows_at_maximum(game_stats, "day", at_most=game_count)
    return with_genre_rank_and_share(latest_stats, game_count).select(
        *GENRE_RANKING.schema.names
    )


def build_ranking_history(players: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute each active title's genre rank and rank change for every day it has player readings."""
    title_genres = mapping.filter("is_active").select("steam_appid", "genre")
    daily_stats = (
        aggregate_daily_players(players)
        .join(title_genres, "steam_appid")
        .select("steam_appid", "day", "genre", "avg_player_count")
    )
    title_window = Window.partitionBy("steam_appid").orderBy("day")
    return with_genre_rank_and_share(daily_stats, title_genres.count()).select(
        *daily_stats.columns,
        mean_over(
            "avg_player_count", title_window.rowsBetween(1 - TRAILING_ROWS, 0)
        ).alias("trailing_mean"),
        "genre_rank",
        "genre_share_pct",
        (F.lag("genre_rank").over(title_window) - F.col("genre_rank")).alias(
            "rank_gain"
        ),
    )

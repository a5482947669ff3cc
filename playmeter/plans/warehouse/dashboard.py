"""Views and reports over the star schema for analysts and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName
from playmeter.operators.keys import first_per_key, union_by_name
from playmeter.operators.lookup import salt_hot_keys
from playmeter.plans.warehouse.dimensions import get_current_games

VIEW_NAME = "popularity_dashboard"
GAME_ATTRIBUTES = ("unified_name", "genre", "critical_tier")
DAILY_MEANS = ("avg_player_count", "avg_viewer_count")

# Dashboard top-N lists: name -> (row limit, columns to sort by in descending order).
TOP_N_LISTS = {
    "best": (3, ["avg_player_count", "day"]),
    "latest": (5, ["day", "avg_player_count"]),
}


def build_popularity_view(
    games: DataFrame, facts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join daily popularity facts to game attributes, including any ``extra_cols`` from either side.

    Duplicate keys on either side fan out intentionally: the data contracts check this view for duplicates.
    """
    return facts.join(games, "game_id").select(
        "game_id", *GAME_ATTRIBUTES, "day", *DAILY_MEANS, *extra_cols
    )


def publish_popularity_view(
    games: DataFrame, facts: DataFrame, name: str = VIEW_NAME
) -> DataFrame:
    """Register the result of ``build_popularity_view`` as a temp view and return all its rows.

    The temp view uses a plain join to allow predicate pushdown. The returned DataFrame is meant
    for full scans, so it counts facts per game and salts the hot keys.
    """
    view = build_popularity_view(games, facts)
    view.createOrReplaceTempView(name)
    salted_facts, replicated_games, join_keys = salt_hot_keys(
        facts.select("game_id", "day", *DAILY_MEANS), games, ["game_id"]
    )
    return salted_facts.join(replicated_games, join_keys).select(view.columns)


def build_top_n_lists(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the top rows of the popularity view for each list in ``TOP_N_LISTS``.

    Only a game's top N facts and names can appear in a list. Each task filters out the rest before
    the shuffle, so it shuffles only a few rows per game regardless of duplicates.
    """
    game_names = games.select("game_id", "unified_name")
    list_dfs = []
    for list_name, (limit, sort_cols) in TOP_N_LISTS.items():
        fact_order = [F.desc_nulls_last(name) for name in sort_cols]
        order_by = [*fact_order, "game_id", "unified_name"]
        top_rows = (
            _top_n_per_game(facts, fact_order, limit)
            .join(_top_n_per_game(game_names, ["unified_name"], limit), "game_id")
            .orderBy(*order_by)
            .limit(limit)
        )
        position = F.row_number().over(Window.orderBy(*order_by))
        list_dfs.append(
            top_rows.withColumns({"list_name": F.lit(list_name), "position": position})
        )
    return union_by_name(list_dfs).select(
        "list_name", "position", "game_id", "unified_name", "day", "avg_player_count"
    )


def get_active_discounts(prices: DataFrame, games: DataFrame) -> DataFrame:
    """Return games whose latest price in a store is discounted, with the last regular price in that currency."""
    price_order = (-F.unix_micros("collected_at"), "price")
    is_regular = ~F.col("promotion_flag")
    latest_per_currency = prices.groupBy("game_id", "store_id", "currency").agg(
        F.min(
            F.struct(*price_order, is_regular.alias("is_regular"), "collected_at")
        ).alias("latest"),
        F.min(F.when(is_regular, F.struct(*price_order)))["price"].alias(
            "regular_price"
        ),
    )
    return (
        first_per_key(
            latest_per_currency, ["game_id", "store_id"], ["latest", "currency"]
        )
        .filter("NOT latest.is_regular")
        .join(get_current_games(games), "game_id")
        .select(
            "game_id",
            "store_id",
            "unified_name",
            "latest.price",
            "currency",
            "latest.collected_at",
            "regular_price",
        )
    )


def _top_n_per_game(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("game_id").orderBy(*order_by))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= limit).drop("place")
    )

"""Measure the impact of a promotion launch on a title's nearest full-price competitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.exact import decimal_div
from playmeter.operators.keys import union_by_name
from playmeter.operators.lookup import join_lookup, join_salted
from playmeter.operators.ordering import nearest_values
from playmeter.plans.warehouse.daily import TITLE_DAY_KEY, with_day
from playmeter.sources.files import materialize

MAX_COMPETITORS = 5
DAYS_PER_WEEK = 7


def compute_competitor_impact(
    snapshots: DataFrame, players: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compare mean players in the weeks before and after each active title's launch, for it and its nearest competitors.

    A launch is a discounted day whose previous snapshot day was not discounted. A competitor is an active title
    in the same genre with no discount in either week. Competitors are ranked by similarity of mean players in
    the pre-launch week. Titles with no genre, or with no readings in one of the weeks, are excluded.
    """
    active_titles = mapping.filter("is_active AND genre IS NOT NULL").select(
        "steam_appid", "genre"
    )
    is_discounted = F.col("on_sale")
    discount_days = materialize(
        with_day(snapshots)
        .groupBy(*TITLE_DAY_KEY)
        .agg((F.max("discount_percent") > 0).alias("on_sale"))
        .withColumn(
            "launch",
            ~F.lag(is_discounted).over(
                Window.partitionBy("steam_appid").orderBy("day")
            ),
        )
        .filter(is_discounted)
    )
    launch_days = (
        discount_days.filter("launch")
        .join(active_titles, "steam_appid")
        .select("genre", "day")
        .distinct()
    )
    pre_post_metrics = materialize(
        _compute_pre_post_metrics(
            join_lookup(active_titles, launch_days, ["genre"], "steam_appid"),
            discount_days,
            players,
        )
    )

    launches = pre_post_metrics.filter("launch")
    join_keys = ["genre", "day"]
    full_price_titles = pre_post_metrics.filter("discounted_days = 0").select(
        *join_keys, "steam_appid", "before", "after"
    )
    competitors = nearest_values(
        launches,
        full_price_titles,
        join_keys,
        "before",
        tie_break="steam_appid",
        count=MAX_COMPETITORS,
    )
    return (
        join_salted(
            launches, competitors, [*join_keys, "before"], spread_by="steam_appid"
        )
        .select("*", F.posexplode("nearest").alias("place", "rival"))
        .select(
            "steam_appid",
            F.col("day").alias("launch_day"),
            (F.col("place") + 1).alias("position"),
            F.col("rival.steam_appid").alias("rival_appid"),
            F.col("before").alias("players_before"),
            F.col("after").alias("players_after"),
            F.col("rival.before").alias("rival_before"),
            F.col("rival.after").alias("rival_after"),
        )
    )


def _compute_pre_post_metrics(
    title_days: DataFrame, discount_days: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute mean players for the weeks before and starting on each title-day, and count discounted days across both."""
    daily_players = (
        with_day(players)
        .groupBy(*TITLE_DAY_KEY)
        .agg(F.sum("player_count").alias("total"), F.count("*").alias("seen"))
    )
    title_window = Window.partitionBy("steam_appid").orderBy(F.unix_date("day"))

    def mean_players(start: int, end: int) -> Column:
        window = title_window.rangeBetween(start, end)
        return decimal_div(F.sum("total").over(window), F.sum("seen").over(window))

    return (
        union_by_name([title_days, discount_days, daily_players])
        .select(
            *TITLE_DAY_KEY,
            "genre",
            mean_players(-DAYS_PER_WEEK, -1).alias("before"),
            mean_players(0, DAYS_PER_WEEK - 1).alias("after"),
            F.count("on_sale")
            .over(title_window.rangeBetween(-DAYS_PER_WEEK, DAYS_PER_WEEK - 1))
            .alias("discounted_days"),
            F.max("launch").over(title_window.rangeBetween(0, 0)).alias("launch"),
        )
        .dropna(subset=["genre", "before", "after"])
    )

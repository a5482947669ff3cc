"""Find data that needs repair: keys that fail checks, and drift between the warehouse and the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.operators.checks import (
    unique_combination,
    foreign_key,
    find_violating_values,
    unique,
)
from playmeter.operators.keys import union_by_name
from playmeter.plans.quality.gold import star_tables_by_name
from playmeter.plans.warehouse.daily import TITLE_DAY_KEY, aggregate_title_days
from playmeter.plans.warehouse.dimensions import map_games_to_titles

KEY_CHECKS = (
    unique("dim_games", "game_id").called("game_repeated"),
    unique("dim_games", "steam_appid").called("appid_repeated"),
    unique_combination("fact_popularity", "game_id", "day").called(
        "popularity_repeated"
    ),
    unique_combination("fact_prices", "game_id", "store_id", "collected_at").called(
        "price_repeated"
    ),
    foreign_key("fact_popularity", "game_id", "dim_games").called("popularity_orphan"),
    foreign_key("fact_prices", "game_id", "dim_games").called("price_orphan"),
    foreign_key("fact_prices", "store_id", "dim_stores").called("store_orphan"),
)


def find_key_violations(
    games: DataFrame, stores: DataFrame, popularity: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per duplicate or orphaned key, with its row count."""
    tables = {**star_tables_by_name(games, popularity, prices), "dim_stores": stores}
    keys = union_by_name(
        find_violating_values(tables, check).withColumn("problem", F.lit(check.name))
        for check in KEY_CHECKS
    )
    return keys.select(
        "problem",
        "game_id",
        "steam_appid",
        "store_id",
        "day",
        "collected_at",
        "row_count",
    )


def compute_daily_drift(
    players: DataFrame, viewers: DataFrame, games: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count, per day, the titles whose facts match the events, differ, are missing, or exist only in the warehouse."""
    actual = F.col("avg_player_count")
    min_actual = F.col("lowest")
    max_actual = F.col("highest")
    promoted = (
        facts.groupBy("game_id", "day")
        .agg(
            F.min(actual).alias("lowest"),
            F.max(actual).alias("highest"),
            F.bool_and(actual.isNotNull()).alias("measured"),
        )
        .join(map_games_to_titles(games), "game_id")
        .groupBy(*TITLE_DAY_KEY)
        .agg(
            F.min(min_actual).alias("lowest"),
            F.max(max_actual).alias("highest"),
            F.bool_and("measured").alias("measured"),
        )
    )
    expected = F.col("recomputed")
    has_facts = F.isnotnull("measured")
    drift_categories = {
        "matching": F.col("measured")
        & (min_actual == expected)
        & (max_actual == expected),
        "differing": has_facts & expected.isNotNull(),
        "not_promoted": expected.isNotNull(),
        "gold_only": has_facts,
        "audience_only": F.lit(True),
    }
    abs_difference = F.greatest(
        F.abs(min_actual - expected), F.abs(max_actual - expected)
    )
    return (
        aggregate_title_days(players, viewers)
        .withColumnRenamed("avg_player_count", "recomputed")
        .join(promoted, TITLE_DAY_KEY, "full")
        .withColumn("drift", first_matching_label(drift_categories))
        .groupBy("day")
        .agg(
            *(
                F.count_if(F.col("drift") == name).alias(name)
                for name in drift_categories
            ),
            F.max(abs_difference).cast("decimal(14,2)").alias("max_abs_difference"),
        )
    )

"""Data quality rules for the star schema. To add a rule, add an entry to one of the lists."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.operators.checks import (
    WEIGHT_COLUMN,
    accepted_values,
    unique_combination,
    foreign_key,
    in_range,
    not_null,
    run_checks,
    unique,
    with_status,
)
from playmeter.operators.keys import union_by_name
from playmeter.plans.warehouse.dashboard import (
    DAILY_MEANS,
    GAME_ATTRIBUTES,
    build_popularity_view,
)

_GAME_NAME_NULL = not_null("dim_games", "unified_name").called("game_name_null")
_PRICE_NOT_POSITIVE = in_range("fact_prices", "price", above=0).called(
    "price_not_positive"
)
_POPULARITY_CHECKS = (
    foreign_key("fact_popularity", "game_id", "dim_games").called("popularity_orphan"),
    unique_combination("fact_popularity", "game_id", "day").called(
        "popularity_grain_repeated"
    ),
    in_range("fact_popularity", "avg_player_count", at_least=0).called(
        "popularity_negative"
    ),
)

# Run after a daily promotion.
PROMOTION_CHECKS = (_GAME_NAME_NULL, _PRICE_NOT_POSITIVE, *_POPULARITY_CHECKS)

# Run after a full-history promotion.
INTEGRITY_CHECKS = (
    *PROMOTION_CHECKS,
    unique("dim_games", "steam_appid", null_is_a_value=True).called("appid_repeated"),
    in_range("dim_games", "metacritic_score", at_least=0, at_most=100).called(
        "score_out_of_range"
    ),
    foreign_key("fact_prices", "game_id", "dim_games").called("price_orphan"),
)

# Guarantees for downstream consumers of the warehouse and its dashboard view.
DATA_CONTRACTS = (
    not_null("dim_games", "game_id"),
    not_null("dim_games", "unified_name"),
    unique("dim_games", "game_id"),
    unique("dim_games", "steam_appid"),
    in_range("dim_games", "metacritic_score", at_least=0, at_most=100),
    not_null("dim_stores", "store_id"),
    not_null("dim_stores", "name"),
    unique("dim_stores", "store_id"),
    unique("dim_stores", "name"),
    accepted_values("dim_stores", "source_type", ["api", "scraping"]),
    not_null("fact_prices", "price_id"),
    not_null("fact_prices", "game_id"),
    not_null("fact_prices", "store_id"),
    not_null("fact_prices", "price"),
    not_null("fact_prices", "currency"),
    unique("fact_prices", "price_id"),
    foreign_key("fact_prices", "game_id", "dim_games"),
    foreign_key("fact_prices", "store_id", "dim_stores"),
    in_range("fact_prices", "price", above=0),
    unique_combination("fact_prices", "game_id", "store_id", "collected_at"),
    not_null("fact_popularity", "game_id"),
    not_null("fact_popularity", "day"),
    foreign_key("fact_popularity", "game_id", "dim_games"),
    in_range("fact_popularity", "avg_player_count", at_least=0),
    unique_combination("fact_popularity", "game_id", "day"),
    not_null("dashboard", "game_id"),
    not_null("dashboard", "day"),
    not_null("dashboard", "unified_name"),
    unique_combination("dashboard", "game_id", "day"),
)


def run_integrity_checks(
    games: DataFrame, popularity: DataFrame, prices: DataFrame
) -> DataFrame:
    """Run ``INTEGRITY_CHECKS`` and report each result with the row count of the checked table."""
    report = run_checks(
        star_tables_by_name(games, popularity, prices), INTEGRITY_CHECKS
    )
    return report.select("check_name", "table_rows", "violations", "status")


def run_promotion_checks(
    games: DataFrame, popularity: DataFrame, prices: DataFrame, *days: date
) -> DataFrame:
    """Run ``PROMOTION_CHECKS`` and also check that each promoted day has facts."""
    days_with_facts = (
        popularity.filter(F.col("day").isin(list(days))).select("day").distinct()
    )
    missing_days_check = days_with_facts.agg(
        F.lit("day_without_facts").alias("check_name"),
        (len(days) - F.count("*")).alias("violations"),
    )
    report = union_by_name(
        [
            run_checks(
                star_tables_by_name(games, popularity, prices), PROMOTION_CHECKS
            ),
            missing_days_check,
        ]
    )
    return with_status(report.select("check_name", "violations"))


def run_contract_checks(
    games: DataFrame, stores: DataFrame, popularity: DataFrame, prices: DataFrame
) -> DataFrame:
    """Run the ``DATA_CONTRACTS`` checks and return the report.

    Both sides of the view's join are pre-aggregated, with duplicate counts used as row weights. This gives
    the same violation counts without a many-to-many join between duplicate games and duplicate facts.
    """
    aggregated_games = games.groupBy("game_id", F.isnull("unified_name")).agg(
        *(F.min(name).alias(name) for name in GAME_ATTRIBUTES),
        F.count("*").alias("game_copies")
    )
    aggregated_facts = popularity.groupBy("game_id", "day").agg(
        *(F.min(name).alias(name) for name in DAILY_MEANS),
        F.count("*").alias("fact_copies")
    )
    view = build_popularity_view(
        aggregated_games, aggregated_facts, "game_copies", "fact_copies"
    )
    tables = {
        **star_tables_by_name(games, popularity, prices),
        "dim_stores": stores,
        "dashboard": view.withColumn(
            WEIGHT_COLUMN, F.col("game_copies") * F.col("fact_copies")
        ),
    }
    return run_checks(tables, DATA_CONTRACTS)


def star_tables_by_name(
    games: DataFrame, popularity: DataFrame, prices: DataFrame
) -> dict[str, DataFrame]:
    """Return the three large star schema tables, keyed by the names used in the checks."""
    return {"dim_games": games, "fact_popularity": popularity, "fact_prices": prices}

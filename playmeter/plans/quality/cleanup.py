"""Repair a warehouse that violates its data contracts.

Deduplication keeps the row that the rankings and price reports already prefer. Invalid facts and scores
are moved to quarantine tables, with the reason, for manual review.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.operators.keys import first_per_key, last_per_key
from playmeter.operators.lookup import salt_hot_keys, enable_skew_split
from playmeter.outcome import Outcome
from playmeter.plans.quality.gates import check_contracts
from playmeter.plans.warehouse.daily import MEASURES
from playmeter.plans.warehouse.dimensions import (
    map_games_to_titles,
    latest_version_order,
    read_stores,
)
from playmeter.plans.warehouse.facts import price_id
from playmeter.session import run_in_parallel
from playmeter.sources.files import materialize
from playmeter.sources.inline import create_local_df
from playmeter.sources.lake import MicroBatch, Lake, Table
from playmeter.sources.tables import DIM_GAMES, FACT_POPULARITY, FACT_PRICES, TableSpec

QUARANTINED_GAMES = TableSpec("faulty_games", f"{DIM_GAMES.columns}, reason string")
QUARANTINED_POPULARITY = TableSpec(
    "faulty_popularity", f"{FACT_POPULARITY.columns}, reason string"
)
QUARANTINED_PRICES = TableSpec("faulty_prices", f"{FACT_PRICES.columns}, reason string")

_SUMMARY_SCHEMA = """table_name string, rows_before bigint, set_aside bigint, merged bigint, rows_after bigint,
    values_cleared bigint"""


def with_survivor_id(games: DataFrame) -> DataFrame:
    """Return the latest row per ``game_id`` with a ``survivor`` column: the smallest id mapped to its title.

    Out-of-range scores are set to null.
    """
    attributes = games.drop("steam_appid")
    titles = map_games_to_titles(games)
    survivor_ids = titles.groupBy("steam_appid").agg(F.min("game_id").alias("survivor"))
    score = F.col("metacritic_score")
    return (
        first_per_key(
            attributes,
            ["game_id"],
            [*latest_version_order(), F.struct(*attributes.columns)],
        )
        .join(
            titles.join(enable_skew_split(survivor_ids), "steam_appid"),
            "game_id",
            "left",
        )
        .withColumn("survivor", F.coalesce("survivor", "game_id"))
        .withColumn("metacritic_score", F.when(score.between(0, 100), score))
    )


def vetted(facts: DataFrame, games: DataFrame, **faults: Column) -> DataFrame:
    """Remap facts to their surviving ``game_id`` and add a quarantine ``reason``, which is null for valid rows."""
    reason = first_matching_label({"unknown_game": F.isnull("survivor"), **faults})
    salted_facts, salted_games, join_keys = salt_hot_keys(
        facts, games.select("game_id", "survivor"), ["game_id"]
    )
    return (
        salted_facts.join(salted_games, join_keys, "left")
        .withColumns({"reason": reason, "game_id": F.coalesce("survivor", "game_id")})
        .select(*facts.columns, "reason")
    )


def distinct_popularity(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by game and day, keeping the row with the highest player count."""
    return last_per_key(facts, FACT_POPULARITY.key, MEASURES)


def distinct_prices(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by game, store and timestamp, keeping the lowest price. Regenerate any colliding ids."""
    deduped = first_per_key(
        facts,
        FACT_PRICES.key,
        ["price", ~F.col("promotion_flag"), "currency", "price_id"],
    )
    duplicate_ids = (
        deduped.groupBy("price_id")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    unique_id = F.when(F.isnull("holders"), F.col("price_id")).otherwise(price_id())
    return (
        deduped.join(enable_skew_split(duplicate_ids), "price_id", "left")
        .withColumn("price_id", unique_id)
        .drop("holders")
    )


def clean_warehouse(lake: Lake) -> Outcome:
    """Deduplicate games and facts, quarantine invalid facts, and re-evaluate the data contracts.

    The dimension is written last so that a rerun after an interruption can still tell which ids to merge.
    """
    dimension = lake.table(DIM_GAMES)
    games = materialize(with_survivor_id(lake.read(DIM_GAMES)))
    store_ids = [store.store_id for store in read_stores(lake).collect()]
    popularity_rules = {"negative_players": F.col("avg_player_count") < 0}
    price_rules = {
        "unknown_store": ~F.col("store_id").isin(store_ids),
        "price_not_positive": F.col("price") <= 0,
    }
    games_before, scores_cleared, *fact_summaries = run_in_parallel(
        lake.spark,
        dimension.read().count,
        partial(_quarantine_invalid_scores, dimension),
        partial(
            _clean_facts,
            lake,
            games,
            FACT_POPULARITY,
            QUARANTINED_POPULARITY,
            popularity_rules,
            distinct_popularity,
        ),
        partial(
            _clean_facts,
            lake,
            games,
            FACT_PRICES,
            QUARANTINED_PRICES,
            price_rules,
            distinct_prices,
        ),
    )
    games_after = dimension.replace(
        games.filter("game_id = survivor").drop("survivor")
    ).metrics["rows"]
    summary = create_local_df(
        lake.spark,
        [
            (
                DIM_GAMES.name,
                games_before,
                0,
                games_before - games_after,
                games_after,
                scores_cleared,
            ),
            *fact_summaries,
        ],
        _SUMMARY_SCHEMA,
    )
    return Outcome(summary, failures=check_contracts(lake).failures)


def _quarantine_invalid_scores(dimension: Table) -> int:
    """Copy rows with out-of-range scores to quarantine, once per dimension version, and return the row count."""
    faulty = dimension.read().filter("metacritic_score NOT BETWEEN 0 AND 100")
    quarantined = faulty.withColumn("reason", F.lit("score_out_of_range"))
    source_batch = MicroBatch(DIM_GAMES.name, dimension.version.number)
    return (
        dimension.lake.table(QUARANTINED_GAMES)
        .append(quarantined, source_batch)
        .metrics["rows"]
    )


def _clean_facts(
    lake: Lake,
    games: DataFrame,
    spec: TableSpec,
    faulty: TableSpec,
    faults: dict[str, Column],
    distinct: Callable[[DataFrame], DataFrame],
) -> tuple:
    table = lake.table(spec)
    facts = vetted(table.read(), games, **faults)
    rows_before = table.read().count()
    # Key the append on the source table version, so it is idempotent when an interrupted run is retried.
    source_batch = MicroBatch(spec.name, table.version.number)
    rows_quarantined = (
        lake.table(faulty)
        .append(facts.filter("reason IS NOT NULL"), source_batch)
        .metrics["rows"]
    )
    rows_after = table.replace(
        distinct(facts.filter("reason IS NULL").drop("reason"))
    ).metrics["rows"]
    return (
        spec.name,
        rows_before,
        rows_quarantined,
        rows_before - rows_quarantined - rows_after,
        rows_after,
        0,
    )

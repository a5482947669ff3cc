"""Game and store dimensions. The warehouse does not enforce unique keys, so readers must handle duplicates."""

import itertools
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import timestamp_lit
from playmeter.functions.text import surrogate_id
from playmeter.operators.keys import first_per_key, union_by_name
from playmeter.operators.upsert import prepare_inserts, assign_from_source, upsert
from playmeter.outcome import Outcome
from playmeter.sources.inline import create_local_df
from playmeter.sources.lake import Lake, WriteResult
from playmeter.sources.sinks import write_upsert_result
from playmeter.sources.tables import DIM_GAMES, DIM_STORES, GAME_MAPPING

# Default ID, name, source type and URL of the only store whose prices are collected.
DEFAULT_STORE_ID = "store-1"
STORE_NAME = "Steam"
STORE_DETAILS = (STORE_NAME, "api", "https://store.steampowered.com")

MAPPED_ATTRIBUTES = ("unified_name", "genre", "developer", "twitch_game_id")


def map_games_to_titles(games: DataFrame) -> DataFrame:
    """Map each ``game_id`` to a single title, using its smallest ``steam_appid``."""
    return (
        games.filter("steam_appid IS NOT NULL")
        .groupBy("game_id")
        .agg(F.min("steam_appid").alias("steam_appid"))
    )


def latest_version_order() -> list[Column]:
    """Return the sort order for deduplicating games: latest load first, with name and genre as tiebreakers."""
    return [
        -F.unix_micros("gold_loaded_at"),
        F.col("unified_name"),
        F.isnull("genre"),
        F.col("genre"),
    ]


def get_current_games(games: DataFrame) -> DataFrame:
    """Return one row per ``game_id`` with its most recently loaded name and genre."""
    game_versions = games.select("game_id", "unified_name", "genre", "gold_loaded_at")
    return first_per_key(game_versions, ["game_id"], latest_version_order()).drop(
        "gold_loaded_at"
    )


def merge_games(games: DataFrame, mapping: DataFrame, as_of: datetime) -> DataFrame:
    """Return the game dimension with active titles upserted, preserving IDs and curated attributes."""
    active_titles = mapping.filter("is_active").select(
        "steam_appid", *MAPPED_ATTRIBUTES
    )
    assignments = {
        **assign_from_source(MAPPED_ATTRIBUTES),
        "gold_loaded_at": timestamp_lit(as_of),
    }
    return upsert(
        games, active_titles, ["steam_appid"], assignments, _new_game_columns(as_of)
    )


def create_games_for_unkeyed_titles(
    games: DataFrame, mapping: DataFrame, as_of: datetime
) -> DataFrame:
    """Build new dimension rows for titles whose existing game IDs all map to other titles.

    These titles need their own surrogate key before their facts can be stored.
    """
    existing_appids = games.select("steam_appid").distinct()
    unkeyed_appids = existing_appids.join(
        map_games_to_titles(games).select("steam_appid"), "steam_appid", "left_anti"
    )
    unkeyed_titles = mapping.join(unkeyed_appids, "steam_appid").select(
        "steam_appid", *MAPPED_ATTRIBUTES
    )
    return prepare_inserts(games, unkeyed_titles, _new_game_columns(as_of))


def load_games(lake: Lake, as_of: datetime) -> Outcome:
    """Upsert active titles into the game dimension table."""
    games_table = lake.table(DIM_GAMES)
    write_result = write_upsert_result(
        games_table, merge_games(games_table.read(), lake.read(GAME_MAPPING), as_of)
    )
    return Outcome(write_result.read(), write_result.metrics)


def promote_games(lake: Lake, as_of: datetime) -> DataFrame:
    """Upsert active titles into the game dimension table, assign IDs to unkeyed titles, and return all rows."""
    mapping = lake.read(GAME_MAPPING)
    games_table = lake.table(DIM_GAMES)
    existing = games_table.read()
    merged = union_by_name(
        [
            merge_games(existing, mapping, as_of),
            create_games_for_unkeyed_titles(existing, mapping, as_of),
        ]
    )
    return write_upsert_result(games_table, merged).read()


def read_stores(lake: Lake) -> DataFrame:
    """Read the store dimension, falling back to the default store if the table does not exist yet."""
    stores_table = lake.table(DIM_STORES)
    return (
        stores_table.read() if stores_table.exists() else _store(lake, DEFAULT_STORE_ID)
    )


def find_store_id(lake: Lake) -> str:
    """Look up the ID for ``STORE_NAME`` in the dimension, or return the first unused ID if it is missing."""
    stores_table = lake.table(DIM_STORES)
    existing_stores = stores_table.read().collect() if stores_table.exists() else []
    used_ids = {store.store_id for store in existing_stores}
    next_id = next(
        candidate_id
        for number in itertools.count(1)
        if (candidate_id := f"store-{number}") not in used_ids
    )
    return min(
        (store.store_id for store in existing_stores if store.name == STORE_NAME),
        default=next_id,
    )


def load_store(lake: Lake, store_id: str) -> WriteResult:
    """Insert the store with the given ID unless its name already exists; a second row would duplicate every price."""
    stores_table = lake.table(DIM_STORES)
    existing = stores_table.read()
    new_store = _store(lake, store_id)
    if stores_table.exists():
        new_store = new_store.join(existing.select("name"), "name", "left_anti")
    return write_upsert_result(
        stores_table,
        union_by_name(
            [
                existing.withColumn("action", F.lit("untouched")),
                prepare_inserts(existing, new_store),
            ]
        ),
    )


def _store(lake: Lake, store_id: str) -> DataFrame:
    return create_local_df(lake.spark, [(store_id, *STORE_DETAILS)], DIM_STORES.schema)


def _new_game_columns(as_of: datetime) -> dict[str, Column]:
    return {
        "game_id": surrogate_id("game", "steam_appid"),
        "gold_loaded_at": timestamp_lit(as_of),
    }

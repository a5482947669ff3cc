"""Upsert daily stats and price snapshots into the two fact tables, with last-write-wins semantics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import timestamp_lit
from playmeter.functions.text import surrogate_id
from playmeter.operators.keys import last_per_key
from playmeter.operators.upsert import assign_from_source, upsert
from playmeter.outcome import Outcome
from playmeter.plans.warehouse.daily import MEASURES, aggregate_played_days
from playmeter.plans.warehouse.dimensions import (
    find_store_id,
    map_games_to_titles,
    load_store,
)
from playmeter.session import run_in_parallel
from playmeter.sources.lake import Lake, Table
from playmeter.sources.sinks import collect_partition_days, write_upsert_result
from playmeter.sources.tables import (
    DIM_GAMES,
    FACT_POPULARITY,
    FACT_PRICES,
    GAME_MAPPING,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    VIEWER_EVENTS,
)


def price_id() -> Column:
    """Derive the surrogate ID of a new price fact from its natural key."""
    return surrogate_id("price", "game_id", "store_id", F.unix_micros("collected_at"))


def merge_popularity(
    facts: DataFrame,
    daily_stats: DataFrame,
    games: DataFrame,
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Upsert ``daily_stats`` into the facts. On a match, overwrite all ``measures``, even with nulls."""
    source = daily_stats.join(map_games_to_titles(games), "steam_appid").select(
        "game_id", "day", *measures
    )
    return upsert(facts, source, FACT_POPULARITY.key, assign_from_source(measures))


def merge_prices(
    facts: DataFrame, snapshots: DataFrame, games: DataFrame, store_id: str
) -> DataFrame:
    """Upsert a store's snapshots into the facts. On a match, update price and promotion flag but not currency."""
    prices = snapshots.join(map_games_to_titles(games), "steam_appid").select(
        "game_id",
        "collected_at",
        "currency",
        "snapshot_id",
        F.lit(store_id).alias("store_id"),
        F.col("price_final").alias("price"),
        (F.col("discount_percent") > 0).alias("promotion_flag"),
    )
    source = last_per_key(prices, FACT_PRICES.key, ["snapshot_id"])
    return upsert(
        facts,
        source,
        FACT_PRICES.key,
        assign_from_source(["price", "promotion_flag"]),
        {"price_id": price_id()},
    )


def load_popularity(lake: Lake, since: datetime | None = None) -> Outcome:
    """Upsert daily stats for mapped titles into the popularity fact table.

    Loads the full history by default. With ``since``, loads only days with readings ingested at or after that time.
    """
    players_table = lake.required(PLAYER_EVENTS)
    viewers_table = lake.table(VIEWER_EVENTS)
    fact_table = lake.table(FACT_POPULARITY)
    days = _get_changed_days(since, players_table, viewers_table)
    daily_stats = aggregate_played_days(
        players_table.read(days), viewers_table.read(days)
    )
    mapped_stats = daily_stats.join(
        lake.read(GAME_MAPPING).select("steam_appid"), "steam_appid"
    )
    write_result = write_upsert_result(
        fact_table,
        merge_popularity(fact_table.read(days), mapped_stats, lake.read(DIM_GAMES)),
        days,
    )
    return Outcome(write_result.read(), write_result.metrics)


def load_prices(lake: Lake, since: datetime | None = None) -> Outcome:
    """Ensure the store exists and upsert the snapshots into the price fact table.

    Loads the full history by default. With ``since``, loads only days with snapshots ingested at or after that time.
    """
    snapshots_table = lake.required(PRICE_SNAPSHOTS)
    fact_table = lake.table(FACT_PRICES)
    days = _get_changed_days(since, snapshots_table)
    store_id = find_store_id(lake)
    merged = merge_prices(
        fact_table.read(days),
        snapshots_table.read(days),
        lake.read(DIM_GAMES),
        store_id,
    )
    _, write_result = run_in_parallel(
        lake.spark,
        lambda: load_store(lake, store_id),
        lambda: write_upsert_result(fact_table, merged, days),
    )
    return Outcome(write_result.read(), write_result.metrics)


def _get_changed_days(since: datetime | None, *tables: Table) -> set[date] | None:
    """Return the partition days of rows ingested at or after ``since``, however late. ``None`` means all days."""
    if since is None:
        return None
    is_new = F.col("ingested_at") >= timestamp_lit(since)
    return {
        day
        for table in tables
        for day in collect_partition_days(table.read().filter(is_new), table.spec)
    }

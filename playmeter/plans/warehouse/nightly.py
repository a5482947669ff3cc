"""Nightly promotion of one day of data from the silver layer to the star schema."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.operators.checks import get_failed_checks
from playmeter.outcome import JobError, Outcome
from playmeter.plans.quality.gold import run_promotion_checks
from playmeter.plans.warehouse.daily import MEASURES, aggregate_played_days
from playmeter.plans.warehouse.dimensions import (
    find_store_id,
    map_games_to_titles,
    load_store,
    promote_games,
)
from playmeter.plans.warehouse.facts import merge_popularity, merge_prices
from playmeter.session import run_in_parallel
from playmeter.sources.journal import WAREHOUSE_PROMOTION, Run, journaled
from playmeter.sources.lake import Lake, WriteResult
from playmeter.sources.sinks import write_upsert_result
from playmeter.sources.tables import (
    DIM_GAMES,
    FACT_POPULARITY,
    FACT_PRICES,
    GAME_MAPPING,
    PLAYER_EVENTS,
    POPULARITY_COLUMNS,
    PRICE_SNAPSHOTS,
    READING_KEY,
    VIEWER_EVENTS,
    TableSpec,
)

REJECTED_PRICES = TableSpec(
    "refused_prices", PRICE_SNAPSHOTS.columns, READING_KEY, dated_by="collected_at"
)

PROMOTED_TITLE_SCHEMA = f"""steam_appid bigint, day date, {POPULARITY_COLUMNS}, new_game boolean,
    prices_promoted bigint, lowest_price decimal(10,2), prices_refused bigint"""


class EmptyDay(JobError):
    """Raised when a day has no player events. Promoting it would report success despite a collection outage."""

    def __init__(self, day: date):
        super().__init__(f"no player events were collected on {day}")


def require_player_events(lake: Lake, day: date) -> None:
    """Raise ``EmptyDay`` if the day has no player events. Runs before a promotion writes any data."""
    if lake.read(PLAYER_EVENTS, [day]).isEmpty():
        raise EmptyDay(day)


class PromotionResult(NamedTuple):
    """The game dimension, the promoted days' facts with their ``action``, and the run's counts and failed checks."""

    games: DataFrame
    popularity: DataFrame
    prices: DataFrame
    counts: dict[str, int]
    failures: list[str]


def promote_day(lake: Lake, day: date, as_of: datetime) -> Outcome:
    """Check that the day has player events, upsert the dimensions and then the facts, and run quality checks.

    Only that day's partitions are read from the silver layer and overwritten in the fact tables.
    The returned rows describe each promoted title's state in the warehouse after the load.
    """
    with journaled(lake, WAREHOUSE_PROMOTION, subject=day.isoformat()) as run:
        require_player_events(lake, day)
        games_before = lake.table(DIM_GAMES).read()
        snapshots = lake.table(PRICE_SNAPSHOTS).read([day])
        result = promote_days(lake, [day], as_of, run)
    return Outcome(
        summarize_promoted_titles(
            result.popularity, result.games, games_before, snapshots
        ),
        result.counts,
        result.failures,
    )


def promote_days(
    lake: Lake, days: Sequence[date], as_of: datetime, run: Run
) -> PromotionResult:
    """Upsert both dimensions, then the facts for all ``days`` in one pass. Mark ``run`` as failed if a check fails."""
    store_id = find_store_id(lake)
    games, _ = run_in_parallel(
        lake.spark,
        lambda: promote_games(lake, as_of),
        lambda: load_store(lake, store_id),
    )
    mapped_games = map_games_to_titles(games).join(
        lake.read(GAME_MAPPING), "steam_appid", "left_semi"
    )
    snapshots = lake.table(PRICE_SNAPSHOTS).read(days)
    popularity_result, prices_result, rejected_result = run_in_parallel(
        lake.spark,
        lambda: _promote_popularity(lake, days, mapped_games),
        lambda: _promote_prices(
            lake, days, snapshots.filter("price_final > 0"), mapped_games, store_id
        ),
        lambda: lake.table(REJECTED_PRICES).replace(
            snapshots.filter("price_final <= 0"), days
        ),
    )
    counts = {
        "popularity_facts": popularity_result.metrics["inserted"]
        + popularity_result.metrics["updated"],
        "price_facts": prices_result.metrics["inserted"]
        + prices_result.metrics["updated"],
        "prices_refused": rejected_result.metrics["rows"],
    }
    run.records_in = sum(counts.values())
    run.records_written = run.records_in - counts["prices_refused"]
    failures = get_failed_checks(
        run_promotion_checks(
            games, lake.read(FACT_POPULARITY), lake.read(FACT_PRICES), *days
        )
    )
    run.record_checks(failures)
    return PromotionResult(
        games, popularity_result.read(), prices_result.read(), counts, failures
    )


def summarize_promoted_titles(
    facts: DataFrame, games: DataFrame, games_before: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row per title in a day's upserted facts, with counts of promoted and rejected prices."""
    upserted_facts = (
        facts.filter("action != 'untouched'")
        .distinct()
        .join(map_games_to_titles(games), "game_id")
    )
    existing_titles = games_before.select(
        "steam_appid", F.lit(False).alias("new_game")
    ).distinct()
    is_paid = F.col("price_final") > 0
    price_stats = snapshots.groupBy("steam_appid").agg(
        F.count_if(is_paid).alias("prices_promoted"),
        F.min(F.when(is_paid, F.col("price_final"))).alias("lowest_price"),
        F.count_if(~is_paid).alias("prices_refused"),
    )
    return (
        upserted_facts.select("steam_appid", "day", *MEASURES)
        .distinct()
        .join(existing_titles, "steam_appid", "left")
        .join(price_stats, "steam_appid", "left")
        .fillna({"new_game": True, "prices_promoted": 0, "prices_refused": 0})
    )


def _promote_popularity(
    lake: Lake, days: Sequence[date], games: DataFrame
) -> WriteResult:
    """Upsert popularity facts for ``days``, flagging existing rows whose measures changed as ``corrected``."""
    fact_table = lake.table(FACT_POPULARITY)
    measures = F.struct(*MEASURES)
    daily_stats = aggregate_played_days(
        lake.read(PLAYER_EVENTS, days), lake.table(VIEWER_EVENTS).read(days)
    )
    merged = merge_popularity(
        fact_table.read(days).withColumn("before", measures), daily_stats, games
    )
    return write_upsert_result(
        fact_table,
        merged.withColumn("corrected", F.col("before") != measures).drop("before"),
        days,
    )


def _promote_prices(
    lake: Lake,
    days: Sequence[date],
    snapshots: DataFrame,
    games: DataFrame,
    store_id: str,
) -> WriteResult:
    fact_table = lake.table(FACT_PRICES)
    return write_upsert_result(
        fact_table,
        merge_prices(fact_table.read(days), snapshots, games, store_id),
        days,
    )

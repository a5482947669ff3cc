"""Disaster recovery: rebuild all layers using only the raw API responses and the title mapping."""

from datetime import datetime

from playmeter.operators.checks import (
    get_failed_checks,
    unique_combination,
    foreign_key,
    run_checks,
    unique,
)
from playmeter.operators.keys import first_per_key
from playmeter.outcome import ChecksFailed, JobError, Outcome
from playmeter.plans.ingestion.readings import (
    to_silver_rows,
    is_storable,
    title_players,
)
from playmeter.plans.warehouse.daily import PLAYER_MEASURES, aggregate_daily_players
from playmeter.plans.warehouse.dimensions import merge_games
from playmeter.plans.warehouse.facts import merge_popularity
from playmeter.plans.warehouse.ranking import GENRE_RANKING, build_latest_ranking
from playmeter.session import run_in_parallel
from playmeter.sources.files import create_scratch_folder
from playmeter.sources.inline import create_local_df
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    API_CALLS,
    DIM_GAMES,
    FACT_POPULARITY,
    GAME_MAPPING,
    PLAYER_EVENTS,
    READING_KEY,
    TableSpec,
)

REBUILD_CHECKS = (
    unique("dim_games", "game_id"),
    unique("dim_games", "steam_appid"),
    unique_combination("fact_popularity", "game_id", "day"),
    foreign_key("fact_popularity", "game_id", "dim_games"),
)


def rebuild_layers(
    lake: Lake,
    as_of: datetime,
    target_dir: str | None = None,
    table: TableSpec = API_CALLS,
) -> Outcome:
    """Rebuild player events, the game dimension, daily facts and the ranking in a separate lake.

    Responses are read from ``table``: either the landed API calls or the raw archive. Each table is
    computed from scratch and fully overwritten, so rerunning after an interruption is idempotent.
    The ranking is built only after the uniqueness and foreign key checks pass.
    """
    spark = lake.spark
    target = Lake(spark, target_dir or create_scratch_folder(spark))
    if target.root == lake.root:
        raise JobError(
            "rebuild into another folder: the archive may not reach as far back as the events"
        )
    active_titles = lake.read(GAME_MAPPING).filter("is_active")
    readings = title_players(lake.read(table), active_titles).filter(
        is_storable("player_count")
    )
    deduplicated = first_per_key(
        readings.select(*READING_KEY, "call_id", "player_count"),
        READING_KEY,
        ["call_id"],
    )
    empty_games, empty_facts = (
        create_local_df(spark, [], spec.schema) for spec in (DIM_GAMES, FACT_POPULARITY)
    )
    events, games = run_in_parallel(
        spark,
        lambda: target.table(PLAYER_EVENTS)
        .replace(to_silver_rows(deduplicated, PLAYER_EVENTS, as_of))
        .read(),
        lambda: target.table(DIM_GAMES)
        .replace(merge_games(empty_games, active_titles, as_of))
        .read(),
    )
    merged = merge_popularity(
        empty_facts, aggregate_daily_players(events), games, PLAYER_MEASURES
    )
    facts = target.table(FACT_POPULARITY).replace(merged).read()
    if failures := get_failed_checks(
        run_checks({"dim_games": games, "fact_popularity": facts}, REBUILD_CHECKS)
    ):
        raise ChecksFailed(failures)
    write_result = target.table(GENRE_RANKING).replace(
        build_latest_ranking(facts, games)
    )
    title_ranking = (
        games.select("game_id", "steam_appid")
        .join(write_result.read(), "game_id")
        .drop("game_id")
    )
    return Outcome(title_ranking, write_result.metrics)

"""Promote the full history through staging tables.

Staging snapshots the silver layer and aggregates it to the warehouse grain, so every merge
sees the same data without rescanning the events. Staging tables are overwritten even when
the new data is empty; otherwise stale rows would be merged again.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.operators.checks import get_failed_checks
from playmeter.outcome import Outcome
from playmeter.plans.quality.gold import run_integrity_checks
from playmeter.plans.warehouse.daily import (
    MEASURES,
    PLAYER_MEASURES,
    TITLE_DAY_KEY,
    VIEWER_MEASURES,
    join_mapped_titles,
    aggregate_daily_players,
    aggregate_daily_viewers,
)
from playmeter.plans.warehouse.dimensions import find_store_id, load_store, merge_games
from playmeter.plans.warehouse.facts import merge_popularity, merge_prices
from playmeter.plans.warehouse.nightly import require_player_events
from playmeter.plans.warehouse.ranking import GENRE_RANKING, build_latest_ranking
from playmeter.session import run_in_parallel
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import WAREHOUSE_PROMOTION, journaled
from playmeter.sources.lake import Lake, WriteResult
from playmeter.sources.sinks import write_upsert_result
from playmeter.sources.tables import (
    DIM_GAMES,
    DIM_STORES,
    FACT_POPULARITY,
    FACT_PRICES,
    GAME_MAPPING,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    VIEWER_EVENTS,
    TableSpec,
)

STAGED_MAPPING = TableSpec("staged_mapping", GAME_MAPPING.columns)
STAGED_PLAYERS = TableSpec(
    "staged_players",
    "steam_appid bigint, day date, avg_player_count decimal(12,2), max_player_count int",
)
STAGED_VIEWERS = TableSpec(
    "staged_viewers",
    "steam_appid bigint, day date, avg_viewer_count decimal(12,2), max_viewer_count int",
)
STAGED_PRICES = TableSpec(
    "staged_prices",
    """snapshot_id bigint, steam_appid bigint, price_final decimal(10,2), discount_percent int,
    currency string, collected_at timestamp""",
)


def load_staging_tables(lake: Lake, *specs: TableSpec) -> int:
    """Overwrite the given staging tables from the silver layer and return the number of rows staged."""
    mapping = lake.read(GAME_MAPPING)
    extractors = {
        STAGED_MAPPING: lambda: mapping.filter("is_active"),
        STAGED_PLAYERS: lambda: join_mapped_titles(
            aggregate_daily_players(lake.read(PLAYER_EVENTS)), mapping
        ),
        STAGED_VIEWERS: lambda: join_mapped_titles(
            aggregate_daily_viewers(lake.table(VIEWER_EVENTS).read()), mapping
        ),
        STAGED_PRICES: lambda: lake.table(PRICE_SNAPSHOTS).read(),
    }

    def overwrite_table(spec: TableSpec) -> int:
        return (
            lake.table(spec)
            .replace(extractors[spec]().select(*spec.schema.names))
            .metrics["rows"]
        )

    return sum(
        run_in_parallel(lake.spark, *(partial(overwrite_table, spec) for spec in specs))
    )


def read_staged_days(lake: Lake) -> DataFrame:
    """Left join staged daily player stats to viewer stats, which are all null if viewers were never staged.

    A missing viewer table is tolerated, but an unreadable one fails the job.
    """
    players = lake.read(STAGED_PLAYERS)
    viewers_table = lake.table(STAGED_VIEWERS)
    if viewers_table.exists():
        return players.join(viewers_table.read(), TITLE_DAY_KEY, "left")
    null_viewer_cols = {
        name: F.lit(None).cast(STAGED_VIEWERS.schema[name].dataType)
        for name in VIEWER_MEASURES
    }
    return players.withColumns(null_viewer_cols)


def merge_staged(lake: Lake, as_of: datetime) -> dict[TableSpec, WriteResult]:
    """Merge the staging tables into the star schema, loading dimensions before the facts that reference them."""
    games_table, popularity_table, prices_table = map(
        lake.table, (DIM_GAMES, FACT_POPULARITY, FACT_PRICES)
    )
    results, store_id = {}, find_store_id(lake)
    results[DIM_GAMES], results[DIM_STORES] = run_in_parallel(
        lake.spark,
        lambda: write_upsert_result(
            games_table,
            merge_games(games_table.read(), lake.read(STAGED_MAPPING), as_of),
        ),
        lambda: load_store(lake, store_id),
    )
    games = games_table.read()
    results[FACT_POPULARITY], results[FACT_PRICES] = run_in_parallel(
        lake.spark,
        lambda: write_upsert_result(
            popularity_table,
            merge_popularity(popularity_table.read(), read_staged_days(lake), games),
        ),
        lambda: write_upsert_result(
            prices_table,
            merge_prices(
                prices_table.read(), lake.read(STAGED_PRICES), games, store_id
            ),
        ),
    )
    return results


def verify_and_rank(lake: Lake, control_day: date) -> list[str]:
    """Run post-load checks, write the latest day's ranking, and return the names of the failed checks."""
    games = lake.read(DIM_GAMES)
    facts = lake.read(FACT_POPULARITY)
    failures, control_day_missing, _ = run_in_parallel(
        lake.spark,
        lambda: get_failed_checks(
            run_integrity_checks(games, facts, lake.read(FACT_PRICES))
        ),
        lambda: lake.read(FACT_POPULARITY, [control_day]).isEmpty(),
        lambda: lake.table(GENRE_RANKING).replace(build_latest_ranking(facts, games)),
    )
    return ["control_day_missing", *failures] if control_day_missing else failures


def promote_history(
    lake: Lake, control_day: date, as_of: datetime, force: bool = False
) -> Outcome:
    """Promote the full history in one journaled run, raising ``EmptyDay`` if ``control_day`` has no player events.

    With ``force``, the remaining history is still promoted and the post-load checks report the missing day.
    Failed checks mark the run as failed but do not roll back the writes.
    """
    with journaled(lake, WAREHOUSE_PROMOTION) as run:
        if not force:
            require_player_events(lake, control_day)
        run.records_in = load_staging_tables(
            lake, STAGED_MAPPING, STAGED_PLAYERS, STAGED_VIEWERS, STAGED_PRICES
        )
        table_counts = [
            (
                spec.name,
                result.metrics["inserted"],
                result.metrics["updated"],
                result.metrics["rows"],
            )
            for spec, result in merge_staged(lake, as_of).items()
        ]
        run.records_written = sum(
            inserted + updated for _, inserted, updated, _ in table_counts
        )
        failures = verify_and_rank(lake, control_day)
        run.record_checks(failures)
    summary = create_local_df(
        lake.spark,
        table_counts,
        "table_name string, inserted bigint, updated bigint, rows_after bigint",
    )
    return Outcome(
        summary, {"staged": run.records_in, "merged": run.records_written}, failures
    )


def promote_players(lake: Lake, keep_audience: bool = False) -> Outcome:
    """Stage only player data, upsert popularity facts using any staged viewer data, and return daily counts.

    If no viewer data is staged, the upsert sets the viewer measures of every matched fact to null
    unless ``keep_audience`` is set. The ``audience_erased`` column counts the affected rows.
    """
    load_staging_tables(lake, STAGED_PLAYERS)
    fact_table = lake.table(FACT_POPULARITY)
    flagged_facts = fact_table.read().withColumn(
        "had_audience", F.isnotnull("avg_viewer_count")
    )
    measures = PLAYER_MEASURES if keep_audience else MEASURES
    write_result = write_upsert_result(
        fact_table,
        merge_popularity(
            flagged_facts, read_staged_days(lake), lake.read(DIM_GAMES), measures
        ),
    )
    merged = write_result.read()
    daily_counts = merged.groupBy("day").agg(
        F.count_if(F.col("action") == "inserted").alias("inserted"),
        F.count_if(F.col("action") == "updated").alias("updated"),
        F.count_if(F.col("had_audience") & F.isnull("avg_viewer_count")).alias(
            "audience_erased"
        ),
        F.count("*").alias("rows_after"),
        F.count("avg_viewer_count").alias("rows_with_audience"),
    )
    return Outcome(daily_counts, write_result.metrics)

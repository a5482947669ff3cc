"""Backfill historical date ranges and correct days with late-arriving readings."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.exact import mean
from playmeter.functions.instants import (
    DAY,
    date_range,
    floor_to_slot,
    timestamp_lit,
    add_duration,
)
from playmeter.operators.keys import last_per_key
from playmeter.operators.upsert import assign_from_source, upsert
from playmeter.outcome import Outcome
from playmeter.plans.warehouse.daily import (
    MEASURES,
    PLAYER_MEASURES,
    TITLE_DAY_KEY,
    aggregate_played_days,
    aggregate_daily_players,
    with_day,
)
from playmeter.plans.warehouse.dimensions import promote_games
from playmeter.plans.warehouse.facts import merge_popularity
from playmeter.plans.warehouse.nightly import EmptyDay
from playmeter.session import run_in_parallel
from playmeter.settings import PROMOTION_DELAY
from playmeter.sources.inline import materialize_locally
from playmeter.sources.journal import journaled, read_local_runs
from playmeter.sources.lake import Lake
from playmeter.sources.sinks import collect_partition_days, write_upsert_result
from playmeter.sources.tables import (
    FACT_POPULARITY,
    GAME_MAPPING,
    PLAYER_EVENTS,
    POPULARITY_COLUMNS,
    VIEWER_EVENTS,
    TableSpec,
)

log = logging.getLogger(__name__)

BACKFILL = "backfill_day"
BACKFILL_STAGING = "backfill_staging"

TITLE_POPULARITY = TableSpec(
    "title_popularity",
    f"steam_appid bigint, day date, {POPULARITY_COLUMNS}",
    tuple(TITLE_DAY_KEY),
    dated_by="day",
)
STAGED_BACKFILL = TableSpec(
    "staged_backfill",
    f"{TITLE_POPULARITY.columns}, player_readings bigint, is_active boolean",
    tuple(TITLE_DAY_KEY),
    dated_by="day",
)
TITLE_PLAYERS = TableSpec(
    "title_players",
    "steam_appid bigint, day date, avg_player_count decimal(12,2), max_player_count int",
    tuple(TITLE_DAY_KEY),
    dated_by="day",
)
LATE_CORRECTIONS = TableSpec(
    "late_corrections",
    """steam_appid bigint, day date, on_time_events bigint, late_events bigint, promoted_avg decimal(12,2),
    corrected_avg decimal(12,2), corrected_max int, last_ingested_at timestamp, action string""",
)


def backfill_days(lake: Lake, first_day: date, last_day: date) -> Outcome:
    """Promote each day in a range as a separate journaled run, skipping days that already succeeded.

    Events for all pending days are aggregated in a single pass; each day's run then validates
    and publishes its own partition. An empty day fails without stopping the others. The result
    contains the latest journal entry for each day.
    """
    completed_days = {
        entry.day
        for entry in _get_latest_run_per_day(lake, first_day, last_day)
        .filter("status = 'success'")
        .collect()
    }
    if pending_days := [
        day for day in date_range(first_day, last_day) if day not in completed_days
    ]:
        events_per_day = _stage_days(lake, pending_days)
        run_in_parallel(
            lake.spark,
            *(
                partial(_publish_day, lake, day, events_per_day.get(day, 0))
                for day in pending_days
            ),
        )
    entries = materialize_locally(_get_latest_run_per_day(lake, first_day, last_day))
    failed_days = sorted(
        str(entry.day) for entry in entries.collect() if entry.status != "success"
    )
    return Outcome(
        entries, {"skipped": len(completed_days), "run": len(pending_days)}, failed_days
    )


def _stage_days(lake: Lake, days: Sequence[date]) -> dict[date, int]:
    """Stage daily aggregates for all titles and return the player event count per day."""
    with journaled(lake, BACKFILL_STAGING) as run:
        aggregates = aggregate_played_days(
            lake.read(PLAYER_EVENTS, days), lake.table(VIEWER_EVENTS).read(days)
        )
        enriched = aggregates.join(lake.read(GAME_MAPPING), "steam_appid", "left")
        staged = lake.table(STAGED_BACKFILL).replace(
            enriched.select(*STAGED_BACKFILL.schema.names)
        )
        events_per_day = dict(
            staged.read().groupBy("day").sum("player_readings").collect()
        )
        run.records_in, run.records_written = (
            sum(events_per_day.values()),
            staged.metrics["rows"],
        )
    return events_per_day


def _publish_day(lake: Lake, day: date, events: int) -> None:
    try:
        with journaled(lake, BACKFILL, subject=day.isoformat()) as run:
            if not events:
                raise EmptyDay(day)
            facts = (
                lake.read(STAGED_BACKFILL, [day])
                .filter("is_active")
                .select(*TITLE_POPULARITY.schema.names)
            )
            run.records_in = events
            run.records_written = (
                lake.table(TITLE_POPULARITY).replace(facts, [day]).metrics["rows"]
            )
    except EmptyDay as error:
        log.warning("%s", error)


def _get_latest_run_per_day(lake: Lake, first_day: date, last_day: date) -> DataFrame:
    runs = (
        read_local_runs(lake)
        .filter(F.col("component") == BACKFILL)
        .withColumn("day", F.col("subject").try_cast("date"))
    )
    return last_per_key(
        runs.filter(F.col("day").between(first_day, last_day)), ["day"], ["started_at"]
    ).select(
        "day",
        "status",
        "records_in",
        "records_written",
        "error_message",
        "started_at",
        "ended_at",
    )


def find_late_title_days(players: DataFrame) -> DataFrame:
    """Return original and corrected aggregates for title-days with readings ingested after their nightly promotion."""
    is_late = F.col("late")
    return (
        with_day(players)
        .withColumn("late", _is_late())
        .groupBy(*TITLE_DAY_KEY)
        .agg(
            F.count_if(~is_late).alias("on_time_events"),
            F.count_if(is_late).alias("late_events"),
            mean(F.when(~is_late, F.col("player_count"))).alias("promoted_avg"),
            mean("player_count").alias("corrected_avg"),
            F.max("player_count").alias("corrected_max"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.when(F.bool_and(is_late), "inserted")
            .otherwise("updated")
            .alias("action"),
        )
        .filter("late_events > 0")
    )


def promote_on_time(lake: Lake, days: Sequence[date] | None = None) -> Outcome:
    """Write daily player facts for ``days`` (default: all), using only readings ingested by the nightly cutoff."""
    on_time = aggregate_daily_players(
        lake.read(PLAYER_EVENTS, days).filter(~_is_late())
    )
    write_result = lake.table(TITLE_PLAYERS).replace(
        on_time.select(*TITLE_PLAYERS.schema.names), days
    )
    return Outcome(write_result.read(), write_result.metrics)


def correct_late_days(lake: Lake, since: datetime | None = None) -> Outcome:
    """Upsert title-days with late-arriving readings into the daily player facts.

    If ``since`` is given, only days with a late reading ingested at or after it are recomputed.
    Days without a correction are not rewritten.
    """
    players = lake.read(PLAYER_EVENTS)
    facts = lake.table(TITLE_PLAYERS)
    if since:
        new_late_events = players.filter(
            (F.col("ingested_at") >= timestamp_lit(since)) & _is_late()
        )
        players = lake.read(
            PLAYER_EVENTS, collect_partition_days(new_late_events, PLAYER_EVENTS)
        )
    write_result = lake.table(LATE_CORRECTIONS).replace(find_late_title_days(players))
    corrections = write_result.read()
    if days := collect_partition_days(corrections, TITLE_PLAYERS):
        source = _corrections_to_measures(corrections)
        write_upsert_result(
            facts,
            upsert(
                facts.read(days),
                source,
                TITLE_DAY_KEY,
                assign_from_source(PLAYER_MEASURES),
            ),
            days,
        )
    return Outcome(
        corrections,
        {"corrected": write_result.metrics["rows"], "days_rewritten": len(days)},
    )


def backfill_warehouse(
    lake: Lake, first_day: date, last_day: date, as_of: datetime
) -> Outcome:
    """Backfill a date range as resumable, journaled daily runs and merge it into the popularity facts."""
    outcome = backfill_days(lake, first_day, last_day)
    _merge_into_facts(
        lake,
        lake.table(TITLE_POPULARITY).read(date_range(first_day, last_day)),
        MEASURES,
        as_of,
    )
    return outcome


def correct_warehouse(
    lake: Lake, as_of: datetime, since: datetime | None = None
) -> Outcome:
    """Correct the player measures in the popularity facts for title-days with late-arriving readings."""
    outcome = correct_late_days(lake, since)
    _merge_into_facts(
        lake, _corrections_to_measures(outcome.rows), PLAYER_MEASURES, as_of
    )
    return outcome


def _merge_into_facts(
    lake: Lake, aggregates: DataFrame, measures: tuple[str, ...], as_of: datetime
) -> None:
    if days := collect_partition_days(aggregates, FACT_POPULARITY):
        games = promote_games(lake, as_of)
        facts = lake.table(FACT_POPULARITY)
        mapped = aggregates.join(lake.read(GAME_MAPPING), "steam_appid", "left_semi")
        write_upsert_result(
            facts, merge_popularity(facts.read(days), mapped, games, measures), days
        )


def _corrections_to_measures(corrections: DataFrame) -> DataFrame:
    return corrections.withColumnsRenamed(
        {"corrected_avg": "avg_player_count", "corrected_max": "max_player_count"}
    )


def _is_late() -> Column:
    return F.col("ingested_at") > add_duration(
        floor_to_slot("collected_at", DAY), PROMOTION_DELAY
    )

"""Catch-up load of the star schema for a date range, after missed nightly runs or late-arriving readings."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.operators.keys import union_by_name
from playmeter.outcome import Outcome
from playmeter.plans.warehouse.daily import check_promotable_days
from playmeter.plans.warehouse.nightly import EmptyDay, PromotionResult, promote_days
from playmeter.session import run_in_parallel
from playmeter.sources.inline import materialize_locally
from playmeter.sources.journal import WAREHOUSE_PROMOTION, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    DIM_GAMES,
    DIM_STORES,
    FACT_POPULARITY,
    FACT_PRICES,
    PLAYER_EVENTS,
)

_STAR_SCHEMA_TABLES = (DIM_GAMES, DIM_STORES, FACT_POPULARITY, FACT_PRICES)


def catch_up(lake: Lake, first_day: date, last_day: date, as_of: datetime) -> Outcome:
    """Promote a date range into the star schema in one pass, including late-arriving readings.

    A day without player events is left unchanged and journaled as a separate failed run. Those days
    and any failed checks are reported as failures. The result also contains the changes and resulting
    fact totals per day, and the row count of each table. The load is idempotent.
    """
    with journaled(lake, WAREHOUSE_PROMOTION, subject=f"{first_day}/{last_day}") as run:
        day_checks = check_promotable_days(
            lake.read(PLAYER_EVENTS), first_day, last_day
        )
        calendar = materialize_locally(
            day_checks.select("day", F.col("promotable").alias("promoted"))
        )
        has_events = dict(sorted(calendar.collect()))
        empty_days = [day for day in has_events if not has_events[day]]
        for day in empty_days:
            with journaled(
                lake, WAREHOUSE_PROMOTION, subject=day.isoformat()
            ) as day_run:
                day_run.fail(EmptyDay(day))
        promotion = promote_days(
            lake, [day for day in has_events if has_events[day]], as_of, run
        )
        row_counts = run_in_parallel(
            lake.spark, *(lake.read(spec).count for spec in _STAR_SCHEMA_TABLES)
        )
    return Outcome(
        _count_changes_by_day(
            calendar, promotion, lake.read(FACT_POPULARITY, empty_days)
        ),
        {
            spec.name: row_count
            for spec, row_count in zip(_STAR_SCHEMA_TABLES, row_counts, strict=True)
        },
        [*map(date.isoformat, empty_days), *promotion.failures],
    )


def _count_changes_by_day(
    calendar: DataFrame, promotion: PromotionResult, unchanged_facts: DataFrame
) -> DataFrame:
    is_inserted = F.col("action") == "inserted"
    facts = union_by_name([promotion.popularity, unchanged_facts]).withColumn(
        "is_fact", F.lit(True)
    )
    prices = promotion.prices.select(
        FACT_PRICES.day.alias("day"), is_inserted.alias("is_new_price")
    )
    return (
        union_by_name([calendar, facts, prices])
        .groupBy("day")
        .agg(
            F.bool_or("promoted").alias("promoted"),
            F.count_if(is_inserted).alias("facts_inserted"),
            F.count_if("corrected").alias("facts_corrected"),
            F.count_if("is_new_price").alias("prices_inserted"),
            F.count_if("is_fact").alias("facts_after"),
            F.sum("avg_player_count").alias("players_after"),
            F.sum("avg_viewer_count").alias("viewers_after"),
        )
    )

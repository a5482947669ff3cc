"""Replay indicators and alert rules over historical data, evaluating all schedule ticks in one batch.

Instead of evaluating ticks sequentially, each row is mapped to the range of ticks it contributes
to. The number of scans is constant regardless of the length of the history.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName
from playmeter.functions.exact import floor_div, percent
from playmeter.functions.instants import (
    DAY,
    EPOCH,
    MICROSECOND,
    to_micros,
    rounded_minutes_between,
    add_duration,
    slot_start,
    utc_day,
)
from playmeter.functions.text import format_decimal
from playmeter.operators.keys import union_by_name
from playmeter.operators.ordering import exact_percentile
from playmeter.operators.schedule import (
    Schedule,
    count_covered_keys,
    count_spans,
    find_firing_intervals,
    accumulate_by_tick,
)
from playmeter.plans.supervision import rules
from playmeter.plans.supervision.components import (
    LIVENESS_WINDOW_HOURS,
    get_monitored_runs,
)
from playmeter.plans.supervision.indicators import (
    LATENCY_PERCENTILE,
    event_latency,
    micros_to_seconds,
)
from playmeter.plans.supervision.notices import (
    format_resolved_message,
    format_opened_message,
)
from playmeter.settings import PROMOTION_DELAY, RECENT_WINDOW
from playmeter.sources.inline import materialize_locally


class History(NamedTuple):
    """Input data for a rule replay: individual events and runs, or aggregates of them.

    ``sightings`` has ``steam_appid``, ``collected_at`` and ``ingested_at``. ``latencies`` has both timestamps, a
    ``latency`` and its ``readings`` count. ``runs`` has ``component``, ``started_at``, a ``failures`` count,
    and the times its start and outcome became visible: ``start_known_at`` and ``end_known_at``.
    """

    sightings: DataFrame
    latencies: DataFrame
    runs: DataFrame
    mapping: DataFrame
    facts: DataFrame

    @classmethod
    def of_tables(
        cls, players: DataFrame, runs: DataFrame, mapping: DataFrame, facts: DataFrame
    ) -> "History":
        """Build a history in which readings become visible at ingestion, runs at start, and failures at run end."""
        latencies = players.withColumns(
            {"latency": event_latency(), "readings": F.lit(1)}
        )
        known_at_columns = {
            "start_known_at": F.col("started_at"),
            "end_known_at": F.greatest("ended_at", "started_at"),
        }
        outcomes = runs.withColumns(
            {**known_at_columns, "failures": (F.col("status") == "failed").cast("int")}
        )
        return cls(players, latencies, outcomes, mapping, facts)

    def start(self) -> datetime | None:
        """Return when the earliest reading, run or promoted day became visible, or ``None`` if there is none."""
        min_timestamps = (
            self.sightings.agg(F.min("ingested_at")),
            self.runs.agg(F.min("start_known_at")),
            self.facts.agg(F.min(_promoted_at())),
        )
        earliest_micros = (
            union_by_name(df.toDF("known_at") for df in min_timestamps)
            .agg(F.unix_micros(F.min("known_at")))
            .first()[0]
        )
        return (
            None if earliest_micros is None else EPOCH + earliest_micros * MICROSECOND
        )


def replay_freshness_incidents(players: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the freshness rule's incidents, using only the data ingested as of each tick."""
    return find_firing_intervals(
        rules.FRESHNESS.applied_to(_replay_data_age(players, schedule)), schedule
    ).select(
        schedule.instant("opened_tick").alias("opened_at"),
        schedule.instant("resolved_tick").alias("resolved_at"),
        F.col("opening_value").cast("decimal(14,1)"),
        format_decimal(F.col("opening_value")).alias("value_text"),
        "evaluations",
    )


def compute_completeness_history(
    players: DataFrame, mapping: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute exact completeness at each tick by event time: late readings count from their collection time.

    A title's readings within one UTC day are less than 24 hours apart, so together they cover one
    contiguous tick range and only one row per title and day needs to be shuffled.
    """
    tick_ranges = players.groupBy("steam_appid", utc_day("collected_at")).agg(
        *_tick_range(
            F.min("collected_at"),
            add_duration(F.max("collected_at"), RECENT_WINDOW),
            schedule,
        )
    )
    return _with_completeness_pct(
        count_covered_keys(tick_ranges, "steam_appid", schedule), mapping
    ).select(
        schedule.instant().alias("evaluated_at"),
        "collected_titles",
        F.col("value").alias("completeness_pct"),
        rules.COMPLETENESS_LEVEL.state(F.col("value")).alias("state"),
    )


def detect_incidents(history: History, schedule: Schedule) -> DataFrame:
    """Return each contiguous firing interval per ``rule``, with its opening ``value`` and open and resolve times.

    Facts have no write timestamp, so a day is treated as promoted ``PROMOTION_DELAY`` after it starts.
    """
    readings = _recent_tick_ranges(history.latencies, schedule, "latency", "readings")
    title_counts = count_covered_keys(
        _recent_tick_ranges(history.sightings, schedule, "steam_appid"),
        "steam_appid",
        schedule,
    )
    values_by_rule = {
        rules.FRESHNESS: _replay_data_age(history.sightings, schedule),
        rules.COMPLETENESS: _with_completeness_pct(title_counts, history.mapping),
        rules.PROMOTION_LAG: _replay_promotion_lag(history.facts, schedule),
        rules.FAILED_RUNS: _replay_failed_runs(history.runs, schedule),
        rules.SILENT_COMPONENTS: _replay_silent_components(history.runs, schedule),
    }
    evaluations = [
        rule.applied_to(values.select("tick", "value"))
        for rule, values in values_by_rule.items()
    ]
    # Small enough to materialize: at most one interval per rule and tick.
    intervals = materialize_locally(
        find_firing_intervals(
            union_by_name([*evaluations, _replay_latency_rule(readings, schedule)]),
            schedule,
            ["rule"],
        )
    )
    return intervals.join(
        _compute_p95_at_alert_open(readings, intervals, schedule),
        ["rule", "opened_tick"],
        "left",
    ).select(
        "rule",
        "evaluations",
        F.coalesce("opening_value", "opening_latency").alias("value"),
        schedule.instant("opened_tick").alias("opened_at"),
        schedule.instant("resolved_tick").alias("resolved_at"),
    )


def incidents_to_alerts(incidents: DataFrame, last_id: int = 0) -> DataFrame:
    """Convert incidents to alert log rows with their notifications, assigning IDs after ``last_id``.

    Notifications for critical alerts are sent in the same cycle that opens or resolves them.
    """
    alert_id = (
        F.row_number().over(Window.orderBy("opened_at", "rule")).cast("bigint")
        + last_id
    )
    should_notify = rules.is_critical()
    return rules.with_rule_details(incidents.withColumn("alert_id", alert_id)).select(
        *(
            "alert_id",
            "rule",
            "severity",
            "message",
            "value",
            "threshold",
            "opened_at",
            "resolved_at",
            "evaluations",
        ),
        F.when(should_notify, F.col("opened_at")).alias("notified_at"),
        F.when(should_notify, F.col("resolved_at")).alias("resolution_notified_at"),
        F.when(should_notify, format_opened_message()).alias("opening_notice"),
        F.when(should_notify, format_resolved_message()).alias("closing_notice"),
    )


def _tick_range(
    start: ColumnOrName, end: ColumnOrName, schedule: Schedule
) -> tuple[Column, Column]:
    """Return the tick bounds from ``start`` (inclusive) to ``end`` (exclusive)."""
    return schedule.tick_from(start).alias("from_tick"), schedule.tick_from(end).alias(
        "until_tick"
    )


def _recent_tick_ranges(
    readings: DataFrame, schedule: Schedule, *passthrough_columns: str
) -> DataFrame:
    """Return the tick range in which each reading is already ingested and still within the recent window."""
    return readings.select(
        *passthrough_columns,
        F.greatest(schedule.tick_from("ingested_at"), F.lit(schedule.first)).alias(
            "from_tick"
        ),
        F.least(
            schedule.tick_from(add_duration("collected_at", RECENT_WINDOW)),
            F.lit(schedule.last + 1),
        ).alias("until_tick"),
    ).filter("from_tick < until_tick")


def _replay_data_age(players: DataFrame, schedule: Schedule) -> DataFrame:
    ingested = players.select(schedule.tick_from("ingested_at"), "collected_at").toDF(
        "tick", "value"
    )
    return accumulate_by_tick(ingested, schedule, F.max).withColumn(
        "value", rounded_minutes_between("value", schedule.instant())
    )


def _with_completeness_pct(title_counts: DataFrame, mapping: DataFrame) -> DataFrame:
    active_count = mapping.agg(F.count_if("is_active")).scalar()
    counts = title_counts.withColumns(
        {"collected_titles": F.col("value"), "active": active_count}
    )
    return counts.withColumn(
        "value", percent(F.col("collected_titles"), F.col("active"))
    )


def _promoted_at() -> Column:
    return add_duration(slot_start(F.unix_date("day"), DAY), PROMOTION_DELAY)


def _replay_promotion_lag(facts: DataFrame, schedule: Schedule) -> DataFrame:
    promoted = facts.select(schedule.tick_from(_promoted_at()), "day").toDF(
        "tick", "value"
    )
    return accumulate_by_tick(promoted, schedule, F.max).withColumn(
        "value", F.datediff(utc_day(schedule.instant()), "value")
    )


def _replay_failed_runs(runs: DataFrame, schedule: Schedule) -> DataFrame:
    tick_bounds = _tick_range(
        "end_known_at", add_duration("started_at", RECENT_WINDOW), schedule
    )
    return count_spans(
        runs.filter("failures > 0").select(*tick_bounds, "failures"),
        schedule,
        weight="failures",
    )


def _replay_silent_components(runs: DataFrame, schedule: Schedule) -> DataFrame:
    tick_ranges = get_monitored_runs(runs).select(
        "component", *_tick_range("start_known_at", "counts_until", schedule)
    )
    live_counts = count_covered_keys(tick_ranges, "component", schedule)
    return live_counts.withColumn("value", len(LIVENESS_WINDOW_HOURS) - F.col("value"))


def _replay_latency_rule(readings: DataFrame, schedule: Schedule) -> DataFrame:
    """Evaluate the latency rule exactly at each tick without computing the percentile.

    The count of latencies below the limit determines on which side of it the percentile's two
    adjacent ranks fall. Interpolation is only needed when they straddle the limit, in which case
    their values are the maximum latency below it and the minimum latency at or above it.
    """
    # The smallest latency that exceeds the threshold after rounding to two decimal places.
    limit = to_micros(timedelta(seconds=rules.LATENCY.limit.threshold, milliseconds=5))
    latency = F.col("latency")
    range_stats = readings.groupBy("from_tick", "until_tick").agg(
        F.sum("readings").alias("total"),
        F.sum(F.when(latency < limit, F.col("readings")).otherwise(0)).alias("below"),
        F.max(F.when(latency < limit, latency)).alias("slowest_below"),
        F.min(F.when(latency >= limit, latency)).alias("fastest_above"),
    )
    exploded = range_stats.withColumn(
        "tick", F.explode(F.sequence("from_tick", F.col("until_tick") - 1))
    )
    # Offset of the percentile from the last latency below the limit, in hundredths of a rank.
    rank_offset = LATENCY_PERCENTILE * (F.sum("total") - 1) - 100 * (F.sum("below") - 1)
    lower = F.max("slowest_below")
    upper = F.min("fastest_above")
    fired = (
        F.when(rank_offset <= 0, False)
        .when(
            rank_offset < 100,
            100 * lower + rank_offset * (upper - lower) >= 100 * limit,
        )
        .otherwise(True)
    )
    per_tick = union_by_name([exploded, schedule.ticks(readings.sparkSession)]).groupBy(
        "tick"
    )
    return per_tick.agg(F.lit(rules.LATENCY.name).alias("rule"), fired.alias("fired"))


def _compute_p95_at_alert_open(
    readings: DataFrame, intervals: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute the exact p95 at the few ticks where a latency alert opens, as only those values are stored."""

    def to_block(tick: Column) -> Column:
        return floor_div(tick, RECENT_WINDOW // schedule.step)

    openings = intervals.filter(F.col("rule") == rules.LATENCY.name).select(
        "rule", "opened_tick", to_block(F.col("opened_tick")).alias("block")
    )
    blocks = F.sequence(to_block(F.col("from_tick")), to_block(F.col("until_tick") - 1))
    readings_at_open = (
        readings.withColumn("block", F.explode(blocks))
        .join(F.broadcast(openings), "block")
        .filter("opened_tick >= from_tick AND opened_tick < until_tick")
    )
    percentiles = exact_percentile(
        readings_at_open, "latency", LATENCY_PERCENTILE, group=["rule", "opened_tick"]
    )
    return percentiles.select(
        "rule",
        "opened_tick",
        micros_to_seconds(F.col("percentile")).alias("opening_latency"),
    )

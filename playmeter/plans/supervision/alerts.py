"""Manage the alert log. An alert opens once, stays unchanged while its rule fires, and resolves automatically.

The log gains at most one row per rule per cycle, so it grows with time rather than with
data volume. That makes it safe to sort in an unpartitioned window.
"""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.functions.exact import decimal_div
from playmeter.functions.instants import (
    MINUTE,
    SECOND,
    mean_duration,
    to_micros,
    micros_between,
    timestamp_lit,
    rounded_minutes_between,
    whole_minutes_between,
)
from playmeter.operators.keys import union_by_name
from playmeter.operators.upsert import prepare_inserts, target_col, update
from playmeter.outcome import Outcome
from playmeter.plans.supervision.gauges import MetricSource
from playmeter.plans.supervision.rules import evaluate_rules, is_critical, is_open
from playmeter.sources.inline import materialize_locally
from playmeter.sources.journal import ALERT_ENGINE, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.tables import ALERTS

OUTCOMES = ("opened", "still_open", "resolved", "nominal")


def with_outcome(evaluation: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each rule's alert state transition, one of ``OUTCOMES``."""
    open_rules = (
        alerts.filter(is_open())
        .select("rule", F.lit(True).alias("was_open"))
        .distinct()
    )
    fired = F.col("fired")
    was_open = F.col("was_open")
    outcome = first_matching_label(
        {"still_open": fired & was_open, "opened": fired, "resolved": was_open},
        "nominal",
    )
    return (
        evaluation.join(open_rules, "rule", "left")
        .withColumn("outcome", outcome)
        .drop("was_open")
    )


def apply_outcomes(
    alerts: DataFrame, outcomes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the log after closing all open alerts of ``resolved`` rules and adding one alert per ``opened`` rule."""
    now = timestamp_lit(as_of)
    resolved_rules = outcomes.filter("outcome = 'resolved'")
    updated_alerts = update(
        alerts,
        resolved_rules,
        ["rule"],
        {"resolved_at": F.coalesce(target_col("resolved_at"), now)},
    )
    next_id = alerts.agg(
        F.zeroifnull(F.max("alert_id"))
    ).scalar() + F.row_number().over(Window.orderBy("rule"))
    new_alerts = prepare_inserts(
        alerts,
        outcomes.filter("outcome = 'opened'"),
        {"alert_id": next_id, "opened_at": now},
    )
    return union_by_name([updated_alerts, new_alerts]).drop("action")


def get_alerts_before(alerts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the log as of just before ``cutoff``, excluding alerts, resolutions and notifications at or after it."""
    timestamp_cols = ("resolved_at", "notified_at", "resolution_notified_at")
    masked_cols = {
        name: F.when(F.col(name) < timestamp_lit(cutoff), F.col(name))
        for name in timestamp_cols
    }
    return alerts.filter(F.col("opened_at") < timestamp_lit(cutoff)).withColumns(
        masked_cols
    )


def supervise(lake: Lake, as_of: datetime) -> Outcome:
    """Evaluate all rules and update the stored alert log. Open critical alerts are reported as failures."""
    return apply_rules(MetricSource(lake, as_of))


def apply_rules(metric_source: MetricSource) -> Outcome:
    """Run one journaled cycle of the alert engine against the given metric source.

    Open critical alerts do not mark the run as failed in the journal: the engine itself succeeded, and
    recording a failure would keep the failed-runs rule firing indefinitely.
    """
    lake = metric_source.lake
    as_of = metric_source.as_of
    with journaled(lake, ALERT_ENGINE) as run:
        alerts_table = lake.table(ALERTS)
        alerts = alerts_table.read()
        outcomes = materialize_locally(
            with_outcome(evaluate_rules(metric_source), alerts)
        )
        counts = Counter(row.outcome for row in outcomes.collect())
        if counts["opened"] or counts["resolved"]:
            alerts_table.replace(apply_outcomes(alerts, outcomes, as_of))
        run.records_in, run.records_written = counts.total(), counts["opened"]
    report = outcomes.select("rule", "severity", "value", "fired", "outcome")
    return Outcome(
        report,
        {outcome: counts[outcome] for outcome in OUTCOMES},
        get_open_critical_rules(alerts_table.read()),
    )


def get_open_critical_rules(alerts: DataFrame) -> list[str]:
    """Return the sorted names of rules that have an open critical alert."""
    return sorted(
        row.rule
        for row in alerts.filter(is_open() & is_critical())
        .select("rule")
        .distinct()
        .collect()
    )


def rank_open_alerts(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Rank open alerts, critical first and then oldest first, and flag whether any requires escalation."""
    priority_window = Window.orderBy(~is_critical(), "opened_at", "alert_id")
    return alerts.filter(is_open()).select(
        "alert_id",
        F.row_number().over(priority_window).alias("position"),
        "rule",
        "severity",
        "opened_at",
        whole_minutes_between("opened_at", timestamp_lit(as_of)).alias("age_minutes"),
        F.first(is_critical()).over(priority_window).alias("escalate"),
    )


def escalate(lake: Lake, as_of: datetime) -> Outcome:
    """List open alerts by priority. Critical alerts are reported as failures; warnings are not."""
    alerts = lake.table(ALERTS).read()
    return Outcome(
        rank_open_alerts(alerts, as_of), failures=get_open_critical_rules(alerts)
    )


def summarize_durations_by_rule(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize incident durations per rule. Open alerts are reported by age and excluded from durations."""
    duration = micros_between("opened_at", "resolved_at")
    return alerts.groupBy("rule").agg(
        F.count("*").alias("incidents"),
        F.count_if(is_open()).alias("still_open"),
        mean_duration(duration, MINUTE, "decimal(14,1)").alias("mean_duration_min"),
        decimal_div(F.max(duration), to_micros(MINUTE), "decimal(14,1)").alias(
            "max_duration_min"
        ),
        rounded_minutes_between(
            F.min(F.when(is_open(), F.col("opened_at"))), timestamp_lit(as_of)
        ).alias("oldest_open_age_min"),
        mean_duration(
            micros_between("opened_at", "notified_at"), SECOND, "decimal(16,1)"
        ).alias("mean_notice_delay_s"),
        F.max("opened_at").alias("last_opened_at"),
    )


def get_latest_incidents(alerts: DataFrame, runs: DataFrame, limit: int) -> DataFrame:
    """Return the latest alerts and failed runs, up to ``limit`` of each, as a starting point for troubleshooting."""
    columns = ("entry_id", "subject", "began_at", "ended_at", "detail")
    failed_runs = runs.filter("status = 'failed'")
    entries_by_kind = {
        "alert": alerts.select(
            "alert_id", "rule", "opened_at", "resolved_at", "message"
        ),
        "failed_run": failed_runs.select(
            "run_id", "component", "started_at", "ended_at", "error_message"
        ),
    }
    newest_first = (F.desc("began_at"), F.desc("entry_id"))
    return union_by_name(
        entries.toDF(*columns)
        .orderBy(*newest_first)
        .limit(limit)
        .select(F.lit(kind).alias("kind"), *columns)
        for kind, entries in entries_by_kind.items()
    )

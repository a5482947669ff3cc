"""Periodic heartbeat message that reports on the health of the monitoring system itself.

A stopped alert engine is indistinguishable from a healthy platform. The heartbeat is sent even when
there are no problems, so that a missing one is noticed, and it reports when the engine last ran.
"""

import html
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playmeter.functions.instants import (
    HOUR,
    display_zone,
    timestamp_lit,
    format_local_time,
    whole_minutes_between,
)
from playmeter.operators.keys import union_by_name
from playmeter.outcome import Outcome
from playmeter.plans.supervision.gauges import MetricSource
from playmeter.plans.supervision.notices import (
    Channel,
    DeliveryError,
    enqueue_notifications,
)
from playmeter.plans.supervision.rules import is_critical, is_open, status
from playmeter.session import run_in_parallel
from playmeter.settings import DISPLAY_ZONE
from playmeter.sources.inline import create_local_df, materialize_locally
from playmeter.sources.journal import ALERT_ENGINE, HEARTBEAT, read_all_runs, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.tables import ALERTS

# After three missed 15-minute cycles, the engine is considered down rather than delayed.
ENGINE_TIMEOUT_MINUTES = 45
OVERDUE_AFTER = 26 * HOUR


def get_heartbeat_findings(
    runs: DataFrame, alerts: DataFrame, as_of: datetime, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return the engine's last run, open alerts and overdue components, each with its age and ``since`` timestamp."""

    def build_section(name: str, df: DataFrame, alarm: Column) -> DataFrame:
        return df.withColumns({"section": F.lit(name), "alarm": alarm})

    age_minutes = whole_minutes_between("since", timestamp_lit(as_of))
    last_start = F.max("started_at").alias("since")
    last_engine_run = runs.filter(F.col("component") == ALERT_ENGINE).agg(
        F.lit(ALERT_ENGINE).alias("item"), last_start
    )
    open_alerts = alerts.filter(is_open()).withColumnsRenamed(
        {"rule": "item", "opened_at": "since"}
    )
    components = runs.groupBy(F.col("component").alias("item")).agg(last_start)
    sections = [
        build_section(
            "supervision",
            last_engine_run,
            alarm=age_minutes.isNull() | (age_minutes > ENGINE_TIMEOUT_MINUTES),
        ),
        build_section("open_alert", open_alerts, alarm=is_critical()),
        build_section(
            "overdue",
            components.filter(F.col("since") < timestamp_lit(as_of - OVERDUE_AFTER)),
            alarm=F.lit(True),
        ),
    ]
    findings = union_by_name(sections).withColumns(
        {"age_minutes": age_minutes, "since_local": format_local_time("since", zone)}
    )
    return findings.select(
        "section", "item", "alert_id", "age_minutes", "since_local", "alarm", "since"
    )


def render_heartbeat_message(
    findings: Sequence[Row],
    status_rows: Sequence[Row],
    as_of: datetime,
    zone: str = DISPLAY_ZONE,
) -> str:
    """Render the heartbeat as HTML: engine status, status banner, open alerts by priority and overdue components."""

    def render_section(section: str, heading: str) -> list[str]:
        rows = sorted(
            (row for row in findings if row.section == section),
            key=lambda row: (not row.alarm, row.since),
        )
        items = [
            f"{'!' if row.alarm else '-'} {html.escape(row.item)}, since {row.since_local}"
            for row in rows
        ]
        return ["", f"<b>{heading}: {len(rows)}</b>", *items]

    last_engine_run = next(row for row in findings if row.section == "supervision")
    warning = (
        " <b>It is silent: the alerts below may be out of date.</b>"
        if last_engine_run.alarm
        else ""
    )
    return "\n".join(
        [
            f"<b>Platform bulletin of {as_of.astimezone(display_zone(zone)):%d/%m %H:%M}</b>",
            f"Last run of the alert engine: {last_engine_run.since_local or 'never'}.{warning}",
            "",
            *(
                f"{row.element}: {'?' if row.value is None else row.value} {row.unit} ({row.state})"
                for row in status_rows
            ),
            *render_section("open_alert", "Open alerts"),
            *render_section("overdue", "Overdue components"),
        ]
    )


def send_bulletin(
    lake: Lake,
    as_of: datetime,
    zone: str = DISPLAY_ZONE,
    channel: Channel | None = None,
) -> Outcome:
    """Write the heartbeat message to the outbox, send it to ``channel`` if provided, and return its findings."""
    with journaled(lake, HEARTBEAT) as run:
        previous_runs = read_all_runs(lake).filter(F.col("run_id") != run.run_id)
        alerts = lake.table(ALERTS).read()
        findings, status_rows = run_in_parallel(
            lake.spark,
            lambda: materialize_locally(
                get_heartbeat_findings(previous_runs, alerts, as_of, zone)
            ),
            lambda: status(MetricSource(lake, as_of), alerts).collect(),
        )
        body = render_heartbeat_message(findings.collect(), status_rows, as_of, zone)
        notification = Row(kind="bulletin", subject=as_of.isoformat(), body=body)
        enqueue_notifications(
            lake,
            create_local_df(
                lake.spark, [notification], "kind string, subject string, body string"
            ),
            as_of,
        )
        run.records_in = len(status_rows)
        if channel and not channel(notification):
            raise DeliveryError("the bulletin was not delivered")
        run.records_written = 1
    return Outcome(findings.drop("since"))

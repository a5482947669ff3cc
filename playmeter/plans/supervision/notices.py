"""Alert notifications.

Only critical alerts trigger a notification when they open; warnings are reported in the bulletin.
A resolution notification is sent only if the opening one was, so recipients always have context.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.functions.exact import floor_div
from playmeter.functions.instants import (
    MINUTE,
    to_micros,
    micros_between,
    timestamp_lit,
    format_local_time,
)
from playmeter.functions.text import format_duration, escape_html
from playmeter.operators.upsert import source_col, target_col, update
from playmeter.outcome import JobError, Outcome
from playmeter.plans.supervision.rules import is_critical, is_open
from playmeter.redaction import format_redacted_error
from playmeter.settings import DISPLAY_ZONE
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import NOTIFIER, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.sinks import filter_new_rows, write_upsert_result
from playmeter.sources.tables import ALERTS, TableSpec

log = logging.getLogger(__name__)

OUTBOX = TableSpec(
    "outbox",
    "kind string, subject string, body string, posted_at timestamp",
    ("kind", "subject"),
)

# Sends one notification (a row with ``kind`` and an HTML ``body``) and returns whether it was delivered.
Channel = Callable[[Row], bool]

_NOTIFIED_AT_COLUMNS = {"opening": "notified_at", "closing": "resolution_notified_at"}


class DeliveryError(JobError):
    """Raised when the channel fails to deliver some notifications. Undelivered ones remain pending."""


def format_opened_message(zone: str = DISPLAY_ZONE) -> Column:
    """Format the notification body for an opened alert."""
    parts = (
        escape_html("rule"),
        format_local_time("opened_at", zone),
        escape_html("message"),
    )
    return F.format_string("<b>ALERT</b> %s, since %s\n%s", *parts)


def format_resolved_message(zone: str = DISPLAY_ZONE) -> Column:
    """Format the notification body for a resolved alert; null if the alert is still open."""
    parts = (
        escape_html("rule"),
        format_local_time("resolved_at", zone),
        _format_alert_duration(),
    )
    return F.when(
        ~is_open(), F.format_string("<b>RESOLVED</b> %s, at %s after %s", *parts)
    )


def get_pending_notifications(alerts: DataFrame, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Return one row per alert with a pending notification, including its fields and rendered ``body``."""
    still_open = is_open()
    is_notified = F.isnotnull("notified_at")
    kind = first_matching_label(
        {
            "opening": still_open & ~is_notified & is_critical(),
            "closing": ~still_open & is_notified & F.isnull("resolution_notified_at"),
        }
    )
    classified = alerts.withColumns(
        {"kind": kind, "happened_at": F.coalesce("resolved_at", "opened_at")}
    )
    return classified.filter("kind IS NOT NULL").select(
        "alert_id",
        "kind",
        "rule",
        format_local_time("happened_at", zone).alias("local_time"),
        F.when(still_open, escape_html("message")).alias("escaped_message"),
        _format_alert_duration().alias("duration_text"),
        F.coalesce(format_resolved_message(zone), format_opened_message(zone)).alias(
            "body"
        ),
        "happened_at",
    )


def enqueue_notifications(
    lake: Lake, notifications: DataFrame, as_of: datetime
) -> None:
    """Append notifications (``kind``, ``subject``, ``body``) to the outbox, skipping duplicates."""
    outbox = lake.table(OUTBOX)
    outbox_rows = notifications.select(
        "kind",
        F.col("subject").cast("string"),
        "body",
        timestamp_lit(as_of).alias("posted_at"),
    )
    outbox.append(filter_new_rows(outbox, outbox_rows, ["body"]))


def notify(
    lake: Lake,
    as_of: datetime,
    zone: str = DISPLAY_ZONE,
    channel: Channel | None = None,
) -> Outcome:
    """Write pending notifications to the outbox, send them, and record deliveries in the alert log.

    Without a ``channel``, writing to the outbox counts as delivery. If the channel rejects a
    notification or raises, that notification stays pending and is retried on the next run. The
    current run then fails, after recording the successful deliveries.
    """
    with journaled(lake, NOTIFIER) as run:
        alerts = lake.table(ALERTS)
        notifications = get_pending_notifications(alerts.read(), zone)
        run.records_in = notifications.count()
        if run.records_in:
            enqueue_notifications(
                lake, notifications.withColumnRenamed("alert_id", "subject"), as_of
            )
            assignments = {
                column: F.when(
                    source_col("kind") == kind, timestamp_lit(as_of)
                ).otherwise(target_col(column))
                for kind, column in _NOTIFIED_AT_COLUMNS.items()
            }
            updated = update(
                alerts.read(),
                _send_notifications(notifications, channel),
                ALERTS.key,
                assignments,
            )
            run.records_written = write_upsert_result(alerts, updated).metrics[
                "updated"
            ]
        if undelivered := run.records_in - run.records_written:
            raise DeliveryError(
                f"{undelivered} of {run.records_in} notices were not delivered"
            )
    return Outcome(
        notifications.drop("body", "happened_at"), {"delivered": run.records_written}
    )


def _format_alert_duration() -> Column:
    return format_duration(
        floor_div(micros_between("opened_at", "resolved_at"), to_micros(MINUTE))
    )


def _send_notifications(notifications: DataFrame, channel: Channel | None) -> DataFrame:
    """Send notifications sequentially in event-time order and return the alert IDs and kinds of those delivered."""
    if channel is None:
        return notifications.select("alert_id", "kind")
    delivered = []
    for notification in notifications.orderBy(
        "happened_at", "alert_id"
    ).toLocalIterator():
        try:
            if channel(notification):
                delivered.append((notification.alert_id, notification.kind))
        except Exception as error:
            log.error(
                "the %s notice of alert %d could not be sent: %s",
                notification.kind,
                notification.alert_id,
                format_redacted_error(error),
            )
    return create_local_df(
        notifications.sparkSession, delivered, "alert_id bigint, kind string"
    )

"""Monitoring jobs and reports over the tables in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playmeter.functions.instants import DAY, HOUR, QUARTER_HOUR, to_utc_date
from playmeter.operators.schedule import Schedule
from playmeter.plans.supervision import (
    alerts,
    components,
    heartbeat,
    indicators,
    notices,
    replay,
    rules,
)
from playmeter.plans.supervision.gauges import MetricSource
from playmeter.settings import AS_OF, HISTORY_START, RECENT_WINDOW
from playmeter.sources.journal import read_all_runs
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    ALERTS,
    DIM_GAMES,
    FACT_POPULARITY,
    GAME_MAPPING,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
)


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the age of the latest player reading and the latest price snapshot."""
    lake = Lake(spark, data_dir)
    since = as_of - RECENT_WINDOW
    return indicators.compute_freshness_by_feed(
        lake.read_recent(PLAYER_EVENTS, since),
        lake.read_recent(PRICE_SNAPSHOTS, since),
        as_of,
    )


def collection_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the number of titles collected in the last 24 hours with the expected count."""
    lake = Lake(spark, data_dir)
    return indicators.completeness(
        lake.read_recent(PLAYER_EVENTS, as_of - RECENT_WINDOW),
        lake.read(GAME_MAPPING),
        as_of,
    )


def title_collection_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List gaps of over 24 hours without a reading, per title, to diagnose incomplete collection."""
    lake = Lake(spark, data_dir)
    return indicators.find_collection_gaps(
        lake.read(PLAYER_EVENTS), lake.read(GAME_MAPPING), as_of
    )


def ingest_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize ingestion latency over the last 24 hours, including the exact 95th percentile."""
    return indicators.latency(
        Lake(spark, data_dir).read_recent(PLAYER_EVENTS, as_of - RECENT_WINDOW), as_of
    )


def events_per_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Count player events per hour over the dashboard's time range, the ``span`` ending at ``as_of``."""
    start = as_of - span
    return indicators.count_hourly_events(
        Lake(spark, data_dir).read_recent(PLAYER_EVENTS, start), start, as_of
    )


def gold_lag(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the latest day in the warehouse, its lag, and whether yesterday has been loaded."""
    lake = Lake(spark, data_dir)
    return indicators.get_warehouse_state(
        lake.read(FACT_POPULARITY),
        lake.read(DIM_GAMES),
        to_utc_date(as_of) - DAY,
        as_of,
    )


def platform_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five platform status rows used by the dashboard banner and the bulletin."""
    lake = Lake(spark, data_dir)
    return rules.status(MetricSource(lake, as_of), lake.table(ALERTS).read())


def component_reliability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the success rate, unfinished runs and mean duration per component over the last 24 hours."""
    return components.summarize_reliability(read_all_runs(Lake(spark, data_dir)), as_of)


def silent_components(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether each expected component has recorded a run within its liveness window."""
    return components.check_liveness(read_all_runs(Lake(spark, data_dir)), as_of)


def component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total runtime per component, for cost estimation."""
    return components.summarize_usage(read_all_runs(Lake(spark, data_dir)))


def supervision_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each alert rule's value, whether it fires, and the resulting change to the alert log."""
    return alerts.supervise(Lake(spark, data_dir).branch(), as_of).rows


def open_alert_escalation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank open alerts by urgency and flag those that require escalation."""
    return alerts.rank_open_alerts(Lake(spark, data_dir).table(ALERTS).read(), as_of)


def incident_durations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize incident duration and time to notification per rule."""
    return alerts.summarize_durations_by_rule(
        Lake(spark, data_dir).table(ALERTS).read(), as_of
    )


def latest_incidents(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Return the latest alerts and failed runs with their messages."""
    lake = Lake(spark, data_dir)
    return alerts.get_latest_incidents(
        lake.table(ALERTS).read(), read_all_runs(lake), length
    )


def notify_alert_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the opening and resolution notifications that the notifier sends and marks as delivered."""
    return notices.notify(Lake(spark, data_dir).branch(), as_of).rows


def heartbeat_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the bulletin contents: the alert engine's last run, open alerts and overdue components."""
    return heartbeat.send_bulletin(Lake(spark, data_dir).branch(), as_of).rows


def freshness_incident_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Return the incidents the freshness rule would have raised if evaluated every 15 minutes."""
    return replay.replay_freshness_incidents(
        Lake(spark, data_dir).read(PLAYER_EVENTS), Schedule(since, as_of, QUARTER_HOUR)
    )


def completeness_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: datetime = HISTORY_START + RECENT_WINDOW,
) -> DataFrame:
    """Compute rolling 24-hour completeness at each past hour boundary."""
    lake = Lake(spark, data_dir)
    return replay.compute_completeness_history(
        lake.read(PLAYER_EVENTS), lake.read(GAME_MAPPING), Schedule(since, as_of, HOUR)
    )


def alert_log_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: datetime | None = None,
) -> DataFrame:
    """Rebuild the full alert log and its notifications by replaying all rules at 15-minute intervals.

    If ``since`` is omitted, the replay starts at the earliest reading, run or promoted day.
    """
    lake = Lake(spark, data_dir)
    inputs = (
        lake.read(PLAYER_EVENTS),
        read_all_runs(lake),
        lake.read(GAME_MAPPING),
        lake.read(FACT_POPULARITY),
    )
    history = replay.History.of_tables(*inputs)
    start = since or history.start() or as_of - QUARTER_HOUR
    return replay.incidents_to_alerts(
        replay.detect_incidents(history, Schedule(start, as_of, QUARTER_HOUR))
    )

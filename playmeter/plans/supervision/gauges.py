"""Scalar metrics (gauges) used by the alert rules and the status banner."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR
from playmeter.plans.supervision import indicators
from playmeter.plans.supervision.components import LIVENESS_WINDOW_HOURS, check_liveness
from playmeter.settings import RECENT_WINDOW
from playmeter.sources.journal import read_recent_entries
from playmeter.sources.lake import Lake
from playmeter.sources.tables import FACT_POPULARITY, GAME_MAPPING, PLAYER_EVENTS

# Longest journal lookback required by any gauge.
RUNS_LOOKBACK = max(RECENT_WINDOW, max(LIVENESS_WINDOW_HOURS.values()) * HOUR)


@dataclass
class MetricSource:
    """Input data for the gauges, read from a lake's tables.

    Missing tables are treated as empty, so that monitoring raises an alert instead of failing.
    Live monitoring overrides ``readings``, ``latencies`` and ``runs`` with its own aggregates.
    """

    lake: Lake
    as_of: datetime

    @cached_property
    def readings(self) -> DataFrame:
        """Recent readings (``steam_appid``, ``collected_at``), including at least the latest per title."""
        return self.lake.table(PLAYER_EVENTS).read_recent(self.as_of - RECENT_WINDOW)

    @cached_property
    def latencies(self) -> DataFrame:
        """Latency samples (``collected_at``, ``latency``), each weighted by its ``readings`` count."""
        return indicators.compute_event_latencies(self.readings)

    @cached_property
    def runs(self) -> DataFrame:
        """Recent run starts (``component``, ``started_at``), each with its ``failures`` count."""
        runs = read_recent_entries(self.lake, self.as_of - RUNS_LOOKBACK)
        return runs.select(
            "component",
            "started_at",
            (F.col("status") == "failed").cast("int").alias("failures"),
        )

    @cached_property
    def last_seen(self) -> DataFrame:
        """Each title's latest ``collected_at``. Gauges that are evaluated together share its scan and shuffle."""
        return self.readings.groupBy("steam_appid").agg(
            F.max("collected_at").alias("collected_at")
        )

    def data_age(self) -> DataFrame:
        """Return the number of minutes since the latest player reading."""
        return indicators.compute_freshness(self.last_seen, self.as_of).select(
            "age_minutes"
        )

    def completeness(self) -> DataFrame:
        """Return the number of recently collected titles as a percentage of active titles."""
        mapping = self.lake.table(GAME_MAPPING).read()
        return indicators.completeness(self.last_seen, mapping, self.as_of).select(
            "completeness_pct"
        )

    def latency(self) -> DataFrame:
        """Return the 95th percentile of recent latencies, in seconds."""
        return indicators.compute_latency_p95(self.latencies, self.as_of)

    def promotion_lag(self) -> DataFrame:
        """Return the number of calendar days since the latest promoted day."""
        return (
            self.lake.table(FACT_POPULARITY)
            .read_recent(self.as_of)
            .agg(indicators.promotion_lag(self.as_of))
        )

    def failed_runs(self) -> DataFrame:
        """Count the recently started runs that failed."""
        recent_runs = self.runs.filter(indicators.is_recent("started_at", self.as_of))
        return recent_runs.agg(F.zeroifnull(F.sum("failures")))

    def silent_components(self) -> DataFrame:
        """Count the monitored components with no run in their liveness window."""
        return check_liveness(self.runs, self.as_of).agg(F.count_if("silent"))


# Returns a single-row, single-column DataFrame whose value is null if the metric is undefined.
Gauge = Callable[[MetricSource], DataFrame]

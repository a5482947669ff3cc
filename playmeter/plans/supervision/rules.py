"""Declarative definitions of the alert rules and status banner levels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import eq, gt, lt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.functions.text import format_decimal
from playmeter.operators.keys import union_by_name
from playmeter.plans.supervision.gauges import Gauge, MetricSource
from playmeter.sources.inline import create_local_df

# Severity and state values used by the alert log and the dashboard.
CRITICAL = "critique"
WARNING = "avertissement"
NOMINAL = "nominal"
UNKNOWN = "inconnu"

VALUE_TYPE = "decimal(18,2)"


class Threshold(NamedTuple):
    """A threshold and the comparison operator that detects a breach."""

    compare: Callable[[Column, int], Column]
    threshold: int

    def crossed_by(self, value: Column) -> Column:
        """Return whether the value breaches the threshold."""
        return self.compare(value, self.threshold)


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when its gauge breaches the threshold or is null, since missing data indicates a problem."""

    name: str
    severity: str
    gauge: Gauge
    limit: Threshold
    message: str

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add the ``rule`` name and a ``fired`` flag to a DataFrame with a ``value`` column."""
        value = F.col("value")
        fired = value.isNull() | self.limit.crossed_by(value)
        return df.withColumns(
            {"rule": F.lit(self.name), "value": value.cast(VALUE_TYPE), "fired": fired}
        )


# The six alert rules, named as they appear in the alert log.
FRESHNESS = AlertRule(
    "fraicheur_frequentation",
    CRITICAL,
    MetricSource.data_age,
    Threshold(gt, 90),
    "Minutes since the last player reading: {value} (limit {threshold}).",
)
COMPLETENESS = AlertRule(
    "completude_collecte",
    WARNING,
    MetricSource.completeness,
    Threshold(lt, 100),
    "Percent of active titles collected in 24 hours: {value} (expected {threshold}).",
)
LATENCY = AlertRule(
    "latence_p95",
    WARNING,
    MetricSource.latency,
    Threshold(gt, 300),
    "Seconds from collection to write, 95th percentile: {value} (limit {threshold}).",
)
PROMOTION_LAG = AlertRule(
    "retard_entrepot_gold",
    CRITICAL,
    MetricSource.promotion_lag,
    Threshold(gt, 1),
    "Days since the last promoted day: {value} (limit {threshold}).",
)
FAILED_RUNS = AlertRule(
    "echecs_composants",
    CRITICAL,
    MetricSource.failed_runs,
    Threshold(gt, 0),
    "Failed runs in the last 24 hours: {value}.",
)
SILENT_COMPONENTS = AlertRule(
    "composant_muet",
    WARNING,
    MetricSource.silent_components,
    Threshold(gt, 0),
    "Expected components without a run in their window: {value}.",
)
RULES = (
    FRESHNESS,
    COMPLETENESS,
    LATENCY,
    PROMOTION_LAG,
    FAILED_RUNS,
    SILENT_COMPONENTS,
)


@dataclass(frozen=True)
class StatusLevel:
    """Definition of a status banner row. Its warning triggers before the corresponding alert rule would fire."""

    element: str
    unit: str
    gauge: Gauge
    warning: Threshold
    critical: Threshold

    def state(self, value: Column) -> Column:
        """Classify a value as unknown, critical, warning or nominal."""
        return (
            F.when(value.isNull(), UNKNOWN)
            .when(self.critical.crossed_by(value), CRITICAL)
            .when(self.warning.crossed_by(value), WARNING)
            .otherwise(NOMINAL)
        )


# Status banner rows, with the labels and units shown on the dashboard.
COMPLETENESS_LEVEL = StatusLevel(
    "completude",
    "pourcent",
    MetricSource.completeness,
    Threshold(lt, 100),
    Threshold(lt, 80),
)
STATUS_LEVELS = (
    StatusLevel(
        "fraicheur",
        "minutes",
        MetricSource.data_age,
        Threshold(gt, 45),
        Threshold(gt, 90),
    ),
    COMPLETENESS_LEVEL,
    StatusLevel(
        "latence_p95",
        "secondes",
        MetricSource.latency,
        Threshold(gt, 60),
        Threshold(gt, 300),
    ),
    StatusLevel(
        "retard_gold",
        "jours",
        MetricSource.promotion_lag,
        Threshold(eq, 1),
        Threshold(gt, 1),
    ),
)


def is_open() -> Column:
    """Return whether an alert is unresolved."""
    return F.isnull("resolved_at")


def is_critical() -> Column:
    """Return whether an alert is critical, the severity that triggers notification and escalation."""
    return F.col("severity") == CRITICAL


def with_rule_details(df: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Add ``severity``, ``threshold`` and ``message`` to a DataFrame with ``rule`` and ``value`` columns."""

    def rule_to_row(rule: AlertRule) -> tuple:
        threshold = rule.limit.threshold
        return (
            rule.name,
            rule.severity,
            threshold,
            rule.message.replace("{threshold}", str(threshold)),
        )

    schema = "rule string, severity string, threshold double, message string"
    rule_lookup = create_local_df(df.sparkSession, map(rule_to_row, rules), schema)
    message = F.replace("message", F.lit("{value}"), format_decimal(F.col("value")))
    return df.join(F.broadcast(rule_lookup), "rule").withColumn("message", message)


def evaluate_rules(
    metric_source: MetricSource, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return one row per rule with its current ``value`` and a ``fired`` flag."""
    return with_rule_details(
        union_by_name(
            rule.applied_to(rule.gauge(metric_source).toDF("value")) for rule in rules
        ),
        rules,
    )


def status(metric_source: MetricSource, alerts: DataFrame) -> DataFrame:
    """Build the status banner: one row per entry in ``STATUS_LEVELS`` and one for open alerts."""
    value = F.col("value")

    def build_banner_row(
        df: DataFrame, element: str, unit: str, state: Column
    ) -> DataFrame:
        row = df.select(F.lit(element), value.cast(VALUE_TYPE), F.lit(unit), state)
        return row.toDF("element", "value", "unit", "state")

    level_rows = [
        build_banner_row(
            level.gauge(metric_source).toDF("value"),
            level.element,
            level.unit,
            level.state(value),
        )
        for level in STATUS_LEVELS
    ]
    open_alert_summary = alerts.filter(is_open()).agg(
        F.count("*").alias("value"), F.bool_or(is_critical()).alias("critical")
    )
    max_severity = first_matching_label(
        {CRITICAL: F.col("critical"), WARNING: value > 0}, NOMINAL
    )
    return union_by_name(
        [
            *level_rows,
            build_banner_row(
                open_alert_summary, "alertes_ouvertes", "alertes", max_severity
            ),
        ]
    )

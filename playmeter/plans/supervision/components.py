"""Component reliability, liveness and usage metrics derived from the run journal."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.columns import map_values
from playmeter.functions.exact import percent, decimal_div, wide_sum
from playmeter.functions.instants import (
    HOUR,
    SECOND,
    mean_duration,
    to_micros,
    micros_between,
    timestamp_lit,
    utc_day,
)
from playmeter.operators.keys import union_by_name
from playmeter.plans.supervision.indicators import SECONDS_TYPE, is_recent
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import (
    CONSUMER,
    PLAYER_PRODUCER,
    PRICE_COLLECTOR,
    WAREHOUSE_PROMOTION,
)

# Each monitored component must run within this many hours to count as live. Daily components get a
# two-hour grace period, or they would be flagged as silent every day just before they run.
LIVENESS_WINDOW_HOURS = {
    PLAYER_PRODUCER: 24,
    CONSUMER: 24,
    PRICE_COLLECTOR: 26,
    WAREHOUSE_PROMOTION: 26,
}


def summarize_reliability(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize the status and duration of each component's recent runs."""
    status = F.col("status")
    run_count = F.count("*")
    success_count = F.count_if(status == "success")
    return (
        runs.filter(is_recent("started_at", as_of))
        .groupBy("component")
        .agg(
            run_count.alias("runs"),
            success_count.alias("successes"),
            F.count_if(status == "failed").alias("failures"),
            F.count_if(status == "started").alias("unfinished"),
            percent(success_count, run_count, "decimal(4,1)").alias("success_pct"),
            mean_duration(_duration(), SECOND, SECONDS_TYPE).alias("mean_duration_s"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def get_monitored_runs(runs: DataFrame) -> DataFrame:
    """Return the runs of monitored components, adding the end of each run's liveness window as ``counts_until``."""
    window_micros = map_values(
        "component",
        {
            name: to_micros(hours * HOUR)
            for name, hours in LIVENESS_WINDOW_HOURS.items()
        },
    )
    monitored_runs = runs.filter(F.col("component").isin(*LIVENESS_WINDOW_HOURS))
    return monitored_runs.withColumn(
        "counts_until", F.timestamp_micros(F.unix_micros("started_at") + window_micros)
    )


def check_liveness(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Count each monitored component's runs of any status in its liveness window; flag it ``silent`` if it has none."""
    monitored_components = create_local_df(
        runs.sparkSession,
        LIVENESS_WINDOW_HOURS.items(),
        "component string, window_hours int",
    )
    runs_in_window = F.count_if(F.col("counts_until") > timestamp_lit(as_of))
    return (
        union_by_name([monitored_components, get_monitored_runs(runs)])
        .groupBy("component")
        .agg(
            F.max("window_hours").alias("window_hours"),
            runs_in_window.alias("runs_in_window"),
            (runs_in_window == 0).alias("silent"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def summarize_usage(runs: DataFrame) -> DataFrame:
    """Summarize each component's runtime and output over the whole journal, ranked by runtime."""
    totals = runs.groupBy("component").agg(
        F.count("*").alias("runs"),
        decimal_div(
            F.zeroifnull(wide_sum(_duration())), to_micros(HOUR), "decimal(20,4)"
        ).alias("hours_used"),
        F.zeroifnull(F.sum("records_written")).alias("records_written"),
        utc_day(F.min("started_at")).alias("first_day"),
        utc_day(F.max("started_at")).alias("last_day"),
    )
    # An unpartitioned window is safe: there is one row per component, regardless of the number of workers.
    return totals.withColumn(
        "usage_rank", F.rank().over(Window.orderBy(F.desc("hours_used")))
    )


def _duration() -> Column:
    return micros_between("started_at", "ended_at")

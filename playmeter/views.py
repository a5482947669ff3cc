"""Expose lake tables and dashboard reports as Spark SQL temporary views."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmeter.catalogue import TABLES
from playmeter.plans.ingestion import queries as ingestion
from playmeter.plans.ingestion.archive import rejected_answers, usable_answers
from playmeter.plans.supervision import queries as supervision
from playmeter.plans.warehouse import queries as warehouse
from playmeter.plans.warehouse.dashboard import VIEW_NAME, publish_popularity_view
from playmeter.sources.journal import read_all_runs
from playmeter.sources.lake import Lake, MissingTable
from playmeter.sources.tables import DIM_GAMES, FACT_POPULARITY, JOB_RUNS
from playmeter.streaming.live_tables import MERGE_FUNCTIONS, read_merged_rows

# These reports are evaluated lazily, so filters on their views are pushed down to the scans.
_TIME_INDEPENDENT_REPORTS = (warehouse.daily_player_stats, warehouse.daily_viewer_stats)
_AS_OF_REPORTS = (
    ingestion.source_health,
    supervision.feed_freshness,
    supervision.collection_completeness,
    supervision.ingest_latency,
    supervision.component_reliability,
    supervision.gold_lag,
    supervision.platform_status,
)


def register_views(spark: SparkSession, data_dir: str, as_of: datetime) -> None:
    """Register a temporary view for every existing table and every report whose inputs exist.

    The views reflect the current table snapshots. Call this again to pick up later writes.
    """
    lake = Lake(spark, data_dir)
    for name, spec in TABLES.items():
        if (table := lake.table(spec)).exists():
            (
                read_merged_rows(lake, spec)
                if spec in MERGE_FUNCTIONS
                else table.read()
            ).createOrReplaceTempView(name)
    read_all_runs(lake).createOrReplaceTempView(JOB_RUNS.name)
    with suppress(MissingTable):
        usable_answers(lake).createOrReplaceTempView("usable_answers")
        rejected_answers(lake).createOrReplaceTempView("rejected_answers")
    with suppress(MissingTable):
        for name in (VIEW_NAME, warehouse.popularity_dashboard_view.__name__):
            publish_popularity_view(
                lake.read(DIM_GAMES), lake.read(FACT_POPULARITY), name
            )
    for reports, options in (
        (_TIME_INDEPENDENT_REPORTS, {}),
        (_AS_OF_REPORTS, {"as_of": as_of}),
    ):
        for report in reports:
            with suppress(MissingTable):
                report(spark, data_dir, **options).createOrReplaceTempView(
                    report.__name__
                )


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, as_of: datetime
) -> DataFrame:
    """Run a Spark SQL statement against the lake tables and dashboard reports."""
    register_views(spark, data_dir, as_of)
    return spark.sql(statement)

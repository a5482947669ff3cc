"""Data quality reports over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmeter.functions.instants import DAY, to_utc_date
from playmeter.plans.quality import cleanup, gates, gold, reconciliation, volumes
from playmeter.plans.warehouse.dimensions import read_stores
from playmeter.settings import AS_OF
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    DIM_GAMES,
    FACT_POPULARITY,
    FACT_PRICES,
    PLAYER_EVENTS,
    VIEWER_EVENTS,
)

_RULE_COLUMNS = ("table_name", "rule", "column_name", "violations", "status")


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the eight warehouse integrity checks, with table row counts."""
    return gates.check_warehouse_integrity(Lake(spark, data_dir))


def promotion_quality_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the six post-promotion checks for the day before ``as_of`` against the current warehouse."""
    lake = Lake(spark, data_dir)
    return gold.run_promotion_checks(
        lake.read(DIM_GAMES),
        lake.read(FACT_POPULARITY),
        lake.read(FACT_PRICES),
        to_utc_date(as_of) - DAY,
    )


def gold_data_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data contract on the star schema and its dashboard view."""
    return gates.check_warehouse_contracts(Lake(spark, data_dir)).select(*_RULE_COLUMNS)


def silver_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each uniqueness, foreign key, range and value constraint on the silver layer and its logs."""
    return gates.check_silver_constraints(Lake(spark, data_dir)).select(*_RULE_COLUMNS)


def gold_violating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned and duplicate keys that cause warehouse checks to fail."""
    lake = Lake(spark, data_dir)
    return reconciliation.find_key_violations(
        lake.read(DIM_GAMES),
        read_stores(lake),
        lake.read(FACT_POPULARITY),
        lake.read(FACT_PRICES),
    )


def gold_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that must be deduplicated or quarantined to satisfy the data contracts."""
    return cleanup.clean_warehouse(Lake(spark, data_dir).branch()).rows


def layer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and date range of every shared table."""
    return volumes.compute_table_volumes(Lake(spark, data_dir))


def gold_silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against the silver events for each day."""
    lake = Lake(spark, data_dir)
    return reconciliation.compute_daily_drift(
        lake.read(PLAYER_EVENTS),
        lake.read(VIEWER_EVENTS),
        lake.read(DIM_GAMES),
        lake.read(FACT_POPULARITY),
    )

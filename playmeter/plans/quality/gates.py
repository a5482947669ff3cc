"""Quality gates: standalone jobs that fail with the name of every violated rule."""

from pyspark.sql import DataFrame

from playmeter.operators.checks import report_to_outcome, run_checks
from playmeter.outcome import Outcome
from playmeter.plans.quality.gold import run_contract_checks, run_integrity_checks
from playmeter.plans.quality.silver import SILVER_CHECKS, SILVER_TABLES
from playmeter.plans.warehouse.dimensions import read_stores
from playmeter.sources.lake import Lake
from playmeter.sources.tables import DIM_GAMES, FACT_POPULARITY, FACT_PRICES


def check_warehouse_integrity(lake: Lake) -> DataFrame:
    """Return the integrity report for the lake's warehouse."""
    return run_integrity_checks(
        lake.read(DIM_GAMES), lake.read(FACT_POPULARITY), lake.read(FACT_PRICES)
    )


def check_warehouse_contracts(lake: Lake) -> DataFrame:
    """Return the data contract report for the lake's warehouse."""
    return run_contract_checks(
        lake.read(DIM_GAMES),
        read_stores(lake),
        lake.read(FACT_POPULARITY),
        lake.read(FACT_PRICES),
    )


def check_silver_constraints(lake: Lake) -> DataFrame:
    """Return the constraint report for the silver layer. Tables that do not exist yet have no violations."""
    return run_checks(
        {spec.name: lake.table(spec).read() for spec in SILVER_TABLES}, SILVER_CHECKS
    )


def check_integrity(lake: Lake) -> Outcome:
    """Run the warehouse integrity checks."""
    return report_to_outcome(check_warehouse_integrity(lake))


def check_contracts(lake: Lake) -> Outcome:
    """Evaluate the data contracts of the star schema and its dashboard view."""
    return report_to_outcome(check_warehouse_contracts(lake))


def check_silver(lake: Lake) -> Outcome:
    """Check the constraints on the raw archive, silver layer, game tiers, job runs and alert log."""
    return report_to_outcome(check_silver_constraints(lake))

"""Data volume metrics for each layer, giving early warning of empty or stale tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.operators.keys import union_by_name
from playmeter.plans.warehouse.dimensions import read_stores
from playmeter.sources import tables
from playmeter.sources.journal import read_all_runs
from playmeter.sources.lake import Lake
from playmeter.sources.tables import TableSpec

TABLE_LAYERS = {
    tables.PANEL_FILES: "raw",
    tables.API_CALLS: "raw",
    tables.TOPIC_MESSAGES: "raw",
    tables.RAW_ARCHIVE: "bronze",
    tables.GAME_MAPPING: "silver",
    tables.PLAYER_EVENTS: "silver",
    tables.VIEWER_EVENTS: "silver",
    tables.PRICE_SNAPSHOTS: "silver",
    tables.DIM_GAMES: "gold",
    tables.DIM_STORES: "gold",
    tables.FACT_POPULARITY: "gold",
    tables.FACT_PRICES: "gold",
    tables.JOB_RUNS: "operations",
    tables.ALERTS: "operations",
}


def compute_table_volumes(lake: Lake) -> DataFrame:
    """Return each table's row count and, for dated tables, the first and last UTC day.

    Missing tables count as empty. Job runs include those that are still in the journal.
    """
    table_dfs = {spec: lake.table(spec).read() for spec in TABLE_LAYERS}
    table_dfs |= {
        tables.DIM_STORES: read_stores(lake),
        tables.JOB_RUNS: read_all_runs(lake),
    }

    def compute_volume(spec: TableSpec, df: DataFrame) -> DataFrame:
        day = spec.day if spec.dated_by else F.lit(None).cast("date")
        stats = df.agg(
            F.lit(TABLE_LAYERS[spec]),
            F.lit(spec.name),
            F.count("*"),
            F.min(day),
            F.max(day),
        )
        return stats.toDF("layer", "table_name", "table_rows", "first_day", "last_day")

    return union_by_name(compute_volume(spec, df) for spec, df in table_dfs.items())

"""Recompute readings and prices from raw responses and repair discrepancies in the silver layer."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.operators.keys import first_per_key, union_by_name
from playmeter.operators.upsert import assign_from_source, upsert
from playmeter.outcome import Outcome
from playmeter.plans.ingestion.archive import read_incoming_calls
from playmeter.plans.ingestion.readings import (
    to_silver_rows,
    is_storable,
    title_offers,
    title_players,
    title_viewers,
)
from playmeter.session import run_in_parallel
from playmeter.sources.answers import PLAYERS, PRICES, VIEWERS
from playmeter.sources.lake import Lake, WriteResult
from playmeter.sources.sinks import collect_partition_days, write_upsert_result
from playmeter.sources.tables import (
    API_CALLS,
    GAME_MAPPING,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    READING_KEY,
    VIEWER_EVENTS,
    TableSpec,
)


@dataclass(frozen=True)
class RepairSpec:
    """Configuration for recomputing a silver table from its source.

    Only the first of ``columns`` is compared, but a repair updates all of them.
    """

    source: str
    table: TableSpec
    readings: Callable[[DataFrame, DataFrame], DataFrame]
    storable: Callable[[], Column]
    columns: tuple[str, ...]


REPAIR_SPECS = (
    RepairSpec(
        PLAYERS,
        PLAYER_EVENTS,
        title_players,
        lambda: is_storable("player_count"),
        ("player_count",),
    ),
    RepairSpec(
        VIEWERS,
        VIEWER_EVENTS,
        title_viewers,
        lambda: is_storable("viewer_count"),
        ("viewer_count", "stream_count", "twitch_game_id"),
    ),
    RepairSpec(
        PRICES,
        PRICE_SNAPSHOTS,
        title_offers,
        lambda: F.isnotnull("price_final") & F.col("discount_percent").between(0, 100),
        ("price_final", "price_initial", "discount_percent", "currency"),
    ),
)

_COMPARISON_SCHEMA = """source string, steam_appid bigint, collected_at timestamp, recomputed decimal(22,2),
    stored decimal(22,2), outcome string"""


def compare(
    derivation: RepairSpec, calls: DataFrame, mapping: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compare each recomputed reading with its stored value and record the result in ``outcome``."""
    value_col = derivation.columns[0]
    readings = derivation.readings(calls, mapping).filter(derivation.storable())
    recomputed = first_per_key(
        readings.select(*READING_KEY, "call_id", *derivation.columns),
        READING_KEY,
        ["call_id"],
    )
    stored_values = stored.groupBy(*READING_KEY).agg(F.min(value_col).alias("stored"))
    outcome = (
        F.when(F.isnull("stored"), "missing")
        .when(F.col("stored") == F.col(value_col), "match")
        .otherwise("differs")
    )
    return recomputed.join(stored_values, list(READING_KEY), "left").withColumns(
        {
            "source": F.lit(derivation.source),
            "recomputed": F.col(value_col),
            "outcome": outcome,
        }
    )


def repair_silver(
    lake: Lake,
    as_of: datetime,
    since: datetime | None = None,
    table: TableSpec = API_CALLS,
) -> Outcome:
    """Insert missing readings, update mismatched ones and return the comparison rows.

    Responses are read from ``table``, which is either the API call landing table or the raw archive.
    Stored rows with no matching response are left unchanged, since the response may have expired.
    """
    calls_by_spec = {
        spec: read_incoming_calls(lake, [spec.source], since, table)
        for spec in REPAIR_SPECS
    }
    comparisons = run_in_parallel(
        lake.spark,
        *(
            partial(_repair_table, lake, spec, calls_by_spec[spec], as_of)
            for spec in REPAIR_SPECS
        ),
    )
    rows = union_by_name(comparison.read() for comparison in comparisons)
    counts = {
        name: sum(comparison.metrics[name] for comparison in comparisons)
        for name in ("rows", "missing", "differs")
    }
    return Outcome(
        rows.select("source", *READING_KEY, "recomputed", "stored", "outcome"), counts
    )


def _repair_table(
    lake: Lake, derivation: RepairSpec, calls: DataFrame, as_of: datetime
) -> WriteResult:
    """Write one table's comparison, then rewrite only the daily partitions with discrepancies."""
    table = lake.table(derivation.table)
    comparison = lake.table(
        TableSpec(f"{derivation.table.name}_comparison", _COMPARISON_SCHEMA)
    ).replace(
        compare(
            derivation,
            calls,
            lake.read(GAME_MAPPING),
            table.read(collect_partition_days(calls, API_CALLS)),
        ),
        missing=F.count_if(F.col("outcome") == "missing"),
        differs=F.count_if(F.col("outcome") == "differs"),
    )
    discrepancies = comparison.read().filter("outcome != 'match'")
    if days := collect_partition_days(discrepancies, derivation.table):
        corrections = to_silver_rows(discrepancies, derivation.table, as_of)
        write_upsert_result(
            table,
            upsert(
                table.read(days),
                corrections,
                READING_KEY,
                assign_from_source(derivation.columns),
            ),
            days,
        )
    return comparison

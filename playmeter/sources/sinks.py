"""Helpers for the two table load strategies: insert-if-absent (first write wins) and upsert (last write wins)."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName, any_of
from playmeter.functions.instants import (
    DAY,
    EPOCH,
    MICROSECOND,
    to_utc_date,
    timestamp_lit,
    slot_index,
)
from playmeter.operators import lookup
from playmeter.operators.keys import first_per_key
from playmeter.sources.lake import Table, WriteResult
from playmeter.sources.tables import TableSpec


class TimeRange(NamedTuple):
    """The min timestamp, max timestamp and row count of one ``group`` within one UTC day."""

    first: datetime
    last: datetime
    rows: int
    group: tuple


def collect_partition_days(df: DataFrame, spec: TableSpec) -> list[date]:
    """Return the sorted, distinct partition dates of ``df`` under ``spec``. Collects at most one value per day."""
    return sorted(row[0] for row in df.select(spec.day).distinct().collect())


def collect_time_ranges(
    df: DataFrame, timestamp_col: ColumnOrName, *group_cols: ColumnOrName
) -> list[TimeRange]:
    """Collect one time range per calendar day and group. ``group_cols`` must have low cardinality."""
    micros = F.unix_micros(timestamp_col)
    summary_df = df.groupBy(slot_index(timestamp_col, DAY), *group_cols).agg(
        F.min(micros), F.max(micros), F.count("*")
    )
    return [
        TimeRange(
            EPOCH + min_micros * MICROSECOND,
            EPOCH + max_micros * MICROSECOND,
            row_count,
            tuple(group_values),
        )
        for _, *group_values, min_micros, max_micros, row_count in summary_df.collect()
    ]


def read_time_ranges(table: Table, time_ranges: Sequence[TimeRange]) -> DataFrame:
    """Read the rows within ``time_ranges``, pruning partitions and skipping row groups outside them."""
    time_col = F.col(table.spec.dated_by)
    df = table.read({to_utc_date(r.first) for r in time_ranges})
    return df.filter(
        any_of(
            time_col.between(timestamp_lit(r.first), timestamp_lit(r.last))
            for r in time_ranges
        )
    )


def filter_new_rows(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    time_ranges: Sequence[TimeRange] | None = None,
) -> DataFrame:
    """Return the first row of ``df``, by ``order_by``, for each key that is not yet in the table.

    Appending the result is idempotent, even with late or duplicate rows. Only existing keys within
    the time ranges of ``df`` are checked; pass ``time_ranges`` if they are already computed.
    """
    key_cols = list(table.spec.key)
    dated_by = table.spec.dated_by
    deduplicated_df = first_per_key(df, key_cols, order_by)
    if not table.exists():
        return deduplicated_df
    if dated_by:
        time_ranges = (
            collect_time_ranges(df, dated_by) if time_ranges is None else time_ranges
        )
        existing_df = read_time_ranges(table, time_ranges)
        # A small batch can span a whole day. Prefilter with a broadcast semi join to avoid shuffling that partition.
        if sum(r.rows for r in time_ranges) <= lookup.MAX_BROADCAST_ROWS:
            existing_df = existing_df.join(
                F.broadcast(df.select(*key_cols)), key_cols, "left_semi"
            )
    else:
        existing_df = table.read()
    return deduplicated_df.join(
        existing_df.select(*key_cols).distinct(), key_cols, "left_anti"
    )


def write_upsert_result(
    table: Table, merged_df: DataFrame, days: Iterable[date] | None = None
) -> WriteResult:
    """Overwrite the given days, or the whole table, with an ``upsert`` result and count its inserts and updates."""
    metrics = {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated")
    }
    return table.replace(merged_df, days, **metrics)

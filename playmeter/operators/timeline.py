"""Lag/lead lookups and as-of joins that avoid sorting a hot key's entire history in one task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmeter.functions.exact import floor_div
from playmeter.functions.instants import DAY, SECOND, to_micros, slot_index
from playmeter.operators.keys import union_by_name
from playmeter.operators.lookup import broadcast_if_small

# A key with more rows than this is considered hot and is not sorted in a single window partition.
ROWS_PER_WINDOW = 1_000_000

# An as-of join compares an event with at most this many versions of its key in a time bucket, plus the preceding one.
VERSIONS_PER_CELL = 8


def with_neighbour(
    rows: DataFrame,
    key: str,
    instant: str,
    tie_break: str,
    value: Column,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add column ``name`` with the key's previous non-null ``value``, or the next one if ``following`` is set.

    Most keys use one window partition each. Hot keys, detected by row count, are split into time slices.
    """
    key_counts = rows.groupBy(key).count()
    hot_keys = broadcast_if_small(
        key_counts.filter(F.col("count") > ROWS_PER_WINDOW).select(key)
    )
    direction = F.desc if following else F.asc
    neighbour = _nearest(
        value, Window.partitionBy(key).orderBy(direction(instant), direction(tie_break))
    )
    if hot_keys.isEmpty():
        return rows.withColumn(name, neighbour)
    hot_rows = _with_neighbour_by_slices(
        rows.join(hot_keys, key), key, instant, tie_break, value, name, following
    )
    regular_rows = rows.join(hot_keys, key, "left_anti").withColumn(name, neighbour)
    return union_by_name([regular_rows, hot_rows]).select(*rows.columns, name)


def _with_neighbour_by_slices(
    rows: DataFrame,
    key: str,
    instant: str,
    tie_break: str,
    value: Column,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Find each row's neighbour within the same second, falling back to the same day and then to other days.

    A window partition therefore holds one second of a key's rows, one row per second of a day, or one row per day.
    """
    direction, agg_func = (F.desc, F.min_by) if following else (F.asc, F.max_by)

    def get_boundary_value(order_by: Column) -> Column:
        return agg_func("_value", F.when(F.isnotnull("_value"), order_by)).alias(
            "_value"
        )

    def get_nearest(partition_by: list[str], *order_by: str) -> Column:
        return _nearest(
            F.col("_value"),
            Window.partitionBy(*partition_by).orderBy(*map(direction, order_by)),
        )

    day_key = [key, "_day"]
    second_key = [key, "_day", "_second"]
    sliced = rows.withColumns(
        {
            "_day": slot_index(instant, DAY),
            "_second": slot_index(instant, SECOND),
            "_value": value,
        }
    )
    per_second = sliced.groupBy(*second_key).agg(
        get_boundary_value(F.struct(instant, tie_break))
    )
    per_day = (
        per_second.groupBy(*day_key)
        .agg(get_boundary_value(F.col("_second")))
        .select(*day_key, get_nearest([key], "_day").alias("_far"))
    )
    fallbacks = per_second.select(
        *second_key, get_nearest(day_key, "_second").alias("_near")
    ).join(per_day, day_key)
    return (
        sliced.withColumn("_nearest", get_nearest(second_key, instant, tie_break))
        .join(fallbacks, second_key)
        .select(*rows.columns, F.coalesce("_nearest", "_near", "_far").alias(name))
    )


def _nearest(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    instant: str,
    tie_break: str,
    max_age: timedelta,
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time and no older than ``max_age``.

    Unmatched events get nulls. Keys that change only a few times per ``max_age`` are matched by an
    equi-join, so their events are never sorted by time. That join would fan out too much for frequently
    updated keys, so their events and versions are instead unioned and forward-filled in time slices.
    """
    version_counts = versions.groupBy(key, slot_index(instant, max_age)).count()
    hot_keys = broadcast_if_small(
        version_counts.filter(F.col("count") > VERSIONS_PER_CELL).select(key).distinct()
    )
    return union_by_name(
        join_func(
            events.join(hot_keys, key, how),
            versions.join(hot_keys, key, how),
            key,
            instant,
            tie_break,
            max_age,
        )
        for join_func, how in (
            (_join_as_of_by_intervals, "left_anti"),
            (_join_as_of_by_union, "left_semi"),
        )
    ).select(*events.columns, "_version.*")


def _join_as_of_by_intervals(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    instant: str,
    tie_break: str,
    max_age: timedelta,
) -> DataFrame:
    """Convert each version to a validity interval and join on the time buckets it overlaps."""
    micros = F.unix_micros(instant)
    bucket_width = to_micros(max_age)
    replaced_at = F.lead(micros).over(
        Window.partitionBy(key).orderBy(instant, tie_break)
    )
    valid_from = F.col("_first")
    valid_to = F.col("_last")
    intervals = (
        versions.withColumns(
            {"_first": micros, "_last": F.least(replaced_at - 1, micros + bucket_width)}
        )
        .filter(valid_to >= valid_from)
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(
                    floor_div(valid_from, bucket_width),
                    floor_div(valid_to, bucket_width),
                )
            ),
        )
        .select(
            F.col(key).alias("_key"),
            "_cell",
            valid_from,
            valid_to,
            _content(versions, key, instant),
        )
    )
    same_bucket = (F.col(key) == F.col("_key")) & (
        floor_div(micros, bucket_width) == F.col("_cell")
    )
    return events.join(
        intervals, same_bucket & micros.between(valid_from, valid_to), "left"
    ).select(*events.columns, "_version")


def _join_as_of_by_union(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    instant: str,
    tie_break: str,
    max_age: timedelta,
) -> DataFrame:
    """Union events with versions and forward-fill the versions, which sort first when timestamps are equal."""
    micros = F.unix_micros(instant)
    version_struct = F.struct(
        (micros + to_micros(max_age)).alias("last"), _content(versions, key, instant)
    )
    version_rows = versions.select(
        key, instant, F.col(tie_break).alias("_tie"), version_struct.alias("_offer")
    )
    timeline = union_by_name([events, version_rows]).withColumn(
        "_order", F.struct(F.isnull("_offer"), "_tie")
    )
    return (
        _with_neighbour_by_slices(
            timeline, key, instant, "_order", F.col("_offer"), "_latest"
        )
        .filter("_offer IS NULL")
        .select(
            *events.columns,
            F.when(micros <= F.col("_latest.last"), F.col("_latest._version")).alias(
                "_version"
            ),
        )
    )


def _content(versions: DataFrame, key: str, instant: str) -> Column:
    return F.struct(
        *(name for name in versions.columns if name not in (key, instant))
    ).alias("_version")

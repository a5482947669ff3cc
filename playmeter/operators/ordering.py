"""Exact ranks, percentiles and nearest values without sorting a large group in one task.

The operators aggregate rows per value and split the value range into buckets (``_band``) of width
``BAND_WIDTH``. A row's position is the row count of earlier buckets plus its position within its own.
A window partition therefore holds only the distinct values of one bucket (at most the bucket width)
or one row per bucket (at most the range divided by the width), regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmeter.functions.exact import floor_div, truncated_div
from playmeter.operators.keys import union_by_name
from playmeter.sources.files import materialize

BAND_WIDTH = 1 << 18

# Smaller than any decimal(12,2) scaled by 100, so that nulls rank last.
_NULL_SENTINEL = -(10**12)


def with_rank(
    rows: DataFrame, group: Sequence[str], value: str, largest_group: int | None = None
) -> DataFrame:
    """Add each row's ``rank`` in its group by descending ``value``, and the ``group_total``.

    ``value`` is a ``decimal(12,2)`` column. Ties share a rank and leave gaps, nulls rank last,
    and a null group key forms its own group. ``largest_group`` is a known upper bound on the
    rows per group. If it is at most ``BAND_WIDTH``, plain window functions are used instead of buckets.
    """
    if largest_group is None or largest_group > BAND_WIDTH:
        return _rank_by_buckets(materialize(rows), group, value)
    group_window = Window.partitionBy(*group)
    rank = F.rank().over(group_window.orderBy(F.desc_nulls_last(value)))
    return rows.withColumns(
        {"rank": rank.cast("bigint"), "group_total": F.sum(value).over(group_window)}
    )


def rows_at_maximum(rows: DataFrame, column: str, at_most: int) -> DataFrame:
    """Return the rows with the maximum ``column`` value, computing ``rows`` once. ``at_most`` bounds the input row count."""
    if at_most > BAND_WIDTH:
        rows = materialize(rows)
        return rows.filter(F.col(column) == rows.agg(F.max(column)).scalar())
    max_value = F.max(column).over(Window.partitionBy())
    return (
        rows.withColumn("_greatest", max_value)
        .filter(F.col(column) == F.col("_greatest"))
        .drop("_greatest")
    )


def nearest_values(
    queries: DataFrame,
    candidates: DataFrame,
    group: Sequence[str],
    value: str,
    tie_break: str,
    count: int,
) -> DataFrame:
    """Find the ``count`` nearest candidates for each group and ``value`` in ``queries``, as the sorted array ``nearest``.

    ``value`` is a non-null ``decimal(12,2)`` column. Equidistant candidates are ordered by ascending
    ``tie_break``. Each value is compared only with its neighbours in the same bucket and the candidates
    at the boundaries of nearby buckets, never with the whole group.
    """

    def take_nearest(items: Column, target: Column) -> Column:
        keyed = F.transform(
            items,
            lambda item: F.struct(
                F.abs(item[value] - target), item[tie_break], item.alias("item")
            ),
        )
        return F.slice(F.array_distinct(F.sort_array(keyed)["item"]), 1, count)

    row_num = F.row_number().over(Window.partitionBy(*group, value).orderBy(tie_break))
    item_struct = F.struct(
        *(name for name in candidates.columns if name not in group)
    ).alias("_item")
    top_per_value = candidates.select(
        *group, value, item_struct, row_num.alias("_place")
    ).filter(F.col("_place") <= count)
    points = (
        union_by_name(
            [
                top_per_value,
                queries.select(*group, value)
                .distinct()
                .withColumn("_asked", F.lit(True)),
            ]
        )
        .groupBy(*group, value)
        .agg(F.collect_list("_item").alias("_own"), F.bool_or("_asked").alias("_asked"))
        .withColumn("_band", floor_div((F.col(value) * 100).cast("bigint"), BAND_WIDTH))
    )
    bucket_key = [*group, "_band"]
    local_nearest = take_nearest(F.col("_near"), F.col(value)).alias("_own")
    matches = materialize(
        _with_neighbouring_items(points, bucket_key, value, count).select(
            *bucket_key, value, "_asked", local_nearest
        )
    )
    boundaries = matches.groupBy(*bucket_key).agg(
        F.concat(F.min_by("_own", value), F.max_by("_own", value)).alias("_own")
    )
    adjacent = _with_neighbouring_items(boundaries, group, "_band", count).select(
        *bucket_key, F.col("_near").alias("_beyond")
    )
    nearest = take_nearest(F.concat("_own", "_beyond"), F.col(value))
    return (
        matches.filter("_asked")
        .join(adjacent, bucket_key)
        .select(*group, value, nearest.alias("nearest"))
    )


def exact_percentile(
    rows: DataFrame,
    value: str,
    percent: int,
    group: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the linearly interpolated percentile of an integer ``value``, as the decimal column ``percentile``.

    Returns one row per group, or exactly one row if ``group`` is empty. Each row counts ``weight``
    times. The first pass finds the buckets containing the two positions to interpolate between; the
    second reads only their values. Those buckets, at most two per group, are broadcast, so the number
    of groups must be small and independent of data volume.
    """
    bucketed = rows.select(
        *group,
        F.col(value).alias("_value"),
        floor_div(F.col(value), BAND_WIDTH).alias("_band"),
        (F.col(weight) if weight else F.lit(1)).alias("_rows"),
    )
    group_window = Window.partitionBy(*group)
    row_count = F.sum("_rows")
    scaled_position = (row_count.over(group_window) - 1) * percent
    target_buckets = (
        bucketed.groupBy(*group, "_band")
        .agg(row_count.alias("_rows"))
        .withColumns(
            {
                "_before": row_count.over(group_window.orderBy("_band"))
                - F.col("_rows"),
                "_position": truncated_div(scaled_position, 100),
                "_fraction": (scaled_position % 100 / 100).cast("decimal(2,2)"),
            }
        )
        .filter("_before <= _position + 1 AND _before + _rows > _position")
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*group, "_band").orderBy("_value")
    candidates = (
        bucketed.join(F.broadcast(target_buckets), [*group, "_band"])
        .groupBy(*target_buckets.columns, "_value")
        .agg(row_count.alias("_rows"))
        .withColumn(
            "_beyond",
            F.col("_before") + row_count.over(bucket_window) - F.col("_position"),
        )
    )
    lower = F.min(F.when(F.col("_beyond") > 0, F.col("_value")))
    upper = F.coalesce(F.min(F.when(F.col("_beyond") > 1, F.col("_value"))), lower)
    return candidates.groupBy(*group).agg(
        (lower + F.max("_fraction") * (upper - lower)).alias("percentile")
    )


def _with_neighbouring_items(
    points: DataFrame, group: Sequence[str], order_by: str, radius: int
) -> DataFrame:
    """Add ``_near``: the ``_own`` items from at least the nearest ``radius`` non-empty rows on each side."""
    has_items = F.size("_own") > 0
    neighbour_window = (
        Window.partitionBy(*group, has_items)
        .orderBy(order_by)
        .rowsBetween(-radius, radius)
    )
    group_window = Window.partitionBy(*group).orderBy(order_by)
    forward_filled = F.last("_around", ignorenulls=True).over(
        group_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        points.repartition(*group)
        .withColumn(
            "_around",
            F.when(has_items, F.flatten(F.collect_list("_own").over(neighbour_window))),
        )
        .withColumn(
            "_near",
            F.coalesce(
                forward_filled,
                F.first("_around", ignorenulls=True).over(full_window),
                "_own",
            ),
        )
    )


def _rank_by_buckets(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    # Null struct fields compare as equal, which makes the joins below null-safe.
    scored = rows.withColumns(
        {
            "_group": F.struct(*group),
            "_score": F.coalesce(
                (F.col(value) * 100).cast("bigint"), F.lit(_NULL_SENTINEL)
            ),
        }
    )
    score_totals = (
        scored.groupBy("_group", "_score")
        .agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
        .withColumn("_band", floor_div(F.col("_score"), BAND_WIDTH))
    )
    group_window = Window.partitionBy("_group")
    row_count = F.sum("_rows")
    bucket_offsets = (
        score_totals.groupBy("_group", "_band")
        .agg(row_count.alias("_rows"), F.sum("_sum").alias("_sum"))
        .select(
            "_group",
            "_band",
            (
                row_count.over(group_window.orderBy(F.desc("_band"))) - F.col("_rows")
            ).alias("_in_higher_bands"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    bucket_window = Window.partitionBy("_group", "_band").orderBy(F.desc("_score"))
    ranks = (
        score_totals.withColumn(
            "_higher_in_band", row_count.over(bucket_window) - F.col("_rows")
        )
        .join(bucket_offsets, ["_group", "_band"])
        .withColumn("rank", F.col("_in_higher_bands") + F.col("_higher_in_band") + 1)
        .select("_group", "_score", "rank", "group_total")
    )
    return scored.join(ranks, ["_group", "_score"]).drop("_group", "_score")

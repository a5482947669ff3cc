"""Helpers for deduplicating by key and unioning DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window: each task pre-aggregates before the shuffle, so
    even a hot key shuffles only one row per task.
    """
    return _extreme_per_key(F.min_by, df, key, order_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. See ``first_per_key``."""
    return _extreme_per_key(F.max_by, df, key, order_by)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*map(F.max, unioned.columns)).toDF(*unioned.columns)


def _extreme_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen"))
        .select(*key, "_chosen.*")
    )

"""MERGE-style update and upsert operations for plain DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import all_of
from playmeter.operators.keys import union_by_name
from playmeter.operators.lookup import salt_hot_keys, enable_skew_split


def target_col(name: str) -> Column:
    """Reference a target column in an assignment expression."""
    return F.col(f"old.{name}")


def source_col(name: str) -> Column:
    """Reference a source column in an assignment expression."""
    return F.col(f"new.{name}")


def assign_from_source(columns: Iterable[str]) -> dict[str, Column]:
    """Build assignments that copy the given columns from the source row, including nulls."""
    return {name: source_col(name) for name in columns}


def update(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Return the target with ``assignments`` applied to rows that match a source key.

    Adds an ``action`` column set to 'updated' or 'untouched'. Source keys must be unique.
    The target may contain duplicate keys, and hot keys are salted. Null keys never match.
    """
    return _apply_updates(target, enable_skew_split(source), key_cols, assignments)


def prepare_inserts(
    target: DataFrame, source: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Apply ``defaults`` to the source rows, drop columns not in the target, and mark the rows as inserted."""
    extra_cols = set(source.columns) - set(target.columns)
    return (
        source.withColumns(dict(defaults or {}))
        .drop(*extra_cols)
        .withColumn("action", F.lit("inserted"))
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    assignments: Mapping[str, Column],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update matched rows as in ``update`` and insert unmatched source rows with action 'inserted'.

    A left join and an anti-join are used instead of one full outer join because Spark can
    broadcast them and split their skewed partitions, and can do neither for a full outer join.
    """
    # Use the same filtered source in both joins so they can reuse its shuffle and upstream stages.
    source = enable_skew_split(source).filter(all_of(map(F.isnotnull, key_cols)))
    unmatched = source.join(
        target.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    return union_by_name(
        [
            _apply_updates(target, source, key_cols, assignments),
            prepare_inserts(target, unmatched, defaults),
        ]
    )


def _apply_updates(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    is_matched = source_col(key_cols[0]).isNotNull()
    columns = [
        (
            F.when(is_matched, assignments[name])
            .otherwise(target_col(name))
            .alias(name)
            if name in assignments
            else target_col(name)
        )
        for name in target.columns
    ]
    salted_target, replicated_source, salted_key_cols = salt_hot_keys(
        target, source, key_cols
    )
    return (
        salted_target.alias("old")
        .join(
            replicated_source.alias("new"),
            all_of(target_col(name) == source_col(name) for name in salted_key_cols),
            "left",
        )
        .select(
            *columns,
            F.when(is_matched, "updated").otherwise("untouched").alias("action"),
        )
    )

"""Declarative data quality checks, evaluated together.

Each table is scanned once, and all checks share one aggregation. Uniqueness and foreign key checks
pre-aggregate row counts per value before the shuffle, so heavily duplicated values do not cause skew.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import gt, le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import all_of, any_of
from playmeter.operators.keys import union_by_name
from playmeter.outcome import Outcome
from playmeter.sources.inline import materialize_locally

log = logging.getLogger(__name__)

# Optional column holding the number of identical rows that each row represents.
WEIGHT_COLUMN = "stands_for"


@dataclass(frozen=True)
class Check:
    """A data quality rule on columns of a table. This module's factory functions build the common ones.

    ``selects`` takes those columns and returns a row predicate. Matching rows are the violations, unless
    the check searches them for duplicates (``repeats``) or for values missing from the ``parent`` table.
    """

    table: str
    rule: str
    columns: tuple[str, ...]
    selects: Callable[..., Column]
    repeats: bool = False
    parent: str | None = None
    label: str | None = None

    @property
    def name(self) -> str:
        """The name under which the check is reported."""
        return self.label or f"{self.table}.{self.rule}({','.join(self.columns)})"

    @property
    def is_row_level(self) -> bool:
        """Whether each row can be validated independently."""
        return not (self.repeats or self.parent)

    def concerned(self) -> Column:
        """Return the predicate that selects the rows relevant to this check."""
        return self.selects(*map(F.col, self.columns))

    def called(self, label: str) -> "Check":
        """Return a copy of this check with a custom name."""
        return replace(self, label=label)


def not_null(table: str, column: str) -> Check:
    """Build a check that counts rows where the column is null."""
    return Check(table, "not_null", (column,), F.isnull)


def in_range(
    table: str,
    column: str,
    above: int | None = None,
    at_least: int | None = None,
    at_most: int | None = None,
) -> Check:
    """Build a check that counts rows whose non-null value violates any of the given bounds."""

    def is_out_of_range(value: Column) -> Column:
        comparisons = ((le, above), (lt, at_least), (gt, at_most))
        return any_of(
            violates(value, bound)
            for violates, bound in comparisons
            if bound is not None
        )

    return Check(table, "range", (column,), is_out_of_range)


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts rows whose non-null value is not in ``values``."""
    return Check(table, "accepted", (column,), lambda value: ~value.isin(*values))


def unique(table: str, column: str, null_is_a_value: bool = False) -> Check:
    """Build a check that counts values appearing in more than one row."""
    return Check(
        table,
        "unique",
        (column,),
        lambda value: value.isNotNull() | null_is_a_value,
        repeats=True,
    )


def unique_combination(table: str, *columns: str) -> Check:
    """Build a check that counts duplicated composite keys, ignoring keys that contain a null."""
    return Check(
        table,
        "grain",
        columns,
        lambda *values: all_of(map(F.isnotnull, values)),
        repeats=True,
    )


def foreign_key(table: str, column: str, parent: str) -> Check:
    """Build a check that counts rows whose non-null value is missing from the same column of ``parent``."""
    return Check(table, "parent", (column,), F.isnotnull, parent=parent)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``violations``, its ``status`` and its table's row count."""
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("two checks have the same name")
    table_names = dict.fromkeys(
        table for check in checks for table in (check.table, check.parent) if table
    )
    check_rows = union_by_name(
        _explode_by_check(table, tables[table], checks) for table in table_names
    )
    by_value = check_rows.groupBy(
        *(name for name in check_rows.columns if name not in ("_rows", "_parent"))
    )
    # A duplicated value counts as one violation; an orphaned value counts once per row.
    is_unique_check = F.col("_check").isin(
        [check_id for check_id, check in enumerate(checks) if check.repeats]
    )
    violations = F.when(is_unique_check, (F.sum("_rows") > 1).cast("bigint")).when(
        ~F.bool_or("_parent"), F.sum("_rows")
    )
    totals = (
        by_value.agg(violations.alias("found"))
        .groupBy("_check")
        .agg(F.sum("found").alias("found"))
    )
    totals_by_id = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("_check", "found"))).alias("found")
    )

    def get_total(check_id: int) -> Column:
        return F.zeroifnull(F.col("found")[check_id])

    report_rows = (
        F.struct(
            *map(F.lit, (check.name, check.table, check.rule, ",".join(check.columns))),
            get_total(_row_count_check_id(check.table, checks)),
            get_total(check_id),
        )
        for check_id, check in enumerate(checks)
    )
    report_columns = (
        "check_name",
        "table_name",
        "rule",
        "column_name",
        "table_rows",
        "violations",
    )
    return with_status(
        totals_by_id.select(F.inline(F.array(*report_rows))).toDF(*report_columns)
    )


def with_status(report: DataFrame) -> DataFrame:
    """Set ``status`` to 'PASS' where ``violations`` is zero and to 'FAIL' otherwise."""
    return report.withColumn(
        "status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")
    )


def find_violating_values(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """Return the values that violate a uniqueness or foreign key check, each with its ``row_count``."""
    df = tables[check.table]
    columns = list(check.columns)
    value_counts = (
        df.filter(check.concerned())
        .groupBy(*columns)
        .agg(F.sum(_weight(df)).alias("row_count"))
    )
    if check.repeats:
        return value_counts.filter("row_count > 1")
    return value_counts.join(
        tables[check.parent].select(*columns).distinct(), columns, "left_anti"
    )


def get_failed_checks(report: DataFrame, failed: str = "status = 'FAIL'") -> list[str]:
    """Log and return the sorted names of the failed checks in a report."""
    names = sorted(row.check_name for row in report.filter(failed).collect())
    if names:
        log.warning("failed checks: %s", ", ".join(names))
    return names


def report_to_outcome(report: DataFrame, failed: str = "status = 'FAIL'") -> Outcome:
    """Convert a report to a job outcome that lists the failed checks as its failures."""
    local_report = materialize_locally(report)
    return Outcome(local_report, failures=get_failed_checks(local_report, failed))


def _weight(df: DataFrame) -> Column:
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


def _row_count_check_id(table: str, checks: Sequence[Check]) -> int:
    """Return the synthetic check id for a table's row count. It is negative to avoid colliding with real ids."""
    return -1 - [
        name for check in checks for name in (check.table, check.parent)
    ].index(table)


def _explode_by_check(table: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Emit each row once per relevant check, as the checked or parent table, with the values that check compares."""
    table_checks = {
        check_id: check for check_id, check in enumerate(checks) if check.table == table
    }
    parent_checks = {
        check_id: check
        for check_id, check in enumerate(checks)
        if check.parent == table
    }
    if table_checks.keys() & parent_checks.keys():
        raise ValueError(
            f"to be its own parent, {table} must also be given under a second name"
        )
    ids_by_column = defaultdict(list)
    for check_id, check in (table_checks | parent_checks).items():
        for column in () if check.is_row_level else check.columns:
            ids_by_column[column].append(check_id)
    id_col = F.col("_check")
    unfiltered_ids = [_row_count_check_id(table, checks), *parent_checks]
    return (
        df.withColumn("_check", F.explode(F.lit([*unfiltered_ids, *table_checks])))
        .filter(
            any_of(
                [
                    id_col.isin(unfiltered_ids),
                    *(
                        (id_col == i) & check.concerned()
                        for i, check in table_checks.items()
                    ),
                ]
            )
        )
        .select(
            id_col,
            _weight(df).alias("_rows"),
            id_col.isin(list(parent_checks)).alias("_parent"),
            *(
                F.when(id_col.isin(check_ids), F.col(column)).alias(column)
                for column, check_ids in ids_by_column.items()
            ),
        )
    )

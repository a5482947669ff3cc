"""Helpers for building column expressions from a variable number of declared rules."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree that scales to thousands of them."""
    condition_list = list(conditions)
    if len(condition_list) <= 1:
        return condition_list[0] if condition_list else F.lit(False)
    mid = len(condition_list) // 2
    return any_of(condition_list[:mid]) | any_of(condition_list[mid:])


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label, in mapping order, whose condition is true."""
    return _case_when(
        (condition, label) for label, condition in conditions.items()
    ).otherwise(otherwise)


def map_values(column_name: str, mapping: Mapping[str, object]) -> Column:
    """Map a column's values to the columns or literals in ``mapping``. Unmapped values become null."""
    column = F.col(column_name)
    return (
        _case_when((column == value, result) for value, result in mapping.items())
        if mapping
        else F.lit(None)
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator so predicate pushdown does not copy its expression into each later filter."""
    return F.explode(F.array(column))


def _case_when(branches: Iterable[tuple[Column, object]]) -> Column:
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))

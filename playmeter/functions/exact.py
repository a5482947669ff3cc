"""Exact arithmetic whose results do not depend on partitioning.

Sums stay integers or decimals and are divided once, in decimal arithmetic. A floating-point mean
could fall on either side of a rounding tie depending on summation order.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName

MEASURE_TYPE = "decimal(12,2)"
_OPERAND_TYPE = "decimal(24,2)"


def truncated_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative dividends."""
    return truncated_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def decimal_div(
    dividend: Column, divisor: Column | int, result_type: str = MEASURE_TYPE
) -> Column:
    """Return the quotient as decimal ``result_type``, rounding half away from zero; null for a zero divisor."""
    return F.try_divide(
        dividend.cast(_OPERAND_TYPE), F.lit(divisor).cast(_OPERAND_TYPE)
    ).cast(result_type)


def percent(part: Column, total: Column, result_type: str = "decimal(14,1)") -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return decimal_div(part * 100, total, result_type)


def mean(column: ColumnOrName) -> Column:
    """Aggregate non-null values into their mean, rounded to two decimal places."""
    return decimal_div(F.sum(column), F.count(column))


def mean_over(column: ColumnOrName, window: WindowSpec) -> Column:
    """Compute ``mean`` over a window."""
    return decimal_div(F.sum(column).over(window), F.count(column).over(window))


def wide_sum(column: Column) -> Column:
    """Sum integers as decimals to avoid 64-bit overflow, e.g. for microseconds over many rows."""
    return F.sum(column.cast("decimal(19,0)"))

"""Evaluate metrics at every tick of a fixed-interval schedule in one pass over the data.

Rows are first aggregated into changes per tick. The unpartitioned windows below therefore hold
one row per tick, so their size depends on the schedule length rather than on data volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName
from playmeter.functions.instants import EPOCH, ceil_slot_index, slot_start
from playmeter.operators.keys import union_by_name


@dataclass(frozen=True)
class Schedule:
    """Ticks at each multiple of ``step`` from ``start`` to ``end`` inclusive, indexed from the epoch."""

    start: datetime
    end: datetime
    step: timedelta

    @property
    def first(self) -> int:
        """The index of the first tick."""
        return -((EPOCH - self.start) // self.step)

    @property
    def last(self) -> int:
        """The index of the last tick."""
        return (self.end - EPOCH) // self.step

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``tick``."""
        return spark.range(self.first, self.last + 1, numPartitions=1).toDF("tick")

    def tick_from(self, timestamp: ColumnOrName) -> Column:
        """Return the index of the first tick at or after a timestamp."""
        return ceil_slot_index(timestamp, self.step)

    def instant(self, tick_col: str = "tick") -> Column:
        """Convert the tick index in ``tick_col`` to a timestamp."""
        return slot_start(F.col(tick_col), self.step)


def accumulate_by_tick(
    changes: DataFrame, schedule: Schedule, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Compute the running aggregate of ``value`` at every tick, using ``F.sum`` or ``F.max``.

    ``changes`` has the columns ``tick`` and ``value``. The result is null before the first change.
    """
    clamped = changes.filter(F.col("tick") <= schedule.last).withColumn(
        "tick", F.greatest("tick", F.lit(schedule.first))
    )
    return (
        union_by_name([clamped, schedule.ticks(changes.sparkSession)])
        .groupBy("tick")
        .agg(agg_func("value").alias("value"))
        .withColumn("value", agg_func("value").over(Window.orderBy("tick")))
    )


def count_spans(
    spans: DataFrame, schedule: Schedule, weight: str | None = None
) -> DataFrame:
    """Compute ``value`` per tick: the count or total ``weight`` of spans with ``from_tick <= tick < until_tick``."""
    delta = F.col(weight) if weight else F.lit(1)
    changes = spans.filter("from_tick < until_tick").select(
        F.stack(F.lit(2), "from_tick", delta, "until_tick", -delta).alias(
            "tick", "value"
        )
    )
    return accumulate_by_tick(changes, schedule, F.sum).fillna(0, "value")


def count_covered_keys(spans: DataFrame, key: str, schedule: Schedule) -> DataFrame:
    """Compute ``value`` per tick: the exact number of distinct keys with a span covering that tick.

    Each key's spans are trimmed to remove overlaps, so counting spans is equivalent to counting
    keys. A key's window partition holds at most one span per tick.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("from_tick")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_spans = (
        spans.filter("from_tick < until_tick")
        .groupBy(key, "from_tick")
        .agg(F.max("until_tick").alias("until_tick"))
        .withColumn(
            "from_tick",
            F.greatest("from_tick", F.max("until_tick").over(preceding_window)),
        )
    )
    return count_spans(disjoint_spans, schedule)


def find_firing_intervals(
    evaluations: DataFrame, schedule: Schedule, group: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run of consecutive ticks where ``fired`` is true (gaps and islands).

    ``evaluations`` holds ``tick``, ``fired`` and ``value`` for every tick and group. Each interval has
    its ``opened_tick``, ``opening_value``, number of ``evaluations`` and ``resolved_tick``, which is
    null if it was still firing when the schedule ended.
    """
    last_firing_tick = F.max("tick")
    return (
        evaluations.filter("fired")
        .withColumn(
            "_spell",
            F.col("tick")
            - F.row_number().over(Window.partitionBy(*group).orderBy("tick")),
        )
        .groupBy(*group, "_spell")
        .agg(
            F.min("tick").alias("opened_tick"),
            F.when(last_firing_tick < schedule.last, last_firing_tick + 1).alias(
                "resolved_tick"
            ),
            F.min_by("value", "tick").alias("opening_value"),
            F.count("*").alias("evaluations"),
        )
        .drop("_spell")
    )

"""A data lake of versioned Parquet tables backed by immutable files.

``<lake>/<name>.parquet``, if present, is a table's imported initial snapshot. Writes go to
``<lake>/<name>/``. A *branch* reads its parent's tables but isolates its own writes, so a
job can be tested on real data of any size without copying it.
"""

import logging
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmeter.functions.instants import in_dates, to_utc_date, in_date_range
from playmeter.outcome import JobError
from playmeter.sources.files import Folder, create_scratch_folder
from playmeter.sources.inline import create_local_df
from playmeter.sources.tables import TableSpec
from playmeter.sources.versions import (
    DAY_PARTITION_COLUMN,
    IMPORT_SUFFIX,
    Segment,
    Version,
    day_in,
    matches_partitions,
)

log = logging.getLogger(__name__)

_PUBLISH_LOCK = threading.Lock()


class MissingTable(JobError):
    """A required table has been neither imported nor written."""


class ConcurrentWriteError(JobError):
    """Another writer changed the rows that a job was about to replace. Retry the job."""


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a named stream. Each batch is committed to a table at most once."""

    stream: str
    number: int


@dataclass(frozen=True)
class WriteResult:
    """Result of a table write. ``metrics`` are collected during the write and include the ``rows`` count."""

    spark: SparkSession
    segment: Segment
    schema: StructType
    metrics: Mapping[str, Any]

    def read(self) -> DataFrame:
        """Read back the written rows, including any audit columns outside the table schema."""
        return _read_parquet(self.spark, self.schema, self.segment.paths())


class Lake:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, parent: "Lake | None" = None):
        self.spark = spark
        self.root = Folder(spark, str(root)).qualified()
        self.parent = parent

    def branch(self, root: str | None = None) -> "Lake":
        """Create a branch that inherits this lake's tables and writes to ``root`` or a scratch folder."""
        return Lake(self.spark, root or create_scratch_folder(self.spark), parent=self)

    def table(self, spec: TableSpec) -> "Table":
        """Open a table at its latest version."""
        return Table(self, spec)

    def required(self, spec: TableSpec) -> "Table":
        """Open an input table, raising ``MissingTable`` if it does not exist."""
        table = self.table(spec)
        if not table.exists():
            raise MissingTable(f"{spec.name} is not in {self.root}")
        return table

    def read(self, spec: TableSpec, days: Iterable[date] | None = None) -> DataFrame:
        """Read a required table, optionally filtered to the given days."""
        return self.required(spec).read(days)

    def read_recent(self, spec: TableSpec, since: datetime) -> DataFrame:
        """Read a required table from ``since`` onward, always including its latest day. May return older rows."""
        return self.required(spec).read_recent(since)


class Table:
    """A table snapshot taken when the table is opened and updated by writes through this instance."""

    def __init__(self, lake: Lake, spec: TableSpec):
        self.lake, self.spec = lake, spec
        self._versions = Folder(lake.spark, f"{lake.root}/{spec.name}/versions")
        self.version = self._newest_version()

    def exists(self) -> bool:
        """Return whether the table has been imported or written, even if it is empty."""
        return bool(self.version.number or self.version.segments)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the given UTC days. A table that does not exist yet reads as empty."""
        if days is None:
            return self._read(self.version.segments)
        days = sorted(days)
        return self._read(self.version.segments, _to_partition_names(days)).filter(
            self._on_days(days)
        )

    def read_recent(self, since: datetime) -> DataFrame:
        """Read from ``since`` onward, always including the latest day.

        Older partitions are pruned, but no row filter is applied, so older rows may be returned.
        """
        stored_days = {
            day_in(partition)
            for segment in self.version.segments
            for partition in segment.days or ()
        }
        start_day = min(to_utc_date(since).isoformat(), max(stored_days, default=""))
        return self._read(
            self.version.segments, {day for day in stored_days if day >= start_day}
        )

    def added_since(self, snapshot: "Table") -> DataFrame:
        """Return the rows written since an earlier ``snapshot`` of the same table."""
        known_paths = {segment.path for segment in snapshot.version.segments}
        return self._read(
            [s for s in self.version.segments if s.path not in known_paths]
        )

    def unused_folders(self) -> list[str]:
        """List folders from replaced or uncommitted writes that this version does not reference."""
        data_dir = f"{self.lake.root}/{self.spec.name}/data"
        referenced = {
            *self.version.paths(),
            *(
                path
                for _, segment in self.version.batches.values()
                for path in segment.paths()
            ),
        }
        unused = []
        for segment_dir in (
            f"{data_dir}/{name}" for name in Folder(self.lake.spark, data_dir).names()
        ):
            if segment_dir not in referenced:
                child_paths = {
                    f"{segment_dir}/{name}"
                    for name in Folder(self.lake.spark, segment_dir).names()
                }
                unused += (
                    sorted(child_paths - referenced)
                    if child_paths & referenced
                    else [segment_dir]
                )
        return unused

    def last_batch(self, stream: str) -> int:
        """Return the last batch ID that a stream committed to this table, or -1 if there is none."""
        return self.version.batches.get(stream, (-1, None))[0]

    def has_taken(self, batch: MicroBatch) -> bool:
        """Return whether this batch is already committed, in which case replaying it is a no-op."""
        last_batch_id = self.last_batch(batch.stream)
        if batch.number < last_batch_id:
            raise JobError(
                f"{self.spec.name} is ahead of the saved position of {batch.stream}"
            )
        return batch.number == last_batch_id

    def append(
        self, rows: DataFrame, batch: MicroBatch | None = None, **metrics: Column
    ) -> WriteResult:
        """Append rows. ``metrics`` are aggregate expressions evaluated during the write."""
        return self._write(rows, frozenset(), batch, metrics)

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] | None = None,
        batch: MicroBatch | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Atomically overwrite the given days, or the whole table, with ``rows``."""
        return self._write(
            rows, None if days is None else _to_partition_names(days), batch, metrics
        )

    def remove(self, condition: Column) -> set[str]:
        """Delete matching rows from a date-partitioned table, rewriting only the affected partitions.

        Returns the affected days.
        """
        partition_col = self.spec.folder.cast("string")
        if partitions := {
            name
            for (name,) in self.read()
            .filter(condition)
            .select(partition_col)
            .distinct()
            .collect()
        }:
            self._write(
                self._read(self.version.segments, partitions).filter(
                    partition_col.isin(partitions) & ~condition
                ),
                partitions,
                None,
                {},
            )
        return set(map(day_in, partitions))

    def _newest_version(self) -> Version:
        if version_file := self._versions.last_name("[0-9]*.json"):
            return Version.from_json(
                self._versions.read_text(version_file), self.lake.root
            )
        import_path = f"{self.lake.root}/{self.spec.name}{IMPORT_SUFFIX}"
        if Folder(self.lake.spark, import_path).exists():
            return Version(segments=[Segment(import_path)])
        if self.lake.parent:
            parent_version = self.lake.parent.table(self.spec).version
            return Version(parent_version.number, parent_version.segments)
        return Version()

    def _read(
        self, segments: list[Segment], days: Collection[str] | None = None
    ) -> DataFrame:
        dfs = [
            self._read_imported(segment) for segment in segments if segment.is_imported
        ]
        written_paths = [
            path
            for segment in segments
            if not segment.is_imported
            for path in segment.paths(days)
        ]
        if written_paths or not dfs:
            dfs.append(_read_parquet(self.lake.spark, self.spec.schema, written_paths))
        return reduce(DataFrame.union, dfs)

    def _read_imported(self, segment: Segment) -> DataFrame:
        schema = self.spec.schema
        # Restore the schema's column order, since Spark puts partition columns last.
        df = _read_parquet(self.lake.spark, schema, segment.paths()).to(schema)
        if subpartitions := [
            name for name in segment.hidden_days if name != day_in(name)
        ]:
            df = df.filter(~self.spec.folder.isin(subpartitions))
        if days := [
            date.fromisoformat(name)
            for name in segment.hidden_days
            if name not in subpartitions
        ]:
            df = df.filter(~in_dates(self.spec.day, days))
        return df

    def _on_days(self, days: list[date]) -> Column:
        """Build a filter for sorted ``days``, adding a timestamp range for Parquet predicate pushdown."""
        date_col = F.col(self.spec.dated_by)
        if not days or not self.spec.has_instants:
            return date_col.isin(days)
        return in_date_range(date_col, days[0], days[-1]) & in_dates(
            self.spec.day, days
        )

    def _write(
        self,
        rows: DataFrame,
        replaced_partitions: Collection[str] | None,
        batch: MicroBatch | None,
        metrics: dict[str, Column],
    ) -> WriteResult:
        rows = _conform_to_schema(rows, self.spec.schema)
        metrics = {"rows": F.count("*"), **metrics}
        if batch and self.has_taken(batch):
            _, segment = self.version.batches[batch.stream]
            committed_rows = _read_parquet(
                self.lake.spark, rows.schema, segment.paths()
            )
            metric_values = (
                committed_rows.agg(*_alias_columns(metrics)).first().asDict()
            )
            return WriteResult(self.lake.spark, segment, rows.schema, metric_values)
        result = self._store(rows, metrics)
        if replaced_partitions and (
            unexpected_days := [
                day
                for day in result.segment.days
                if not matches_partitions(day, replaced_partitions)
            ]
        ):
            raise ValueError(
                f"rows of {sorted(unexpected_days)} were given to replace other days of {self.spec.name}"
            )
        self._publish(result.segment, replaced_partitions, batch)
        log.info(
            "%s is at version %d after writing %s",
            self.spec.name,
            self.version.number,
            result.metrics,
        )
        return result

    def _store(self, rows: DataFrame, metrics: dict[str, Column]) -> WriteResult:
        folder = Folder(
            self.lake.spark,
            f"{self.lake.root}/{self.spec.name}/data/{uuid.uuid4().hex}",
        )
        partition_cols = [DAY_PARTITION_COLUMN] if self.spec.dated_by else []
        output = rows.withColumns({name: self.spec.folder for name in partition_cols})
        if not self.spec.bulky:
            # Unlike repartition, rebalance splits a skewed day partition across multiple tasks.
            output = output.hint("rebalance", *partition_cols)
        observation = Observation()
        output = output.observe(observation, *_alias_columns(metrics))
        if partition_cols and not self.spec.bulky:
            output = output.sortWithinPartitions(*partition_cols, *self.spec.key)
        output.write.partitionBy(*partition_cols).parquet(folder.path)
        days = (
            [name.removeprefix(f"{DAY_PARTITION_COLUMN}=") for name in folder.names()]
            if partition_cols
            else None
        )
        return WriteResult(
            self.lake.spark, Segment(folder.path, days), rows.schema, observation.get
        )

    def _publish(
        self,
        new_segment: Segment,
        replaced_partitions: Collection[str] | None,
        batch: MicroBatch | None,
    ) -> None:
        with _PUBLISH_LOCK:
            latest = self._newest_version()
            if (
                latest.paths(replaced_partitions)
                != self.version.paths(replaced_partitions)
                and replaced_partitions != frozenset()
            ):
                raise ConcurrentWriteError(
                    f"{self.spec.name} changed while it was being rewritten"
                )
            retained_segments = (
                []
                if replaced_partitions is None
                else [s.without(replaced_partitions) for s in latest.segments]
            )
            version = Version(
                latest.number + 1,
                [
                    segment
                    for segment in (*retained_segments, new_segment)
                    if segment.paths()
                ],
                (
                    {**latest.batches, batch.stream: (batch.number, new_segment)}
                    if batch
                    else latest.batches
                ),
            )
            self._versions.publish_text(
                f"{version.number:012d}.json", version.to_json(self.lake.root)
            )
            self.version = version


def _conform_to_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``target_schema``, keeping any audit columns at the end."""
    input_schema = rows.schema
    columns = [
        (
            field.name
            if input_schema[field.name].dataType == field.dataType
            else F.col(field.name).cast(field.dataType)
        )
        for field in target_schema
    ]
    return rows.select(
        *columns,
        *(name for name in input_schema.names if name not in target_schema.names),
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _to_partition_names(days: Iterable[date]) -> frozenset[str]:
    return frozenset(day.isoformat() for day in days)


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )

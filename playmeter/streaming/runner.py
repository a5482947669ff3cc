"""Run streaming queries from a checkpoint and write their micro-batches to a table exactly once."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from playmeter.operators.keys import union_by_name
from playmeter.sources.files import Folder
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.tables import TableSpec

PROGRESS_POLL_SECONDS = 10

# Compact the partial aggregates of a day, or of an undated table, once they span this many writes.
WRITES_BEFORE_FOLDING = 200

BatchHandler = Callable[[DataFrame, MicroBatch], object]


class RunningStream:
    """A streaming query that passes each micro-batch to ``handler`` before committing it to the checkpoint.

    ``every`` sets the trigger interval; without it, the query processes all available data and stops.
    After a crash, the last batch is retried with the same ``MicroBatch``, so tables can detect the duplicate.
    ``position`` is the checkpoint name and ``mode`` is Spark's output mode.
    """

    def __init__(
        self,
        lake: Lake,
        position: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        every: timedelta | None = None,
        mode: str = "append",
    ):
        self._error: Exception | None = None
        checkpoint_id = f"{position}/{_get_checkpoint_generation(lake, position)}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df, MicroBatch(checkpoint_id, batch_id))
            except Exception as error:
                self._error = error
                raise

        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        self.query: StreamingQuery = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", f"{lake.root}/positions/{checkpoint_id}")
            .foreachBatch(process_batch)
            .start()
        )

    def wait(self, seconds: int | None = None) -> bool:
        """Block until termination or timeout and return whether the query terminated. Raise the cause if it failed."""
        try:
            return self.query.awaitTermination(seconds) is not False
        except StreamingQueryException as query_error:
            raise (self._error or query_error) from None

    def progress(self) -> Iterator[StreamingQueryProgress]:
        """Yield Spark's progress report for each completed batch until the query terminates."""
        last_batch_id, terminated = -1, False
        while not terminated:
            terminated = self.wait(PROGRESS_POLL_SECONDS)
            for report in self.query.recentProgress:
                if report.batchId > last_batch_id and "addBatch" in report.durationMs:
                    last_batch_id = report.batchId
                    yield report


def wait_for_all(streams: Sequence[RunningStream]) -> None:
    """Block until all streams terminate. If one fails, stop the others and raise its error."""
    try:
        active_streams = list(streams)
        while active_streams:
            active_streams = [
                stream for stream in active_streams if not stream.wait(seconds=1)
            ]
    finally:
        for stream in streams:
            stream.query.stop()


def reset_checkpoint(lake: Lake, position: str) -> None:
    """Create a new checkpoint generation so the next run starts from the beginning. The old one is retained."""
    Folder(
        lake.spark,
        f"{lake.root}/positions/{position}/{_get_checkpoint_generation(lake, position) + 1}",
    ).make()


def make_merge_handler(
    lake: Lake, spec: TableSpec, merge_fn: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    """Return a handler that overwrites the table with ``merge_fn`` applied to the stored and batch rows.

    The batch must match the table schema. Each batch rewrites the whole table, so use this only for
    tables whose size is bounded by the time range covered. Otherwise use ``make_append_handler``.
    """

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = lake.table(spec)
        table.replace(merge_fn(union_by_name([batch_df, table.read()])), batch=batch)

    return merge_batch


def make_append_handler(
    lake: Lake, spec: TableSpec, merge_fn: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    """Return a handler that applies ``merge_fn`` to each batch and appends one partial aggregate per key.

    Readers apply ``merge_fn`` to the table, so its result must be the same whether or not some input was
    pre-aggregated. This also allows periodic compaction of the partial aggregates, which keeps reads cheap.
    """

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = lake.table(spec)
        table.append(merge_fn(batch_df), batch)
        writes_per_day = Counter(
            day for segment in table.version.segments for day in segment.days or [None]
        )
        if days_to_compact := [
            day
            for day, count in writes_per_day.items()
            if count >= WRITES_BEFORE_FOLDING
        ]:
            days = (
                list(map(date.fromisoformat, days_to_compact))
                if spec.dated_by
                else None
            )
            table.replace(merge_fn(table.read(days)), days)

    return append_batch


def _get_checkpoint_generation(lake: Lake, position: str) -> int:
    return max(
        map(int, Folder(lake.spark, f"{lake.root}/positions/{position}").names()),
        default=0,
    )

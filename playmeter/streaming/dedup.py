"""Streaming deduplication of player messages with bounded state.

Unlike the consumer, this never reads the target table: keys stay in state for ``STATE_RETENTION`` of event
time. The trade-off is that messages published at least that long after collection are dropped. Lateness depends
only on a message's own two timestamps, so the same keys are retained regardless of batch boundaries.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR, to_micros, micros_between
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.messages import PLAYER_TOPIC, decode, is_in_topics
from playmeter.sources.tables import READING_KEY, TableSpec
from playmeter.streaming.runner import RunningStream

log = logging.getLogger(__name__)

STATE_RETENTION = 24 * HOUR

DISTINCT_READINGS = TableSpec(
    "distinct_readings",
    "steam_appid bigint, collected_at timestamp, player_count int",
    READING_KEY,
    "collected_at",
)


def distinct_readings(messages: DataFrame) -> DataFrame:
    """Return the stream of valid player readings, deduplicated by title and timestamp.

    Readings timestamped after their publish time are filtered out, since they would advance the watermark
    and cause on-time readings to be dropped. Rows are deduplicated per input partition first, so that
    a heavily duplicated key does not skew the load onto a single task.
    """
    players_df = decode(messages.filter(is_in_topics(PLAYER_TOPIC)))
    is_too_late = micros_between("collected_at", "published_at") >= to_micros(
        STATE_RETENTION
    )
    return (
        players_df.filter("reason IS NULL AND collected_at <= published_at")
        .observe("lateness", F.count_if(is_too_late).alias("too_late"))
        .filter(~is_too_late)
        .select(
            *DISTINCT_READINGS.schema.names, F.spark_partition_id().alias("input_task")
        )
        .withWatermark("collected_at", f"{STATE_RETENTION.total_seconds()} seconds")
        .dropDuplicates([*READING_KEY, "input_task"])
        .drop("input_task")
        .dropDuplicates(list(READING_KEY))
    )


def keep_distinct_readings(
    lake: Lake, messages: DataFrame, every: timedelta | None = None
) -> int:
    """Append deduplicated readings to ``distinct_readings`` and return the number of late messages dropped."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = lake.table(DISTINCT_READINGS)
        if table.has_taken(batch):
            # An already committed batch must still be evaluated so that the state store records its keys.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch)

    stream = RunningStream(
        lake, DISTINCT_READINGS.name, distinct_readings(messages), write_batch, every
    )
    total_dropped = 0
    for progress in stream.progress():
        # The watermark only drops additional rows if messages were delivered out of publish order.
        dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        dropped += sum(
            metrics.too_late for metrics in progress.observedMetrics.values()
        )
        log.info("batch %d dropped %d messages as too late", progress.batchId, dropped)
        total_dropped += dropped
    return total_dropped

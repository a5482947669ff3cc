"""Consume topics into event tables with effectively-once semantics.

Broker delivery is at-least-once, and the checkpoint is committed only after the write. The write
itself is idempotent: a reading is inserted only if its (title, timestamp) key does not exist yet.
That check scans the affected time ranges of the table, so it handles arbitrarily late messages.
"""

import logging
import threading
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import MINUTE
from playmeter.outcome import JobError
from playmeter.plans.ingestion.readings import to_silver_rows
from playmeter.session import cached, run_in_parallel
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import Run, journaled
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.messages import (
    ARRIVAL_ORDER,
    TOPICS,
    Topic,
    decode,
    is_in_topics,
)
from playmeter.sources.sinks import TimeRange, filter_new_rows, collect_time_ranges
from playmeter.sources.tables import GAME_MAPPING, TOPIC_MESSAGES, TableSpec
from playmeter.streaming.inbox import publish_to_inbox
from playmeter.streaming.runner import RunningStream

log = logging.getLogger(__name__)

OTHER_TOPICS = "other"
REPORTS_PER_WRITE = 100
SIGN_OF_LIFE_EVERY = 5 * MINUTE

QUARANTINE = TableSpec(
    "quarantined_messages",
    f"{TOPIC_MESSAGES.columns}, reason string",
    TOPIC_MESSAGES.key,
    dated_by="published_at",
)
BATCH_REPORTS = TableSpec(
    "batch_reports",
    "run_id bigint, batch bigint, topic string, received bigint, rejected bigint, inserted bigint, absorbed bigint",
    key=("run_id", "batch", "topic"),
)


class InvalidMessagesError(JobError):
    """Raised on invalid messages in strict mode. The batch is not written and the checkpoint does not advance."""


@dataclass(frozen=True)
class BatchReport:
    """Message counts for one topic in one micro-batch."""

    batch: MicroBatch
    topic: str
    received: int
    rejected: int
    inserted: int

    @property
    def absorbed(self) -> int:
        """The number of valid messages skipped as duplicates."""
        return self.received - self.rejected - self.inserted


@dataclass
class Consumer:
    """Writes messages from any topic to the lake as part of one journaled run.

    Invalid messages are quarantined, or fail the stream if ``strict`` is set. Messages for unmapped
    titles are invalid unless ``mapped_only`` is false. The ingestion timestamp is ``as_of`` if given,
    otherwise the batch's processing time. If ``forward_dir`` is set, each new reading is also published
    once to a subfolder named after its table, for downstream streams. ``received`` and ``inserted``
    are totals per topic; per-batch reports are written to the ``batch_reports`` table.
    """

    lake: Lake
    run_entry: Run
    as_of: datetime | None = None
    strict: bool = False
    mapped_only: bool = True
    forward_dir: str | None = None
    received: Counter[str] = field(default_factory=Counter)
    inserted: Counter[str] = field(default_factory=Counter)
    _last_journaled: datetime = field(
        default_factory=lambda: datetime.now(UTC), repr=False
    )
    _unsaved: list[BatchReport] = field(default_factory=list, repr=False)
    _reporting: threading.RLock = field(default_factory=threading.RLock, repr=False)

    def start(
        self, messages: DataFrame, position: str, every: timedelta | None = None
    ) -> RunningStream:
        """Start consuming from checkpoint ``position``. Runs until caught up, or indefinitely if ``every`` is set."""
        return RunningStream(self.lake, position, messages, self.store, every)

    def drain(self, messages: DataFrame, position: str) -> None:
        """Consume all available messages from checkpoint ``position``, blocking until done."""
        self.start(messages, position).wait()

    def store(self, messages: DataFrame, batch: MicroBatch) -> None:
        """Idempotently write one micro-batch to the event tables and the quarantine table."""
        mapping_df = self.lake.read(GAME_MAPPING) if self.mapped_only else None
        # Only the quarantine table needs the raw payload, so avoid caching it for valid messages.
        invalid_payload = F.when(F.isnotnull("reason"), F.col("message_value"))
        with cached(
            decode(messages, mapping_df).withColumn("message_value", invalid_payload)
        ) as decoded_df:
            stats = _collect_batch_stats(decoded_df)
            if self.strict and stats.reasons:
                raise InvalidMessagesError(
                    ", ".join(
                        f"{count} {reason}"
                        for reason, count in sorted(stats.reasons.items())
                    )
                )
            writes = {
                topic.name: partial(
                    self._insert, decoded_df, topic, stats.collected[topic.name], batch
                )
                for topic in TOPICS
                if topic.name in stats.collected
            }
            if stats.reasons:
                writes[QUARANTINE.name] = partial(
                    self._quarantine, decoded_df, stats.rejects_published
                )
            inserted = dict(
                zip(
                    writes,
                    run_in_parallel(self.lake.spark, *writes.values()),
                    strict=True,
                )
            )
        for topic, received in sorted(stats.received.items()):
            self._report(
                BatchReport(
                    batch,
                    topic,
                    received,
                    stats.rejected[topic],
                    inserted.get(topic, 0),
                )
            )
        self._show_life()

    def save_reports(self) -> None:
        """Flush buffered batch reports. Also called automatically once ``REPORTS_PER_WRITE`` are buffered."""
        with self._reporting:
            rows = [
                (
                    self.run_entry.run_id,
                    r.batch.number,
                    r.topic,
                    r.received,
                    r.rejected,
                    r.inserted,
                    r.absorbed,
                )
                for r in self._unsaved
            ]
            if rows:
                self.lake.table(BATCH_REPORTS).append(
                    create_local_df(self.lake.spark, rows, BATCH_REPORTS.schema)
                )
                self._unsaved.clear()

    def _insert(
        self,
        decoded_df: DataFrame,
        topic: Topic,
        time_ranges: list[TimeRange],
        batch: MicroBatch,
    ) -> int:
        table = self.lake.table(topic.events)
        valid_df = decoded_df.filter(is_in_topics(topic) & F.isnull("reason")).select(
            *topic.required, *ARRIVAL_ORDER
        )
        new_df = filter_new_rows(table, valid_df, ARRIVAL_ORDER, time_ranges)
        events_df = to_silver_rows(
            new_df, topic.events, self.as_of or datetime.now(UTC)
        )
        if self.forward_dir:
            # Publish before appending: after the append, a retried batch would filter these rows out as duplicates.
            delivery_name = f"{batch.stream.replace('/', '-')}-{batch.number}"
            publish_to_inbox(
                events_df, f"{self.forward_dir}/{topic.events.name}", delivery_name
            )
        return table.append(events_df).metrics["rows"]

    def _quarantine(self, decoded_df: DataFrame, time_ranges: list[TimeRange]) -> int:
        table = self.lake.table(QUARANTINE)
        invalid_df = decoded_df.filter("reason IS NOT NULL").select(
            *QUARANTINE.schema.names
        )
        return table.append(
            filter_new_rows(table, invalid_df, ["reason"], time_ranges)
        ).metrics["rows"]

    def _show_life(self) -> None:
        """Journal a periodic empty run as a heartbeat. Monitoring counts run starts, so one long run would look idle."""
        now = datetime.now(UTC)
        if now - self._last_journaled >= SIGN_OF_LIFE_EVERY:
            with journaled(self.lake, self.run_entry.component, subject="sign of life"):
                self._last_journaled = now

    def _report(self, report: BatchReport) -> None:
        log.info("%s, absorbed=%d", report, report.absorbed)
        with self._reporting:
            self._unsaved.append(report)
            self.received[report.topic] += report.received
            self.inserted[report.topic] += report.inserted
            self.run_entry.records_in += report.received
            self.run_entry.records_written += report.inserted
            if len(self._unsaved) >= REPORTS_PER_WRITE:
                self.save_reports()


@dataclass
class _BatchStats:
    """A micro-batch's message counts by topic and rejection reason, and the time ranges it covers."""

    received: Counter = field(default_factory=Counter)
    rejected: Counter = field(default_factory=Counter)
    reasons: Counter = field(default_factory=Counter)
    collected: dict[str, list[TimeRange]] = field(
        default_factory=lambda: defaultdict(list)
    )
    rejects_published: list[TimeRange] = field(default_factory=list)


def _collect_batch_stats(decoded_df: DataFrame) -> _BatchStats:
    """Count messages by topic, rejection reason and day. Unknown topics share one group to bound the result size."""
    topic_group = F.when(is_in_topics(*TOPICS), F.col("topic")).otherwise(OTHER_TOPICS)
    partition_time = F.when(F.isnull("reason"), F.col("collected_at")).otherwise(
        F.col("published_at")
    )
    stats = _BatchStats()
    for time_range in collect_time_ranges(
        decoded_df, partition_time, topic_group, "reason"
    ):
        topic, reason = time_range.group
        stats.received[topic] += time_range.rows
        if reason:
            stats.rejected[topic] += time_range.rows
            stats.reasons[reason] += time_range.rows
            stats.rejects_published.append(time_range)
        else:
            stats.collected[topic].append(time_range)
    return stats

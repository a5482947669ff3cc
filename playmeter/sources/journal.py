"""The run journal, which records the start and end of each job run, whether it succeeds or fails.

Entries are small JSON files written without a Spark job, so even cluster failures are recorded.
A killed run has only its 'started' entry.
"""

import json
import logging
import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import timestamp_lit
from playmeter.operators.keys import first_per_key, union_by_name
from playmeter.operators.upsert import assign_from_source, upsert
from playmeter.outcome import ChecksFailed
from playmeter.redaction import format_redacted_error
from playmeter.sources.files import Folder
from playmeter.sources.inline import create_local_df
from playmeter.sources.lake import MicroBatch, Lake
from playmeter.sources.sinks import collect_partition_days
from playmeter.sources.tables import JOB_RUNS

log = logging.getLogger(__name__)

# Component names used in the journal.
PLAYER_PRODUCER = "steam_producer"
VIEWER_PRODUCER = "twitch_producer"
PRICE_COLLECTOR = "steam_prices"
CONSUMER = "kafka_to_postgres"
WAREHOUSE_PROMOTION = "snowpark_promotion"
ALERT_ENGINE = "moteur_alertes"
NOTIFIER = "notificateur"
HEARTBEAT = "battement"
MAPPING_LOADER = "seed_game_mapping"
CATEGORY_RESOLVER = "seed_twitch_ids"

MAX_ERROR_LENGTH = 2000

_COMPACTION_WATERMARK_KEY = "journal"
_ENTRY_SCHEMA = f"{JOB_RUNS.columns}, subject string"


@dataclass
class Run:
    """State of a job run. The job sets the record counters; ``subject`` identifies what it processed."""

    component: str
    subject: str | None = None
    records_in: int = 0
    records_written: int = 0
    status: str = "started"
    run_id: int = field(default_factory=lambda: secrets.randbits(63))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    ended_at: datetime | None = None
    error_message: str | None = None

    def fail(self, error: BaseException) -> None:
        """Mark the run as failed with this error, without stopping the job."""
        self.error_message = format_redacted_error(error)[:MAX_ERROR_LENGTH]

    def record_checks(self, failed_checks: Sequence[str]) -> None:
        """Mark the run as failed if ``failed_checks`` is not empty."""
        if failed_checks:
            self.fail(ChecksFailed(failed_checks))


@contextmanager
def journaled(lake: Lake, component: str, subject: str | None = None) -> Iterator[Run]:
    """Record the enclosed block as one run in the journal. Exceptions are recorded and re-raised."""
    run = Run(component, subject)

    def write_entry() -> None:
        day_folder = Folder(
            lake.spark, f"{lake.root}/journal/{datetime.now(UTC).date()}"
        )
        day_folder.publish_text(
            f"{run.run_id}-{run.status}.json",
            json.dumps(asdict(run), default=datetime.isoformat),
        )

    write_entry()
    try:
        yield run
    except BaseException as error:
        run.fail(error)
        raise
    finally:
        run.status = "failed" if run.error_message else "success"
        run.ended_at = max(run.started_at, datetime.now(UTC))
        write_entry()
        log.info(
            "%s: %s, %d in, %d written",
            component,
            run.status,
            run.records_in,
            run.records_written,
        )


def read_local_runs(lake: Lake) -> DataFrame:
    """Return the latest entry for each run in this lake's own journal."""
    return _latest(_read_entries(lake, _list_journal_days(lake)))


def read_all_runs(lake: Lake) -> DataFrame:
    """Return one row per run from ``job_runs`` and the uncompacted entries of this lake and its ancestors."""
    runs = lake.table(JOB_RUNS).read()
    if uncompacted_entries := _read_uncompacted_entries(lake):
        updates = _latest(union_by_name(uncompacted_entries)).drop("subject")
        return runs.join(updates.select("run_id"), "run_id", "left_anti").unionByName(
            updates
        )
    return runs


def read_recent_entries(lake: Lake, since: datetime) -> DataFrame:
    """Return entries for runs started after ``since``.

    Deduplication is skipped to avoid a shuffle, so a finished run may also appear as 'started'.
    """
    entries = union_by_name(
        [lake.table(JOB_RUNS).read_recent(since), *_read_uncompacted_entries(lake)]
    )
    return entries.filter(F.col("started_at") > timestamp_lit(since))


def read_journal_stream(lake: Lake) -> DataFrame:
    """Stream this lake's journal entries. Each run appears once when it starts and again when it ends."""
    folder = Folder(lake.spark, f"{lake.root}/journal")
    folder.make()
    return lake.spark.readStream.json(
        folder.path, _ENTRY_SCHEMA, recursiveFileLookup=True
    )


def fold_journal(lake: Lake, before: date) -> int:
    """Compact entries written before the given date into ``job_runs``, so readers can skip their files.

    Returns the number of days compacted.
    """
    days = [day for day in _list_uncompacted_days(lake) if day < before]
    if days:
        table = lake.table(JOB_RUNS)
        runs = _latest(_read_entries(lake, days))
        partition_days = collect_partition_days(runs, JOB_RUNS)
        merged = upsert(
            table.read(partition_days),
            runs,
            JOB_RUNS.key,
            assign_from_source(JOB_RUNS.schema.names),
        )
        table.replace(
            merged,
            partition_days,
            MicroBatch(_COMPACTION_WATERMARK_KEY, days[-1].toordinal()),
        )
    return len(days)


def _list_journal_days(lake: Lake) -> list[date]:
    return [
        date.fromisoformat(name)
        for name in Folder(lake.spark, f"{lake.root}/journal").names()
    ]


def _list_uncompacted_days(lake: Lake) -> list[date]:
    days = _list_journal_days(lake)
    watermark = (
        lake.table(JOB_RUNS).last_batch(_COMPACTION_WATERMARK_KEY) if days else 0
    )
    return [day for day in days if day.toordinal() > watermark]


def _read_uncompacted_entries(lake: Lake) -> list[DataFrame]:
    parent_entries = _read_uncompacted_entries(lake.parent) if lake.parent else []
    days = _list_uncompacted_days(lake)
    return [_read_entries(lake, days), *parent_entries] if days else parent_entries


def _read_entries(lake: Lake, days: list[date]) -> DataFrame:
    if not days:
        return create_local_df(lake.spark, [], _ENTRY_SCHEMA)
    return lake.spark.read.json(
        [f"{lake.root}/journal/{day}" for day in days], _ENTRY_SCHEMA
    )


def _latest(entries: DataFrame) -> DataFrame:
    return first_per_key(entries, ["run_id"], [F.isnull("ended_at")])

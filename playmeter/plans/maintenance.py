"""Lake maintenance: importing tables, compacting small files and listing unreferenced directories."""

from collections import Counter
from datetime import UTC, date, datetime

from playmeter.functions.instants import DAY
from playmeter.outcome import Outcome
from playmeter.sources.inline import create_local_df
from playmeter.sources.journal import fold_journal
from playmeter.sources.lake import Lake
from playmeter.sources.relational import read_relational
from playmeter.sources.tables import JOB_RUNS, TableSpec
from playmeter.sources.versions import day_in


def import_table(
    lake: Lake, table: TableSpec, jdbc_url: str, jdbc_source: str | None = None
) -> Outcome:
    """Overwrite a lake table with the contents of a JDBC source table, which defaults to the same name."""
    write_result = lake.table(table).replace(
        read_relational(lake.spark, jdbc_url, jdbc_source or table.name, table)
    )
    return Outcome(write_result.read(), write_result.metrics)


def compact_table(lake: Lake, table: TableSpec, whole: bool = False) -> Outcome:
    """Compact small files by rewriting daily partitions, or an unpartitioned table, spanning multiple writes.

    If ``whole`` is set, the entire table is rewritten, which also partitions an imported table by day.
    """
    lake_table = lake.table(table)
    segments = lake_table.version.segments
    writes_per_day = Counter(day for segment in segments for day in segment.days or ())
    fragmented_days = {
        date.fromisoformat(day_in(day))
        for day, write_count in writes_per_day.items()
        if write_count > 1
    }
    rows_rewritten = 0
    if whole or (not table.dated_by and len(segments) > 1):
        rows_rewritten = lake_table.replace(lake_table.read()).metrics["rows"]
    elif fragmented_days:
        rows_rewritten = lake_table.replace(
            lake_table.read(fragmented_days), fragmented_days
        ).metrics["rows"]
    return Outcome(lake_table.read(), {"rows_rewritten": rows_rewritten})


def compact_journal(lake: Lake) -> Outcome:
    """Compact journal entries from before yesterday into the job runs table."""
    days_compacted = fold_journal(lake, before=datetime.now(UTC).date() - DAY)
    return Outcome(lake.table(JOB_RUNS).read(), {"days_folded": days_compacted})


def list_unused(lake: Lake, table: TableSpec) -> Outcome:
    """List the directories not referenced by a table's latest version, without deleting them.

    They are safe to delete when no job is running on the table and no branch depends on it.
    """
    folders = lake.table(table).unused_folders()
    return Outcome(
        create_local_df(lake.spark, [(folder,) for folder in folders], "folder string"),
        {"folders": len(folders)},
    )

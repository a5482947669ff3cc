"""Tests for lake tables, the job run journal and their maintenance."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader

from playmeter.functions.instants import DAY
from playmeter.outcome import JobError
from playmeter.plans.maintenance import compact_table, import_table, list_unused
from playmeter.redaction import register_secret
from playmeter.sources.files import create_scratch_folder
from playmeter.sources.journal import (
    read_all_runs,
    fold_journal,
    journaled,
    read_local_runs,
)
from playmeter.sources.lake import MicroBatch, ConcurrentWriteError, Lake, MissingTable
from playmeter.sources.tables import JOB_RUNS, PLAYER_EVENTS
from tests.support import (
    Stopped,
    march_utc,
    make_df,
    make_player_event,
    records,
    run,
    values,
)

SECOND_DAY = date(2025, 3, 2)


@pytest.fixture
def lake(lake_of) -> Lake:
    return lake_of(
        player_events=[
            make_player_event(1, "01 23:59:59.999999", 1),
            make_player_event(1, "02 00:00", 2),
            make_player_event(1, "03 00:00", 3),
        ]
    )


def readings(spark, *time_count_pairs):
    return make_df(
        spark,
        PLAYER_EVENTS,
        [
            make_player_event(1, event_time, count)
            for event_time, count in time_count_pairs
        ],
    )


def counts(lake, days=None):
    return values(lake.read(PLAYER_EVENTS, days), "player_count")


def test_partition_overwrite_preserves_other_imported_and_appended_days(spark, lake):
    table = lake.table(PLAYER_EVENTS)
    table.append(readings(spark, ("02 12:00", 20), ("04 12:00", 40)))
    assert counts(lake, [SECOND_DAY]) == [2, 20]
    table.replace(readings(spark, ("02 13:00", 21)), [SECOND_DAY])
    assert counts(lake) == [1, 3, 21, 40]
    table.replace(readings(spark), [SECOND_DAY])
    assert counts(lake) == [1, 3, 40]


def test_imported_table_supports_custom_partitioning(spark, tmp_path):
    imported_df = readings(spark, ("01 00:00", 1), ("02 00:00", 2))
    imported_df.write.partitionBy("steam_appid").parquet(
        f"{tmp_path}/player_events.parquet"
    )
    table = Lake(spark, str(tmp_path)).table(PLAYER_EVENTS)
    table.append(readings(spark, ("03 00:00", 3)))
    assert values(table.read(), "steam_appid", "player_count") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    table.replace(readings(spark), [SECOND_DAY])
    assert values(table.read(), "steam_appid", "player_count") == [(1, 1), (1, 3)]


def test_reader_keeps_snapshot_and_truncated_table_still_exists(spark, lake):
    snapshot_df = lake.read(PLAYER_EVENTS)
    lake.table(PLAYER_EVENTS).replace(readings(spark))
    assert (snapshot_df.count(), counts(lake)) == (3, [])


def test_interrupted_write_is_not_committed(spark, lake, stop_before_publishing):
    stop_before_publishing("player_events")
    with pytest.raises(Stopped):
        lake.table(PLAYER_EVENTS).replace(readings(spark, ("09 00:00", 9)))
    assert counts(lake) == [1, 2, 3]
    assert list_unused(lake, PLAYER_EVENTS).counts == {"folders": 1}


def test_branch_writes_are_isolated(spark, lake):
    branch = lake.branch()
    branch.table(PLAYER_EVENTS).append(readings(spark, ("09 00:00", 9)))
    assert (counts(lake), counts(branch)) == ([1, 2, 3], [1, 2, 3, 9])


def test_copied_lake_reads_its_own_files(spark, lake, tmp_path):
    lake.table(PLAYER_EVENTS).append(readings(spark, ("09 00:00", 9)))
    copied_lake = Lake(
        spark, shutil.copytree(urlparse(lake.root).path, tmp_path / "copy")
    )
    assert counts(copied_lake) == [1, 2, 3, 9]
    assert all(
        "/copy/" in path for path in copied_lake.read(PLAYER_EVENTS).inputFiles()
    )


def test_concurrent_appends_succeed_but_conflicting_overwrite_fails(spark, lake):
    first_writer, second_writer, stale_writer = (
        lake.table(PLAYER_EVENTS) for _ in range(3)
    )
    first_writer.append(readings(spark, ("02 01:00", 20)))
    second_writer.append(readings(spark, ("02 02:00", 21)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(readings(spark), [SECOND_DAY])
    stale_writer.replace(readings(spark), [date(2025, 3, 3)])
    assert counts(lake) == [1, 2, 20, 21]


def test_micro_batch_append_is_idempotent(spark, lake):
    for _ in range(2):
        write_result = lake.table(PLAYER_EVENTS).append(
            readings(spark, ("09 00:00", 9)), MicroBatch("stream", 1)
        )
        assert (write_result.metrics["rows"], write_result.read().count()) == (1, 1)
    assert counts(lake) == [1, 2, 3, 9]
    with pytest.raises(JobError, match="ahead of the saved position"):
        lake.table(PLAYER_EVENTS).append(readings(spark), MicroBatch("stream", 0))


def test_read_recent_prunes_old_partitions_but_keeps_latest(spark, lake_of):
    lake = lake_of()
    lake.table(PLAYER_EVENTS).append(
        readings(spark, ("01 00:00", 1), ("02 00:00", 2), ("03 00:00", 3))
    )
    assert values(
        lake.read_recent(PLAYER_EVENTS, march_utc("02 12:00")), "player_count"
    ) == [2, 3]
    assert values(
        lake.read_recent(PLAYER_EVENTS, march_utc("20 00:00")), "player_count"
    ) == [3]


def test_missing_input_table_raises_and_missing_target_table_is_empty(lake_of):
    lake = lake_of()
    assert lake.table(PLAYER_EVENTS).read().isEmpty()
    with pytest.raises(MissingTable):
        lake.read(PLAYER_EVENTS)


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_no_files(
    spark, lake
):
    table = lake.table(PLAYER_EVENTS)
    table.append(readings(spark, ("08 00:00", 8), ("09 00:00", 9)))
    table.append(readings(spark, ("09 01:00", 10)))
    assert compact_table(lake, PLAYER_EVENTS).counts == {"rows_rewritten": 2}
    assert counts(lake) == [1, 2, 3, 8, 9, 10]
    unused_folders = [
        urlparse(folder).path
        for folder in values(list_unused(lake, PLAYER_EVENTS).rows)
    ]
    assert len(unused_folders) == 2 and all(
        Path(folder).exists() for folder in unused_folders
    )
    assert not any(
        folder in path
        for folder in unused_folders
        for path in lake.read(PLAYER_EVENTS).inputFiles()
    )


def test_full_compaction_partitions_imported_table_by_day(lake):
    assert compact_table(lake, PLAYER_EVENTS, whole=True).counts == {
        "rows_rewritten": 3
    }
    [path] = lake.read(PLAYER_EVENTS, [SECOND_DAY]).inputFiles()
    assert "utc_day=2025-03-02" in path and counts(lake) == [1, 2, 3]


@pytest.fixture
def own_session(spark):
    """A session whose ``spark.checkpoint.dir`` a test may change without affecting the others."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir(own_session, tmp_path):
    own_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert create_scratch_folder(own_session).startswith(f"{tmp_path}/")
    assert create_scratch_folder(own_session) != create_scratch_folder(own_session)


def test_scratch_folder_does_not_fall_back_to_local_disk_on_cluster(
    own_session, monkeypatch
):
    own_session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(own_session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(own_session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(own_session)


def test_jdbc_import_partitions_reads_by_timestamp_range(spark, lake_of, monkeypatch):
    source_df = readings(spark, ("01 12:00", 1), ("05 12:00", 5))
    captured_properties = []

    def fake_jdbc(_reader, _url, table, properties=None):
        captured_properties.append(properties)
        return (
            source_df
            if properties
            else source_df.selectExpr(
                "min(collected_at) AS low", "max(collected_at) AS high"
            )
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    lake = lake_of()
    import_table(lake, PLAYER_EVENTS, "jdbc:made-up")
    assert counts(lake) == [1, 5]
    assert captured_properties[1]["partitionColumn"] == "collected_at"
    assert (
        captured_properties[1]["lowerBound"][:10],
        captured_properties[1]["upperBound"][:10],
    ) == ("2025-03-01", "2025-03-05")


def test_journal_records_run_start_and_completion(lake):
    with journaled(lake, "loader") as entry:
        assert values(read_local_runs(lake), "status", "ended_at") == [
            ("started", None)
        ]
        entry.records_in, entry.records_written = 2**40, 3
    assert values(read_local_runs(lake), "status", "records_in", "records_written") == [
        ("success", 2**40, 3)
    ]


def test_journal_records_failure_with_truncated_error_message(lake):
    with pytest.raises(ValueError), journaled(lake, "loader") as entry:
        entry.records_in = 7
        raise ValueError("x" * 5000)
    [failed_run] = records(read_local_runs(lake))
    assert (
        failed_run["status"],
        failed_run["records_in"],
        failed_run["error_message"],
    ) == (
        "failed",
        7,
        "ValueError: " + "x" * 1988,
    )
    assert failed_run["started_at"] <= failed_run["ended_at"]


def test_journal_compaction_preserves_runs(lake_of):
    lake = lake_of(job_runs=[run("imported", "01 00:00")])
    with journaled(lake, "loader"):
        pass
    before = values(read_all_runs(lake))
    tomorrow = datetime.now(UTC).date() + DAY
    assert fold_journal(lake, tomorrow) > 0
    assert fold_journal(lake, tomorrow) == 0
    assert (
        len(before) == 2
        and values(read_all_runs(lake))
        == values(read_all_runs(lake.branch()))
        == before
    )
    assert not any("/journal/" in path for path in read_all_runs(lake).inputFiles())


def test_journal_compaction_into_int32_table_preserves_int64_counters(sample_lake):
    with journaled(sample_lake, "large") as entry:
        entry.records_written = 3_000_000_000
    fold_journal(sample_lake, date.max)
    assert values(
        sample_lake.read(JOB_RUNS).filter("component = 'large'"), "records_written"
    ) == [3_000_000_000]


def test_journal_redacts_credentials_in_error_messages(lake_of):
    # All credentials in this test are fake.
    lake = lake_of()
    register_secret("open-sesame")
    error_message = "open-sesame at https://chat.test/bot12:AB-c/send, db://me:pw@host?password=x&a=1, Bearer e.y"
    with pytest.raises(Stopped), journaled(lake, "loader"):
        raise Stopped(error_message)
    assert values(read_all_runs(lake), "error_message") == [
        "Stopped: [hidden] at https://chat.test/bot[hidden]/send, db://me:[hidden]@host?password=[hidden]&a=1, "
        "Bearer [hidden]"
    ]

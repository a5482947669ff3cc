"""Tests for how streaming jobs handle restarts, crashes, late data and idle sources."""

from datetime import timedelta
from functools import partial

import pytest

from playmeter.expected import expected_sql
from playmeter.functions.instants import DAY
from playmeter.plans.supervision.components import LIVENESS_WINDOW_HOURS
from playmeter.plans.supervision.notices import OUTBOX
from playmeter.plans.supervision.queries import supervision_cycle
from playmeter.settings import AS_OF
from playmeter.sources.journal import journaled, read_local_runs
from playmeter.sources.lake import Lake, Table
from playmeter.sources.messages import decode
from playmeter.sources.tables import (
    ALERTS,
    API_CALLS,
    GAME_MAPPING,
    JOB_RUNS,
    PLAYER_EVENTS,
    TOPIC_MESSAGES,
    VIEWER_EVENTS,
)
from playmeter.streaming import (
    archive,
    consumer,
    dedup,
    incidents,
    jobs,
    live_tables,
    queries,
    runner,
    supervision,
)
from playmeter.streaming.consumer import QUARANTINE, InvalidMessagesError
from playmeter.streaming.inbox import follow, replay
from playmeter.streaming.runner import RunningStream
from tests.support import (
    Stopped,
    make_alert,
    assert_same_rows,
    march_utc,
    write_inbox_file,
    connect_duckdb,
    make_popularity_fact,
    message,
    make_player_event,
    make_player_message,
    run,
    title,
    values,
    make_viewer_event,
)

# Stream name -> (input tables, streaming job, result reader, query that defines the expected result).
STREAMS = {
    "archive": (
        [API_CALLS],
        archive.keep_archive,
        lambda lake: lake.read(archive.HOURLY_CALLS),
        queries.stream_archive_calls,
    ),
    "hours": (
        [PLAYER_EVENTS],
        live_tables.keep_hourly_events,
        lambda lake: lake.read(live_tables.HOURLY_EVENTS),
        queries.stream_hourly_event_counts,
    ),
    "popularity": (
        [PLAYER_EVENTS, VIEWER_EVENTS],
        live_tables.keep_daily_popularity,
        lambda lake: live_tables.read_daily_popularity(lake, lake.read(GAME_MAPPING)),
        queries.stream_daily_popularity,
    ),
    "latest": (
        [PLAYER_EVENTS],
        live_tables.keep_latest_readings,
        live_tables.latest_readings,
        queries.stream_latest_reading,
    ),
    "pairs": (
        [PLAYER_EVENTS, VIEWER_EVENTS],
        live_tables.keep_feed_pairs,
        live_tables.feed_pairs,
        queries.stream_player_viewer_pairs,
    ),
    "incidents": (
        [JOB_RUNS],
        partial(incidents.keep_failure_incidents, as_of=AS_OF),
        lambda lake: lake.read(incidents.FAILURE_INCIDENTS),
        queries.stream_failure_incidents,
    ),
}


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that makes a stream crash after its next table commit but before it checkpoints."""

    def inject_crash() -> None:
        original_publish = Table._publish

        def publish_then_crash(table: Table, *args) -> None:
            monkeypatch.setattr(Table, "_publish", original_publish)
            original_publish(table, *args)
            raise Stopped(table.spec.name)

        monkeypatch.setattr(Table, "_publish", publish_then_crash)

    return inject_crash


@pytest.mark.parametrize("name", STREAMS)
def test_streams_process_exactly_once_when_every_batch_crashes(
    sample_lake, data_root, crash_after_next_write, monkeypatch, name
):
    monkeypatch.setattr(runner, "WRITES_BEFORE_FOLDING", 2)
    inputs, run_job, read_result, query = STREAMS[name]

    def crash_and_resume(*streams) -> None:
        crash_after_next_write()
        with pytest.raises(Stopped):
            run_job(sample_lake, *streams)
        run_job(sample_lake, *streams)

    replay(sample_lake, inputs, crash_and_resume, instalments=3)
    assert_same_rows(
        read_result(sample_lake).toArrow(),
        connect_duckdb(data_root / "sf0.001").sql(expected_sql(query)).to_arrow_table(),
    )


def test_consumer_keeps_first_message_per_key_despite_duplicates_and_late_data(
    lake_of, tmp_path, crash_after_next_write
):
    lake = lake_of(game_mapping=[title(1)])
    consume = partial(jobs.consume_topics, lake, messages_inbox=str(tmp_path))
    first = make_player_message(1, "31 10:00", 1)
    unknown_topic = message("reviews", "31 10:00", "{}")
    write_inbox_file(tmp_path, TOPIC_MESSAGES, [first, first, unknown_topic])
    crash_after_next_write()
    with pytest.raises(Stopped):
        consume()
    assert consume().counts == {"received": 3, "inserted": 0}
    resent = make_player_message(1, "31 10:00", 2, "31 11:00")
    week_late = make_player_message(1, "24 10:00", 3, "31 11:00")
    write_inbox_file(
        tmp_path,
        TOPIC_MESSAGES,
        [resent, week_late, make_player_message(2, "31 11:00", 4)],
    )
    assert values(consume().rows) == [(1, "player_count", 3, 1, 1, 1)]
    assert consume().counts == {"received": 0, "inserted": 0}
    assert consume(rewind="inbox").counts == {"received": 6, "inserted": 0}
    assert values(lake.read(PLAYER_EVENTS), "player_count") == [1, 3]
    assert values(lake.read(QUARANTINE), "reason") == ["unknown_title", "unknown_topic"]
    assert values(read_local_runs(lake), "status") == ["failed"] + ["success"] * 4


def test_strict_consumer_fails_on_invalid_message_without_advancing_checkpoint(
    lake_of, tmp_path
):
    lake = lake_of(game_mapping=[title(1)])
    write_inbox_file(
        tmp_path,
        TOPIC_MESSAGES,
        [make_player_message(1, "31 10:00", 1), make_player_message(1, "31 11:00", -1)],
    )
    for _ in range(2):
        with pytest.raises(InvalidMessagesError, match="1 negative_count"):
            jobs.consume_topics(lake, messages_inbox=str(tmp_path), strict=True)
    assert not lake.table(PLAYER_EVENTS).exists()
    assert jobs.consume_topics(lake, messages_inbox=str(tmp_path)).counts == {
        "received": 2,
        "inserted": 1,
    }


@pytest.mark.parametrize("after_storing", [False, True])
def test_consumer_forwards_new_readings_exactly_once_after_crash(
    lake_of, tmp_path, crash_after_next_write, stop_before_publishing, after_storing
):
    lake = lake_of(game_mapping=[title(1)])
    inbox = tmp_path / "messages"
    forward_dir = tmp_path / "feeds"
    consume = partial(
        jobs.consume_topics,
        lake,
        messages_inbox=str(inbox),
        forward_dir=str(forward_dir),
    )
    write_inbox_file(inbox, TOPIC_MESSAGES, [make_player_message(1, "31 10:00", 1)])
    if after_storing:
        crash_after_next_write()
    else:
        stop_before_publishing("player_events")
    with pytest.raises(Stopped):
        consume()
    write_inbox_file(
        inbox,
        TOPIC_MESSAGES,
        [make_player_message(1, "31 10:00", 7), make_player_message(1, "31 11:00", 2)],
    )
    consume()
    consume(rewind="inbox")
    daily_df = jobs.follow_daily_popularity(
        lake, f"{forward_dir}/player_events", f"{forward_dir}/viewer_events"
    ).rows
    assert values(daily_df, "player_readings", "max_player_count") == [(2, 2)]


def test_backfilled_stream_processes_each_reading_once(lake_of, tmp_path):
    lake = lake_of(
        game_mapping=[title(1)], player_events=[make_player_event(1, "31 10:00", 9)]
    )
    forward_dir = f"{tmp_path}/feeds"
    write_inbox_file(
        tmp_path / "sent",
        TOPIC_MESSAGES,
        [make_player_message(1, "31 10:00", 9), make_player_message(1, "31 11:00", 2)],
    )
    jobs.forward_history(lake, PLAYER_EVENTS, forward_dir)
    jobs.consume_topics(
        lake, messages_inbox=f"{tmp_path}/sent", forward_dir=forward_dir
    )
    jobs.forward_history(lake, PLAYER_EVENTS, forward_dir)
    latest_df = jobs.follow_latest_readings(lake, f"{forward_dir}/player_events").rows
    assert values(latest_df, "player_count", "peak_count", "readings") == [(2, 9, 2)]


def test_long_running_consumer_records_heartbeats(lake_of, tmp_path, monkeypatch):
    monkeypatch.setattr(consumer, "SIGN_OF_LIFE_EVERY", timedelta(0))
    lake = lake_of(game_mapping=[title(1)])
    write_inbox_file(tmp_path, TOPIC_MESSAGES, [make_player_message(1, "31 10:00", 1)])
    jobs.consume_topics(lake, messages_inbox=str(tmp_path))
    assert values(read_local_runs(lake), "subject", "records_written") == [
        (None, 1),
        ("sign of life", 0),
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, lake_of, tmp_path):
    lake, batch_sizes = lake_of(), []
    for day in ("01", "02", "03"):
        write_inbox_file(
            tmp_path, PLAYER_EVENTS, [make_player_event(1, f"{day} 12:00", 1)]
        )
    stream = follow(spark, str(tmp_path), PLAYER_EVENTS, batch_bytes=1)
    RunningStream(
        lake, "sizes", stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).wait()
    assert batch_sizes == [1, 1, 1]


def test_follow_failures_reads_journal_by_default(lake_of):
    lake = lake_of()
    assert jobs.follow_failures(lake).rows.isEmpty()
    with pytest.raises(Stopped), journaled(lake, "loader"):
        raise Stopped("midway")
    incidents_df = jobs.follow_failures(lake).rows
    assert values(incidents_df, "failures", "first_error", "resolved_at") == [
        (1, "Stopped: midway", None)
    ]


def test_late_reading_updates_previous_and_peak_but_not_latest(lake_of, tmp_path):
    lake = lake_of()
    write_inbox_file(
        tmp_path,
        PLAYER_EVENTS,
        [make_player_event(1, "31 12:00", 0), make_player_event(1, "20 12:00", 9)],
    )
    jobs.follow_latest_readings(lake, str(tmp_path))
    write_inbox_file(
        tmp_path,
        PLAYER_EVENTS,
        [make_player_event(1, "25 12:00", 4), make_player_event(1, "10 12:00", 9)],
    )
    assert values(jobs.follow_latest_readings(lake, str(tmp_path)).rows) == [
        (1, march_utc("31 12:00"), 0, 4, 9, march_utc("10 12:00"), 4)
    ]


def test_player_and_viewer_streams_do_not_block_each_other(lake_of, tmp_path):
    lake = lake_of(game_mapping=[title(1), title(2)])
    players_dir = tmp_path / "players"
    viewers_dir = tmp_path / "viewers"

    def run_pair_and_daily_jobs() -> tuple[list, list]:
        pairs_df = jobs.follow_feed_pairs(lake, str(players_dir), str(viewers_dir)).rows
        daily_df = jobs.follow_daily_popularity(
            lake, str(players_dir), str(viewers_dir)
        ).rows
        return values(pairs_df, "player_count", "viewer_count"), values(
            daily_df, "max_player_count", "max_viewer_count"
        )

    write_inbox_file(players_dir, PLAYER_EVENTS, [make_player_event(1, "20 12:00", 5)])
    write_inbox_file(viewers_dir, VIEWER_EVENTS, [make_viewer_event(2, "31 12:01", 7)])
    assert run_pair_and_daily_jobs() == ([(5, None)],) * 2
    write_inbox_file(players_dir, PLAYER_EVENTS, [make_player_event(2, "31 12:14", 6)])
    write_inbox_file(viewers_dir, VIEWER_EVENTS, [make_viewer_event(1, "20 12:02", 0)])
    assert run_pair_and_daily_jobs() == ([(5, 0), (6, 7)],) * 2


def test_late_failure_merges_two_incidents(lake_of, tmp_path):
    lake = lake_of()
    write_inbox_file(
        tmp_path,
        JOB_RUNS,
        [run("loader", "01 12:00", "failed"), run("loader", "03 12:00", "failed")],
    )
    assert values(jobs.follow_failures(lake, str(tmp_path)).rows, "failures") == [1, 1]
    write_inbox_file(tmp_path, JOB_RUNS, [run("loader", "02 12:00", "failed")])
    assert values(
        jobs.follow_failures(lake, str(tmp_path)).rows, "failures", "resolved_at"
    ) == [(3, march_utc("04 12:00"))]


def test_bounded_dedup_evicts_expired_keys_and_counts_dropped_late_rows(
    spark, lake_of, tmp_path, crash_after_next_write
):
    lake = lake_of()
    future_dated = make_player_message(1, "30 00:00", 9, published="01 00:00")
    write_inbox_file(
        tmp_path,
        TOPIC_MESSAGES,
        [
            make_player_message(1, "01 00:00", 1),
            make_player_message(1, "01 00:00", 1),
            future_dated,
        ],
    )
    crash_after_next_write()
    with pytest.raises(Stopped):
        jobs.follow_distinct_readings(lake, str(tmp_path))
    write_inbox_file(
        tmp_path,
        TOPIC_MESSAGES,
        [
            make_player_message(1, "01 00:00", 1, "01 01:00"),
            make_player_message(1, "05 00:00", 5),
        ],
    )
    assert jobs.follow_distinct_readings(lake, str(tmp_path)).counts == {
        "dropped_as_too_late": 0
    }
    on_time, too_late = (
        make_player_message(1, collected_at, 4, "05 00:00")
        for collected_at in ("04 00:00:01", "01 00:00")
    )
    write_inbox_file(tmp_path, TOPIC_MESSAGES, [on_time, too_late])
    outcome = jobs.follow_distinct_readings(lake, str(tmp_path))
    assert (values(outcome.rows, "player_count"), outcome.counts) == (
        [1, 4, 5],
        {"dropped_as_too_late": 1},
    )
    assert (
        spark.read.format("statestore")
        .load(f"{lake.root}/positions/distinct_readings/0")
        .count()
        == 2
    )


def test_bounded_dedup_keeps_each_on_time_reading_once(spark, folder):
    folder = str(folder)
    decoded_df = decode(Lake(spark, folder).read(TOPIC_MESSAGES)).filter(
        "topic = 'player_count' AND reason IS NULL"
    )
    valid_rows = values(
        decoded_df.filter("collected_at <= published_at"),
        "steam_appid",
        "collected_at",
        "player_count",
        "published_at",
    )
    deduped_rows = values(queries.stream_dedup_bounded_state(spark, folder))
    keys = {row[:2] for row in deduped_rows}
    assert len(keys) == len(deduped_rows) and set(deduped_rows) <= {
        row[:3] for row in valid_rows
    }
    assert keys == {
        (appid, collected_at)
        for appid, collected_at, _, published_at in valid_rows
        if published_at - collected_at < DAY
    }


def test_bounded_dedup_keeps_the_same_keys_for_any_number_of_batches(lake_of):
    messages = [make_player_message(1, f"0{day} 00:00", day) for day in (1, 3, 5)]
    messages += [
        make_player_message(2, "01 00:00", 9, "05 00:00"),
        make_player_message(3, "04 00:00", 9, "05 00:00"),
    ]
    for num_batches in (1, 4):
        lake = lake_of(topic_messages=messages)
        dropped_counts = replay(
            lake,
            [TOPIC_MESSAGES],
            partial(dedup.keep_distinct_readings, lake),
            num_batches,
        )
        assert (
            values(lake.read(dedup.DISTINCT_READINGS), "player_count"),
            sum(dropped_counts),
        ) == ([1, 3, 5], 2)


def test_consumer_reports_every_batch(lake_of, tmp_path, monkeypatch):
    monkeypatch.setattr(consumer, "REPORTS_PER_WRITE", 2)
    monkeypatch.setattr(jobs, "follow", partial(follow, batch_bytes=1))
    lake = lake_of(game_mapping=[title(1)])
    for hour in range(3):
        write_inbox_file(
            tmp_path, TOPIC_MESSAGES, [make_player_message(1, f"31 1{hour}:00", 1)]
        )
    reports_df = jobs.consume_topics(lake, messages_inbox=str(tmp_path)).rows
    assert values(reports_df, "batch", "inserted") == [(0, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize(
    ("keep", "inputs", "tables"),
    [
        (
            live_tables.keep_daily_popularity,
            [PLAYER_EVENTS, VIEWER_EVENTS],
            [live_tables.LIVE_POPULARITY],
        ),
        (
            live_tables.keep_feed_pairs,
            [PLAYER_EVENTS, VIEWER_EVENTS],
            [live_tables.FEED_PAIRS],
        ),
        (
            live_tables.keep_latest_readings,
            [PLAYER_EVENTS],
            [live_tables.LATEST_READINGS],
        ),
        (
            supervision.catch_up,
            [PLAYER_EVENTS, JOB_RUNS],
            [supervision.TITLE_OBSERVATIONS, supervision.LATENCY_COUNTS],
        ),
    ],
)
def test_single_new_event_on_high_volume_day_writes_one_row(
    spark, lake_of, tmp_path, keep, inputs, tables
):
    lake = lake_of()
    inbox = tmp_path / PLAYER_EVENTS.name
    streams = [follow(spark, f"{tmp_path}/{spec.name}", spec) for spec in inputs]
    write_inbox_file(
        inbox,
        PLAYER_EVENTS,
        [
            make_player_event(appid, "31 10:00", 1, timedelta(seconds=appid))
            for appid in range(500)
        ],
    )
    keep(lake, *streams)
    snapshots = [lake.table(spec) for spec in tables]
    write_inbox_file(inbox, PLAYER_EVENTS, [make_player_event(7, "31 10:05", 2)])
    keep(lake, *streams)
    assert {
        lake.table(snapshot.spec).added_since(snapshot).count()
        for snapshot in snapshots
    } == {1}


def test_streaming_supervision_matches_batch_cycle(spark, data_root, lake_of):
    boundary_events = [
        make_player_event(1, "31 20:00", 1, timedelta(seconds=delay))
        for delay in (299.99, 300.005)
    ]
    for lake in (
        Lake(spark, str(data_root / "sf0.01")),
        lake_of(player_events=boundary_events, job_runs=[]),
    ):
        streaming_lake = lake.branch()
        replay(
            streaming_lake,
            [PLAYER_EVENTS, JOB_RUNS],
            partial(supervision.catch_up, streaming_lake),
        )
        batch_df = supervision_cycle(spark, lake.root)
        assert values(
            supervision.run_alert_cycle(streaming_lake, AS_OF), *batch_df.columns
        ) == values(batch_df)
    assert values(batch_df.filter("rule = 'latence_p95'"), "value", "fired") == [
        (300, False)
    ]


def test_watch_backfills_missed_alert_cycles(lake_of, tmp_path, stop_before_publishing):
    freshness_alert = make_alert(
        "fraicheur_frequentation", "31 09:00", notified_at=march_utc("31 09:00")
    )
    lake = lake_of(
        game_mapping=[title(1)],
        fact_popularity=[make_popularity_fact("alpha", 30, 1)],
        alerts=[freshness_alert],
    )
    write_inbox_file(
        tmp_path / "players",
        PLAYER_EVENTS,
        [make_player_event(1, f"31 {hour}:00", 1) for hour in ("07", "10", "13")],
    )
    write_inbox_file(
        tmp_path / "runs",
        JOB_RUNS,
        [run(component, "31 07:00") for component in LIVENESS_WINDOW_HOURS],
    )
    streams = follow(lake.spark, f"{tmp_path}/players", PLAYER_EVENTS), follow(
        lake.spark, f"{tmp_path}/runs", JOB_RUNS
    )
    watch = partial(
        supervision.watch, lake, *streams, clock=[march_utc("31 14:00")], backlog=True
    )
    stop_before_publishing("alerts")
    with pytest.raises(Stopped):
        watch()
    watch()
    assert values(lake.read(ALERTS), "opened_at", "resolution_notified_at") == [
        (march_utc("31 09:00"), march_utc("31 10:15")),
        (march_utc("31 11:45"), march_utc("31 13:15")),
    ]
    assert values(lake.read(OUTBOX), "kind") == ["closing", "closing", "opening"]


def test_watch_opens_freshness_alert_when_idle_and_resolves_it_on_new_data(
    spark, lake_of, tmp_path
):
    lake = lake_of(
        game_mapping=[title(1)], fact_popularity=[make_popularity_fact("alpha", 31, 1)]
    )
    players_dir = tmp_path / "players"
    runs_dir = tmp_path / "runs"
    write_inbox_file(players_dir, PLAYER_EVENTS, [make_player_event(1, "31 10:00", 1)])
    write_inbox_file(
        runs_dir,
        JOB_RUNS,
        [run(component, "31 10:00") for component in LIVENESS_WINDOW_HOURS],
    )

    def fake_clock():
        yield march_utc("31 10:05")
        yield march_utc("31 12:00")
        write_inbox_file(
            players_dir, PLAYER_EVENTS, [make_player_event(1, "31 12:10", 1)]
        )
        for query in spark.streams.active:
            query.processAllAvailable()
        yield march_utc("31 12:15")

    streams = follow(spark, str(players_dir), PLAYER_EVENTS), follow(
        spark, str(runs_dir), JOB_RUNS
    )
    supervision.watch(lake, *streams, every=timedelta(seconds=0.2), clock=fake_clock())
    alerts = values(lake.read(ALERTS), "rule", "notified_at", "resolution_notified_at")
    assert alerts == [
        ("fraicheur_frequentation", march_utc("31 12:00"), march_utc("31 12:15"))
    ]
    assert values(lake.read(OUTBOX), "kind") == ["closing", "opening"]
    assert spark.streams.active == []


def test_watch_continues_when_notification_channel_fails(spark, lake_of, tmp_path):
    def failing_channel(_notification) -> bool:
        raise ConnectionError

    lake = lake_of()
    streams = follow(spark, f"{tmp_path}/players", PLAYER_EVENTS), follow(
        spark, f"{tmp_path}/runs", JOB_RUNS
    )
    supervision.watch(lake, *streams, channel=failing_channel, clock=[AS_OF])
    assert values(lake.read(ALERTS), "notified_at") == [None] * 5
    assert values(read_local_runs(lake), "component", "status") == [
        ("moteur_alertes", "success"),
        ("notificateur", "failed"),
    ]

import json
from decimal import Decimal

import pytest

from playmeter.plans.ingestion import queries
from playmeter.plans.ingestion.archive import (
    apply_retention,
    archive_polls,
    rejected_answers,
    usable_answers,
)
from playmeter.plans.ingestion.collectors import (
    REJECTED_OFFERS,
    collect_players,
    collect_prices,
    collect_viewers,
    folder_broker,
)
from playmeter.plans.ingestion.cycle import check_ingestion, run_ingestion
from playmeter.plans.ingestion.deliveries import (
    BAD_MESSAGES,
    GOOD_MESSAGES,
    sort_out_messages,
)
from playmeter.plans.ingestion.readings import title_players
from playmeter.plans.ingestion.repair import repair_silver
from playmeter.settings import AS_OF
from playmeter.sources.brokers import FolderBroker, from_kafka_records, to_kafka_records
from playmeter.sources.journal import read_local_runs
from playmeter.sources.messages import PLAYER_TOPIC, decode, encode
from playmeter.sources.tables import (
    API_CALLS,
    GAME_MAPPING,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    RAW_ARCHIVE,
    TOPIC_MESSAGES,
    VIEWER_EVENTS,
)
from tests.support import (
    Stopped,
    march_utc,
    make_api_call,
    make_df,
    message,
    make_player_event,
    make_player_call,
    make_price_call,
    make_price_snapshot,
    title,
    values,
    make_viewer_event,
    make_viewer_call,
)


@pytest.fixture
def polled(lake_of):
    calls = [
        make_player_call(1, "31 21:00:00.000123", 0),
        make_player_call(1, "31 21:00:00.000123", 5),
        make_player_call(2, "31 21:00", 9, result=42),
        make_viewer_call("77", "31 21:00", [3, 4]),
        make_viewer_call("77", "29 12:00", []),
        make_price_call(1, "31 02:30", final=1399),
        make_price_call(2, "31 02:30", final=-1),
    ]
    return lake_of(
        api_calls=calls, game_mapping=[title(1, twitch_game_id="77"), title(2)]
    )


def test_archive_preserves_payloads_and_is_idempotent(polled):
    assert archive_polls(polled, AS_OF).counts == {
        "rows": 6,
        "usable": 5,
        "rejected": 1,
    }
    archived_rows = values(polled.read(RAW_ARCHIVE))
    assert archive_polls(polled, march_utc("31 22:00")).counts["rows"] == 0
    assert values(polled.read(RAW_ARCHIVE)) == archived_rows
    assert set(values(usable_answers(polled), "call_id", "payload")) < set(
        values(polled.read(API_CALLS), "call_id", "payload")
    )
    assert values(rejected_answers(polled), "reject_reason") == ["result=42"]


def test_archive_since_timestamp_leaves_older_calls_for_backfill(polled):
    assert archive_polls(polled, AS_OF, since=march_utc("31 21:00")).counts["rows"] == 3
    assert archive_polls(polled, AS_OF).counts["rows"] == 3


def test_retention_deletes_only_expired_calls_and_is_idempotent(polled):
    archive_polls(polled, AS_OF)
    retained_rows = [
        row
        for row in values(polled.read(RAW_ARCHIVE))
        if march_utc("29 12:00") not in row
    ]
    assert apply_retention(polled, AS_OF).counts == {"days_rewritten": 1}
    assert values(polled.read(RAW_ARCHIVE)) == retained_rows
    assert values(apply_retention(polled, AS_OF).rows, "sum(expired_rows)") == [0]


@pytest.mark.parametrize("spec", [RAW_ARCHIVE, API_CALLS])
def test_retention_does_not_rewrite_other_sources(lake_of, spec):
    calls = [
        make_player_call(1, "30 12:00", 1),
        make_viewer_call("77", "30 12:00", []),
        make_viewer_call("77", "30 23:00", []),
    ]
    lake = lake_of(api_calls=calls)
    archive_polls(lake, AS_OF)
    before = lake.table(spec)
    apply_retention(lake, AS_OF, table=spec)
    assert values(lake.table(spec).added_since(before), "call_id") == [
        calls[2]["call_id"]
    ]
    assert values(lake.read(spec, [march_utc("30 00:00").date()]), "call_id") == [
        calls[0]["call_id"],
        calls[2]["call_id"],
    ]


def test_published_messages_contain_exactly_the_expected_fields(polled):
    assert collect_players(polled, AS_OF).counts == {"calls": 3, "published": 2}
    collect_viewers(polled, AS_OF, since=march_utc("31 00:00"))
    broker = folder_broker(polled)
    players, viewers = (
        values(broker.read(topic), "message_value")
        for topic in ("player_count", "viewer_count")
    )
    title_fields = {"steam_appid": 1, "unified_name": "Title 1"}
    assert json.loads(players[0]) == {
        **title_fields,
        "player_count": 0,
        "collected_at": "2025-03-31T21:00:00.000123+00:00",
    }
    viewer_fields = {"twitch_game_id": "77", "viewer_count": 7, "stream_count": 2}
    assert json.loads(viewers[0]) == {
        **title_fields,
        **viewer_fields,
        "collected_at": "2025-03-31T21:00:00.000000+00:00",
    }
    assert values(polled.read(RAW_ARCHIVE), "usable") == [False, True, True]


def test_republishing_does_not_reuse_offsets(polled):
    for _ in range(2):
        collect_players(polled, AS_OF, since=march_utc("31 00:00"))
    assert (
        len(set(values(folder_broker(polled).read("player_count"), "kafka_offset")))
        == 4
    )


def test_incremental_collection_publishes_only_new_calls_without_reading_topic(
    spark, polled, monkeypatch
):
    monkeypatch.delattr(FolderBroker, "read")
    assert collect_players(polled, AS_OF).counts == {"calls": 3, "published": 2}
    assert collect_players(polled, AS_OF).counts == {"calls": 0, "published": 0}
    polled.table(API_CALLS).append(
        make_df(spark, API_CALLS, [make_player_call(1, "20 12:00", 8)])
    )
    assert collect_players(polled, AS_OF).counts == {"calls": 1, "published": 1}


def test_archive_deduplicates_redelivered_calls(lake_of):
    first_call = make_player_call(1, "31 21:00", 5)
    lake = lake_of(
        api_calls=[first_call, first_call, make_player_call(1, "31 21:00", 6)]
    )
    assert values(archive_polls(lake, AS_OF).rows, "call_id") == [first_call["call_id"]]


def test_json_parsing_rejects_trailing_data_but_allows_duplicate_keys(spark, lake_of):
    # Synthetic payloads, half of them deliberately corrupted.
    response_json = (
        '{"note": 1, "note": 2, "response": {"player_count": 5, "result": 1}}'
    )
    message_json = '{"note": 1, "note": 2, "steam_appid": 1, "player_count": 5, "collected_at": "2025-03-31T10:00:00Z"}'
    lake = lake_of(
        game_mapping=[title(1)],
        api_calls=[
            make_api_call("steam_player_count", n, "31 10:00", body)
            for n, body in enumerate([response_json, f"{response_json}]<p>"])
        ],
        topic_messages=[
            message("player_count", "31 10:00", value)
            for value in (message_json, f"{message_json}] junk")
        ],
    )
    archived_df = queries.archive_api_calls(spark, lake.root)
    assert values(archived_df, "identifier", "reject_reason") == [
        ("0", None),
        ("1", "unreadable"),
    ]
    assert values(
        queries.message_quarantine(spark, lake.root),
        "reason",
        "right(message_value, 4)",
    ) == [("unreadable", "junk")]


def test_int64_overflow_is_rejected_instead_of_defaulted(lake_of):
    offers = [
        {"initial": 10**20},
        {"discount_percent": 10**20},
        {"initial": -(10**45)},
        {"final": 2**63},
    ]
    offers.append({"initial": "a word"})
    calls = [
        make_price_call(1, f"31 0{hour}:00", **{"final": 100, **offer})
        for hour, offer in enumerate(offers)
    ]
    lake = lake_of(api_calls=calls, game_mapping=[title(1)])
    assert values(
        collect_prices(lake, AS_OF).rows, "collected_at", "price_initial"
    ) == [(march_utc("31 04:00"), 1)]
    reasons = [
        reason for _, reason in values(lake.read(REJECTED_OFFERS), "call_id", "reason")
    ]
    assert reasons == [
        "price_too_large",
        "discount_out_of_range",
        "negative_price",
        "price_too_large",
    ]


def test_viewer_collector_succeeds_without_resolved_titles(lake_of):
    lake = lake_of(
        api_calls=[make_viewer_call("77", "31 21:00", [1])], game_mapping=[title(1)]
    )
    assert collect_viewers(lake, AS_OF).counts == {"calls": 1, "published": 0}
    assert values(read_local_runs(lake), "status") == ["success"]


def test_events_round_trip_through_kafka_sink_and_source_schemas(polled):
    sent_df = to_kafka_records(
        encode(
            title_players(polled.read(API_CALLS), polled.read(GAME_MAPPING)),
            PLAYER_TOPIC,
        )
    )
    assert values(sent_df, "key", "headers[0].key") == [("1", "call_id")] * 2
    metadata_exprs = (
        "'player_count' AS topic",
        "0 AS `partition`",
        "0L AS `offset`",
        "now() AS `timestamp`",
    )
    received_df = from_kafka_records(
        sent_df.selectExpr(
            "binary(key) AS key", "binary(value) AS value", *metadata_exprs
        )
    )
    collected_at = march_utc("31 21:00:00.000123")
    assert values(decode(received_df), "player_count", "collected_at", "reason") == [
        (0, collected_at, None),
        (5, collected_at, None),
    ]


def test_prices_are_inserted_and_quarantined_idempotently(polled):
    assert collect_prices(polled, AS_OF).counts == {"inserted": 1, "quarantined": 1}
    assert collect_prices(polled, AS_OF).counts == {"inserted": 0, "quarantined": 0}
    price = Decimal("13.99")
    assert values(
        polled.read(PRICE_SNAPSHOTS), "price_final", "price_initial", "currency"
    ) == [(price, price, "EUR")]
    assert values(polled.read(REJECTED_OFFERS), "reason") == ["negative_price"]


def test_interrupted_ingestion_recovers_on_next_run(polled, stop_before_publishing):
    stop_before_publishing("player_events")
    with pytest.raises(Stopped):
        run_ingestion(polled, AS_OF)
    assert run_ingestion(polled, AS_OF).failures == []
    assert values(polled.read(PLAYER_EVENTS), "player_count", "ingested_at") == [
        (0, AS_OF)
    ]
    assert values(polled.read(VIEWER_EVENTS), "viewer_count") == [0, 7]
    assert polled.read(RAW_ARCHIVE).count() == 4
    assert check_ingestion(polled, AS_OF).failures == []


def test_viewer_feed_failure_is_journaled_and_does_not_block_player_feed(polled):
    class FailingViewerBroker(FolderBroker):
        def publish(self, topic, messages):
            if topic == "viewer_count":
                raise Stopped(topic)
            super().publish(topic, messages)

    outcome = run_ingestion(
        polled, AS_OF, broker=FailingViewerBroker(polled.spark, f"{polled.root}/topics")
    )
    assert outcome.failures == []
    assert values(outcome.rows, "topic", "inserted") == [
        ("player_count", 1),
        ("viewer_count", 0),
    ]
    statuses = dict(values(read_local_runs(polled), "component", "status"))
    assert statuses == {
        "steam_producer": "success",
        "twitch_producer": "failed",
        "kafka_to_postgres": "success",
    }


def test_ingestion_fails_when_no_rows_are_loaded(lake_of):
    lake = lake_of(
        api_calls=[make_player_call(1, "31 21:00", 1, result=42)],
        game_mapping=[title(1)],
    )
    assert check_ingestion(lake, AS_OF).failures == [
        "freshness",
        "kafka_to_postgres",
        "player_rows",
        "steam_producer",
    ]
    assert run_ingestion(lake, AS_OF).failures == ["player_count"]


def test_every_message_is_classified_as_either_valid_or_invalid(sample_lake):
    sort_out_messages(sample_lake)
    valid_keys, invalid_keys = (
        values(sample_lake.read(spec), *TOPIC_MESSAGES.key)
        for spec in (GOOD_MESSAGES, BAD_MESSAGES)
    )
    assert valid_keys and invalid_keys
    assert sorted(valid_keys + invalid_keys) == sorted(
        set(values(sample_lake.read(TOPIC_MESSAGES), *TOPIC_MESSAGES.key))
    )


def test_repair_upserts_missing_and_mismatched_rows_and_is_idempotent(lake_of):
    lake = lake_of(
        api_calls=[
            make_player_call(1, "31 10:00", 5),
            make_player_call(1, "31 11:00", 6),
            make_viewer_call("77", "31 10:00", [1, 2]),
            make_price_call(1, "31 02:30", final=500, discount_percent=50),
        ],
        game_mapping=[title(1, twitch_game_id="77")],
        player_events=[
            make_player_event(1, "31 10:00", 50),
            make_player_event(1, "31 12:00", 7),
            make_player_event(1, "01 00:00", 8),
        ],
        viewer_events=[make_viewer_event(1, "31 10:00", 30)],
        price_snapshots=[make_price_snapshot(1, "31 02:30", "50.00")],
    )
    assert repair_silver(lake, AS_OF).counts == {"rows": 4, "missing": 1, "differs": 3}
    assert values(lake.read(PLAYER_EVENTS), "player_count") == [5, 6, 7, 8]
    assert values(lake.read(VIEWER_EVENTS), "viewer_count", "stream_count") == [(3, 2)]
    assert values(lake.read(PRICE_SNAPSHOTS), "price_final", "discount_percent") == [
        (Decimal(5), 50)
    ]
    assert repair_silver(lake, AS_OF).counts == {"rows": 4, "missing": 0, "differs": 0}


def test_repair_rebuilds_silver_from_archive_alone(spark, polled):
    archive_polls(polled, AS_OF)
    polled.table(API_CALLS).replace(make_df(spark, API_CALLS, []))
    assert repair_silver(polled, AS_OF, table=RAW_ARCHIVE).counts == {
        "rows": 4,
        "missing": 4,
        "differs": 0,
    }
    assert values(polled.read(VIEWER_EVENTS), "viewer_count") == [0, 7]


def test_decode_rejects_out_of_range_timestamps(spark):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
    ]
    payloads = [
        {"steam_appid": 1, "player_count": count, "collected_at": ts}
        for count, ts in enumerate(timestamps)
    ]
    messages_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [message("player_count", "31 00:00", value) for value in payloads],
    )
    assert values(decode(messages_df), "player_count", "reason") == [
        (0, None),
        (1, "bad_type"),
        (2, "bad_type"),
    ]

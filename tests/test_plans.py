"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.catalogue import QUERIES
from playmeter.operators import lookup
from playmeter.operators.components import with_lowest_neighbour
from playmeter.operators.upsert import assign_from_source, upsert
from playmeter.plans.ingestion.archive import archive_calls
from playmeter.plans.quality.cleanup import vetted
from playmeter.plans.warehouse.dashboard import (
    DAILY_MEANS,
    GAME_ATTRIBUTES,
    publish_popularity_view,
)
from playmeter.settings import AS_OF
from playmeter.sources.lake import Lake, Table
from playmeter.sources.messages import decode
from playmeter.sources.sinks import filter_new_rows
from playmeter.sources.tables import (
    API_CALLS,
    GAME_MAPPING,
    PLAYER_EVENTS,
    TOPIC_MESSAGES,
)
from tests.support import make_df, make_player_event, make_player_message, title


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan (the final AQE plan, once collected)."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def cramped(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling auto broadcast and lowering the skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize(
    ("name", "pushed", "never_read"),
    [
        ("source_health", "GreaterThanOrEqual(collected_at", "received_at"),
        ("collection_completeness", "GreaterThan(collected_at", "player_count"),
        ("ingest_latency", "GreaterThan(collected_at", "steam_appid"),
        ("events_per_hour", "LessThanOrEqual(collected_at", "steam_appid"),
        ("component_reliability", "GreaterThan(started_at", "error_message"),
        ("promotion_entry_gate", "GreaterThanOrEqual(collected_at", "player_count"),
        ("title_scorecard", "GreaterThanOrEqual(collected_at", "ingested_at"),
        ("audience_concentration", "EqualTo(source,twitch_viewers)", "http_status"),
    ],
)
def test_queries_push_down_filters_and_prune_columns(
    cramped, folders, plan_of, name, pushed, never_read
):
    plan = plan_of(QUERIES[name](cramped, str(folders["sample"])))
    assert pushed in plan
    assert not re.search(f"ReadSchema: .*{never_read}", plan)


@pytest.mark.parametrize(
    "name",
    [
        "genre_ranking",
        "promotion_effect",
        "completeness_history",
        "platform_status",
        "gold_lag",
    ],
)
def test_multi_table_reports_avoid_cross_joins_and_python_udfs(
    cramped, folders, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        plan_of(QUERIES[name](cramped, str(folders["sample"]))),
    )


def test_decode_parses_json_once_when_filtered(sample_lake, plan_of):
    valid_df = decode(sample_lake.read(TOPIC_MESSAGES)).filter(
        "reason IS NULL AND player_count > 0"
    )
    assert plan_of(valid_df).count("parseJson") == 1


def test_filter_new_rows_reads_only_matching_day_partitions(spark, lake_of):
    table = lake_of().table(PLAYER_EVENTS)
    table.append(
        make_df(
            spark,
            PLAYER_EVENTS,
            [make_player_event(1, f"0{day} 12:00", day) for day in (1, 2, 3)],
        )
    )
    incoming_df = make_df(
        spark,
        PLAYER_EVENTS,
        [make_player_event(1, "01 12:00", 0), make_player_event(1, "03 13:00", 0)],
    )
    input_files = filter_new_rows(table, incoming_df, ["event_id"]).inputFiles()
    assert sorted(path.split("/")[-2] for path in input_files) == [
        "utc_day=2025-03-01",
        "utc_day=2025-03-03",
    ]


def test_upsert_splits_skewed_partition_and_reuses_source_exchange(cramped, plan_of):
    df = cramped.range(60_000, numPartitions=8)
    target_df = df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")
    source_df = df.groupBy((F.col("id") % 100).alias("key")).agg(
        F.sum("id").alias("value")
    )
    merged_df = upsert(target_df, source_df, ["key"], assign_from_source(["value"]))
    assert len(merged_df.collect()) == 60_000 + len(range(3, 100, 3))
    plan = plan_of(merged_df)
    assert "skew=true" in plan and "ReusedExchange" in plan


@pytest.mark.parametrize(
    ("name", "table", "scans", "shuffles"),
    [
        ("genre_ranking", "fact_popularity", 1, 4),
        ("gold_data_contracts", "fact_popularity", 2, 6),
        ("gold_integrity_checks", "fact_popularity", 1, 3),
        ("platform_status", "player_events", 3, 11),
        ("promotion_periods", "price_snapshots", 1, 1),
    ],
)
def test_reports_stay_within_scan_and_shuffle_limits(
    spark, folders, plan_of, name, table, scans, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = QUERIES[name](session, str(folders["sample"]))
    df.collect()
    plan = plan_of(df)
    assert len(re.findall(f"FileScan .*/{table}.parquet", plan)) == scans
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles


def test_decode_avoids_skew_from_hot_key_and_malformed_messages(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    messages = [
        make_player_message(1 if i % 2 else "unreadable", "31 10:00", i)
        for i in range(6_000)
    ]
    decoded_df = decode(
        make_df(session, TOPIC_MESSAGES, messages),
        make_df(session, GAME_MAPPING, [title(1)]),
    )
    row_counts = Counter(
        (row.reason, row.task)
        for row in decoded_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert row_counts.total() == 6_000 and max(row_counts.values()) < 1_000


@pytest.mark.parametrize(
    ("join", "hot"),
    [
        (lambda facts_df, games_df: upsert(facts_df, games_df, ["game_id"], {}), "0"),
        (lambda facts_df, games_df: publish_popularity_view(games_df, facts_df), "0"),
        (vetted, "0"),
        (vetted, "NULL"),
    ],
    ids=["upsert", "dashboard", "cleanup", "cleanup of null keys"],
)
def test_fact_joins_avoid_hot_key_skew_without_aqe(spark, monkeypatch, join, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    monkeypatch.setattr(lookup, "MAX_UNSPLIT_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    fact_exprs = (f"1 AS {name}" for name in ("day", *DAILY_MEANS))
    facts_df = session.range(9_000, numPartitions=30).selectExpr(
        f"IF(id % 3 = 0, {hot}, id % 100) AS game_id", *fact_exprs
    )
    games_df = session.range(100).selectExpr(
        *(f"id AS {name}" for name in ("game_id", "survivor", *GAME_ATTRIBUTES))
    )
    row_counts = Counter(
        row.task
        for row in join(facts_df, games_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert row_counts.total() == 9_000 and max(row_counts.values()) < 1_200


@pytest.mark.parametrize(
    ("end", "other", "lowest"),
    [("low", "id + 1 AS high", None), ("high", "-id - 1 AS low", -9_000)],
)
def test_lowest_neighbour_avoids_high_degree_vertex_skew_without_aqe(
    spark, monkeypatch, end, other, lowest
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(lookup, "MAX_UNSPLIT_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    star_edges_df = session.range(9_000).selectExpr(f"id DIV 9000 AS {end}", other)
    edges = (
        with_lowest_neighbour(star_edges_df, end)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(edge.lowest for edge in edges) == {lowest: 9_000}
    assert max(Counter(edge.task for edge in edges).values()) < 3_000


def test_dashboard_view_pushes_filters_down_to_large_fact_table(
    cramped, folders, plan_of, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_UNSPLIT_BYTES", 0)
    QUERIES["popularity_dashboard_view"](cramped, str(folders["sample"]))
    filtered_df = cramped.sql(
        "SELECT * FROM popularity_dashboard WHERE day = DATE '2025-03-30'"
    )
    [scan] = re.findall("FileScan .*/fact_popularity.parquet.*", plan_of(filtered_df))
    assert "EqualTo(day,2025-03-30)" in scan and "max_player_count" not in scan


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_archive_calls_does_not_sort_payloads(
    cramped, folders, plan_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    lake = Lake(cramped, str(folders["awkward"])).branch()
    archive_calls(lake, lake.read(API_CALLS).limit(5), AS_OF)
    monkeypatch.setattr(Table, "append", lambda _, df, *batch, **metrics: plan_of(df))
    even_df, odd_df = (
        lake.read(API_CALLS).filter(F.col("call_id") % 2 == remainder)
        for remainder in (0, 1)
    )
    plan = archive_calls(lake, even_df.union(odd_df), AS_OF)
    assert "HashJoin" in plan and "Sort" not in plan
    assert ("hashpartitioning" in plan) == (broadcast_rows == 0)

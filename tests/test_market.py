"""Test approximate aggregates against exact values, and models against held-out data or synthetic ground truth."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmeter.functions.instants import DAY
from playmeter.plans.market import queries
from playmeter.plans.market.estimates import (
    TITLE_SKETCHES,
    build_daily_title_sketches,
    sketch_titles,
    estimate_distinct_titles,
)
from playmeter.plans.market.forecast import forecast_day, forecast_players
from playmeter.plans.market.rhythms import (
    ACTIVITY_CENTROIDS,
    SHARE_COLUMNS,
    assign_clusters,
    cluster_rhythms,
    build_activity_profiles,
)
from playmeter.sources.lake import Lake
from playmeter.sources.tables import PLAYER_EVENTS, READING_KEY, VIEWER_EVENTS
from tests.support import (
    make_api_call,
    connect_duckdb,
    make_df,
    make_player_event,
    records,
    values,
)

FIRST_FORECAST_DAY = date(2025, 3, 25)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, folder):
    latencies = defaultdict(list)
    for feed, spec in (("players", PLAYER_EVENTS), ("viewers", VIEWER_EVENTS)):
        for collected_at, ingested_at in values(
            Lake(spark, str(folder)).read(spec), "collected_at", "ingested_at"
        ):
            latencies[feed, collected_at.date()].append(
                (ingested_at - collected_at).total_seconds()
            )
    rows = records(queries.approx_latency_percentiles(spark, str(folder)))
    assert len(rows) == len(latencies)
    for row in rows:
        exact = sorted(latencies[row["feed"], row["day"]])
        assert row["events"] == len(exact)
        for column, quantile in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(exact))
            max_rank = math.ceil((quantile + 0.005) * len(exact))
            assert exact[max(min_rank, 1) - 1] <= row[column] <= exact[max_rank - 1]


def test_approx_distinct_titles_are_within_tolerance(spark, folder):
    events = (
        connect_duckdb(folder)
        .sql(
            "SELECT timezone('UTC', collected_at)::DATE, steam_appid FROM player_events"
        )
        .fetchall()
    )
    rows = records(queries.approx_titles_seen(spark, str(folder)))
    assert sum(row["events"] for row in rows) == len(events)
    for row in rows:
        for column, lookback_days in (
            ("titles_day", 0),
            ("titles_week", 6),
            ("titles_to_date", 999),
        ):
            window_start = row["day"] - lookback_days * DAY
            assert is_within_tolerance(
                row[column],
                len(
                    {
                        appid
                        for day, appid in events
                        if window_start <= day <= row["day"]
                    }
                ),
            )


def test_sketch_size_is_bounded_and_weekly_window_spans_seven_calendar_days(spark):
    day_expr = "element_at(array(0, 6, 7), CAST(id div 100000 AS int) + 1)"
    events_df = spark.range(300_000).selectExpr(
        "id AS steam_appid", f"timestamp_seconds({day_expr} * 86400) AS collected_at"
    )
    sketches_df = build_daily_title_sketches(events_df)
    assert max(values(sketches_df, "length(titles)")) < 20_000
    estimates = values(
        estimate_distinct_titles(sketches_df), "day", "titles_week", "titles_to_date"
    )
    for (_, weekly, to_date), expected in zip(
        estimates, [(1, 1), (2, 2), (2, 3)], strict=True
    ):
        assert is_within_tolerance(
            weekly, expected[0] * 100_000
        ) and is_within_tolerance(to_date, expected[1] * 100_000)


def test_incremental_update_preserves_existing_sketches(spark, lake_of):
    lake = lake_of(player_events=[make_player_event(1, "01 00:00", 0)])
    sketch_titles(lake)
    lake.table(PLAYER_EVENTS).replace(
        make_df(spark, PLAYER_EVENTS, [make_player_event(2, "02 00:00", 0)])
    )
    assert values(sketch_titles(lake, [date(2025, 3, 2)]).rows, "titles_to_date") == [
        1,
        2,
    ]
    assert lake.read(TITLE_SKETCHES).count() == 2


def test_approx_distinct_broadcasters_are_within_tolerance(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT identifier, count(channel), count(DISTINCT channel)
        FROM (SELECT identifier, unnest(try_cast(payload AS JSON) ->> '$.data[*].user_id') AS channel
            FROM api_calls WHERE source = 'twitch_viewers' AND call_error IS NULL)
        WHERE channel IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    estimates = values(queries.approx_distinct_broadcasters(spark, str(folder)))
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:2] == expected[:2] and is_within_tolerance(
            estimate[2], expected[2]
        )


def test_broadcaster_count_includes_empty_ids_and_excludes_nulls(spark, lake_of):
    streams = [{"user_id": ""}, {"user_id": ""}, {"user_id": None}, {}]
    lake = lake_of(
        api_calls=[make_api_call("twitch_viewers", "77", "31 00:00", {"data": streams})]
    )
    assert values(queries.approx_distinct_broadcasters(spark, lake.root)) == [
        ("77", 2, 1)
    ]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_forecast_beats_naive_baseline_on_held_out_days(spark, data_root, sample):
    outcome = forecast_players(
        Lake(spark, str(data_root / sample)).branch(), FIRST_FORECAST_DAY
    )
    daily_means = connect_duckdb(data_root / sample).sql(
        """SELECT steam_appid, timezone('UTC', collected_at)::DATE,
            (round(100 * sum(player_count) / count(*)) / 100)::DECIMAL(12, 2) FROM player_events GROUP BY ALL"""
    )
    means = {(appid, day): mean for appid, day, mean in daily_means.fetchall()}
    rows = values(outcome.rows)
    assert [row[:4] for row in rows] == sorted(
        (appid, day, mean, means[appid, day - DAY])
        for (appid, day), mean in means.items()
        if day >= FIRST_FORECAST_DAY and (appid, day - DAY) in means
    )
    actual, previous, predicted = np.log1p(
        np.array([row[2:] for row in rows], dtype=float)
    ).T
    model_rmsle, baseline_rmsle = (
        math.sqrt(np.mean((forecast - actual) ** 2))
        for forecast in (predicted, previous)
    )
    assert predicted.min() >= 0 and model_rmsle <= 0.95 * baseline_rmsle
    assert (
        outcome.counts["model_error"],
        outcome.counts["baseline_error"],
    ) == pytest.approx((model_rmsle, baseline_rmsle))


def test_forecast_does_not_leak_same_day_or_future_data(sample_lake):
    def get_predictions(condition: str, df) -> list[float]:
        return [
            row[2]
            for row in values(df.filter(condition), "steam_appid", "day", "predicted")
        ]

    before_df = forecast_players(sample_lake, FIRST_FORECAST_DAY).rows
    for spec, count_col in (
        (PLAYER_EVENTS, "player_count"),
        (VIEWER_EVENTS, "viewer_count"),
    ):
        table = sample_lake.table(spec)
        days = [date(2025, 3, 27)]
        table.replace(
            table.read(days).withColumn(count_col, F.col(count_col) * 9 + 1), days
        )
    after_df = forecast_players(sample_lake, FIRST_FORECAST_DAY).rows
    assert get_predictions("day(day) <= 27", after_df) == pytest.approx(
        get_predictions("day(day) <= 27", before_df), rel=1e-9
    )
    assert get_predictions("day(day) = 28", after_df) != pytest.approx(
        get_predictions("day(day) = 28", before_df)
    )


def test_future_day_forecast_matches_backtest(spark, sample_lake):
    last_day = date(2025, 3, 31)
    backtest = dict(
        values(forecast_players(sample_lake, last_day).rows, "steam_appid", "predicted")
    )
    for spec in (PLAYER_EVENTS, VIEWER_EVENTS):
        sample_lake.table(spec).replace(make_df(spark, spec, []), [last_day])
    forecast = dict(
        values(forecast_day(sample_lake, last_day).rows, "steam_appid", "predicted")
    )
    assert set(forecast) == set(
        values(sample_lake.read(PLAYER_EVENTS, [last_day - DAY]), "steam_appid")
    )
    assert backtest and {appid: forecast[appid] for appid in backtest} == pytest.approx(
        backtest, rel=1e-9
    )


def test_edge_case_predictions_are_finite_and_cover_all_previous_day_titles(
    spark, folders
):
    folder = str(folders["awkward"])
    observed_keys = {
        (appid, ts.date())
        for appid, ts in values(Lake(spark, folder).read(PLAYER_EVENTS), *READING_KEY)
    }
    next_day_keys = {
        (appid, day + DAY)
        for appid, day in observed_keys
        if day + DAY >= FIRST_FORECAST_DAY
    }
    backtest = values(
        queries.next_day_player_forecast(spark, folder),
        "steam_appid",
        "day",
        "predicted",
    )
    forecast = values(
        queries.player_outlook(spark, folder), "steam_appid", "day", "predicted"
    )
    assert [row[:2] for row in backtest] == sorted(next_day_keys & observed_keys)
    assert [row[:2] for row in forecast] == sorted(
        key for key in next_day_keys if key[1] == date(2025, 4, 1)
    )
    assert all(0 <= row[2] < math.inf for row in backtest + forecast)


def test_forecast_falls_back_to_naive_baseline_without_training_data(lake_of):
    lake = lake_of(
        player_events=[
            make_player_event(1, "25 00:00", 8),
            make_player_event(1, "26 00:00", -3),
            make_player_event(1, "27 00:00", 5),
        ]
    )
    assert values(
        forecast_players(lake, FIRST_FORECAST_DAY).rows, "predicted"
    ) == pytest.approx([0, 8])


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_activity_clusters_explain_most_of_the_variance(spark, data_root, sample):
    rows = np.array(
        values(
            queries.daily_rhythm_clusters(spark, str(data_root / sample)),
            *SHARE_COLUMNS,
            "cluster",
        )
    )
    profiles, clusters = rows[:, :-1], rows[:, -1]

    def sum_squared_deviations(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert sum(
        sum_squared_deviations(profiles[clusters == label]) for label in range(4)
    ) <= 0.4 * sum_squared_deviations(profiles)


def test_clustering_recovers_synthetic_patterns_regardless_of_scale_or_input_order(
    spark, lake_of
):
    def make_peak_events(
        appid: int, peak_block: int, size: int, blocks: int = 4
    ) -> list[dict]:
        return [
            make_player_event(
                appid, f"01 {6 * b:02d}:00", size * (7 if b == peak_block else 1)
            )
            for b in range(blocks)
        ]

    events = [
        event
        for appid in range(12)
        for event in make_peak_events(appid, appid % 4, 10 ** (appid // 4))
    ]
    events += make_peak_events(50, 0, size=0) + make_peak_events(
        51, 0, size=1, blocks=3
    )
    lake = lake_of(player_events=events)
    rows = values(cluster_rhythms(lake).rows)
    clusters = [row[-1] for row in rows]
    assert rows[0][:-1] == pytest.approx((0, 0.7, 0.1, 0.1, 0.1))
    assert sorted(clusters[:4]) == [0, 1, 2, 3] and clusters == clusters[:4] * 3
    assert values(cluster_rhythms(lake_of(player_events=events[::-1])).rows) == rows
    new_profile_df = build_activity_profiles(
        make_df(spark, PLAYER_EVENTS, make_peak_events(99, 2, size=3))
    )
    assert values(
        assign_clusters(new_profile_df, lake.read(ACTIVITY_CENTROIDS)), "cluster"
    ) == [clusters[2]]

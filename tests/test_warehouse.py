from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from playmeter.catalogue import JOBS
from playmeter.plans.supervision.queries import gold_lag
from playmeter.plans.warehouse import queries
from playmeter.plans.warehouse.backfill import (
    TITLE_PLAYERS,
    TITLE_POPULARITY,
    backfill_days,
    correct_late_days,
    promote_on_time,
)
from playmeter.plans.warehouse.catch_up import catch_up
from playmeter.plans.warehouse.daily import aggregate_daily_players
from playmeter.plans.warehouse.dimensions import load_games
from playmeter.plans.warehouse.facts import load_popularity, load_prices
from playmeter.plans.warehouse.history import promote_history, promote_players
from playmeter.plans.warehouse.nightly import REJECTED_PRICES, EmptyDay, promote_day
from playmeter.plans.warehouse.ranking import GENRE_RANKING, build_latest_ranking
from playmeter.plans.warehouse.rebuild import rebuild_layers
from playmeter.settings import AS_OF
from playmeter.sources.journal import read_local_runs
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    DIM_GAMES,
    DIM_STORES,
    FACT_POPULARITY,
    FACT_PRICES,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    VIEWER_EVENTS,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    march_utc,
    connect_duckdb,
    make_popularity_fact,
    make_df,
    make_game,
    make_player_event,
    make_price_fact,
    make_price_snapshot,
    title,
    values,
    make_viewer_event,
)

DAY = date(2025, 3, 30)
STAR_SCHEMA_TABLES = (DIM_GAMES, DIM_STORES, FACT_POPULARITY, FACT_PRICES)


@pytest.fixture
def lake(lake_of) -> Lake:
    return lake_of(
        game_mapping=[title(1, genre="Action"), title(2, genre="Action")],
        player_events=[
            make_player_event(1, "29 12:00", 7),
            make_player_event(1, "30 01:00", 1),
            make_player_event(1, "30 02:00", 2),
            make_player_event(2, "30 01:00", 0),
        ],
        viewer_events=[make_viewer_event(1, "30 01:00", 4)],
        price_snapshots=[
            make_price_snapshot(1, "30 02:30", "5.00", 50),
            make_price_snapshot(2, "30 02:30", "0.00"),
        ],
        dim_games=[make_game("alpha", 1, metacritic_score=80)],
        fact_popularity=[
            make_popularity_fact("alpha", 29, 99, avg_viewer_count=Decimal(9)),
            make_popularity_fact("alpha", 30, 99),
        ],
        fact_prices=[make_price_fact("alpha", "30 02:30", "9.00", currency="GBP")],
    )


def collect_star_schema_rows(lake: Lake) -> list:
    return [values(lake.table(spec).read()) for spec in STAR_SCHEMA_TABLES]


def test_ranking_computes_trailing_mean_rank_and_genre_share(spark):
    games = [
        make_game("alpha", 1, genre="Roguelike"),
        make_game("beta", 2, genre="Roguelike"),
        make_game("gamma", 3, genre="Puzzle"),
    ]
    facts = [
        make_popularity_fact(game_id, day, player_count)
        for day in range(1, 9)
        for game_id, player_count in [("alpha", 100 * day), ("beta", 50), ("gamma", 10)]
    ]
    ranking_df = build_latest_ranking(
        make_df(spark, FACT_POPULARITY, facts), make_df(spark, DIM_GAMES, games)
    )
    assert values(
        ranking_df, "game_id", "trailing_mean", "genre_rank", "genre_share_pct"
    ) == [
        ("alpha", 500, 1, Decimal("94.1")),
        ("beta", 50, 2, Decimal("5.9")),
        ("gamma", 10, 1, 100),
    ]


def test_promote_day_updates_only_target_day(lake):
    assert promote_day(lake, DAY, AS_OF).failures == []
    facts = values(
        lake.read(FACT_POPULARITY), "day(day)", "avg_player_count", "avg_viewer_count"
    )
    assert facts == [(29, 99, 9), (30, 0, None), (30, Decimal("1.5"), 4)]
    assert values(lake.read(FACT_PRICES), "price", "currency", "promotion_flag") == [
        (5, "GBP", True)
    ]
    assert values(lake.read(REJECTED_PRICES), "steam_appid") == [2]
    assert values(
        lake.read(DIM_GAMES).filter("steam_appid = 1"), "game_id", "metacritic_score"
    ) == [("alpha", 80)]
    runs = values(
        read_local_runs(lake), "component", "subject", "records_in", "records_written"
    )
    assert runs == [("snowpark_promotion", "2025-03-30", 4, 3)]


def test_promote_day_retry_matches_uninterrupted_run(lake, stop_before_publishing):
    baseline_lake = lake.branch()
    promote_day(baseline_lake, DAY, AS_OF)
    stop_before_publishing("fact_popularity")
    with pytest.raises(Stopped):
        promote_day(lake, DAY, AS_OF)
    promote_day(lake, DAY, AS_OF)
    assert collect_star_schema_rows(lake) == collect_star_schema_rows(baseline_lake)
    assert lake.read(REJECTED_PRICES).count() == 1


@pytest.mark.parametrize("promote", [promote_day, promote_history])
def test_empty_day_raises_before_writing(lake, promote):
    rows_before = collect_star_schema_rows(lake)
    with pytest.raises(EmptyDay, match="2025-03-16"):
        promote(lake, date(2025, 3, 16), AS_OF)
    assert collect_star_schema_rows(lake) == rows_before


def test_empty_day_query_returns_empty_df_with_same_schema(spark, lake):
    empty_day_df = queries.promote_gold_daily(
        spark, lake.root, as_of=march_utc("17 03:00")
    )
    assert (
        empty_day_df.isEmpty()
        and empty_day_df.dtypes == queries.promote_gold_daily(spark, lake.root).dtypes
    )


def test_promote_day_reports_all_failed_checks_and_still_returns_rows(sample_lake):
    result = promote_day(sample_lake, DAY, AS_OF)
    assert result.failures == [
        "popularity_grain_repeated",
        "popularity_negative",
        "popularity_orphan",
        "price_not_positive",
    ]
    assert not result.rows.isEmpty()
    assert values(read_local_runs(sample_lake), "status", "error_message") == [
        ("failed", f"ChecksFailed: {', '.join(result.failures)}")
    ]


def test_promote_history_is_idempotent_and_writes_ranking(lake):
    assert promote_history(lake, DAY, AS_OF).failures == ["price_not_positive"]
    first_run_rows = collect_star_schema_rows(lake)
    assert values(promote_history(lake, DAY, AS_OF).rows, "sum(inserted)") == [0]
    assert collect_star_schema_rows(lake) == first_run_rows
    assert values(
        lake.read(GENRE_RANKING), "genre_rank", "unified_name", "trailing_mean"
    ) == [
        (1, "Title 1", Decimal("4.25")),
        (2, "Title 2", 0),
    ]
    runs = values(read_local_runs(lake), "component", "status", "error_message")
    assert (
        runs
        == [("snowpark_promotion", "failed", "ChecksFailed: price_not_positive")] * 2
    )


@pytest.mark.parametrize(
    "promote", [promote_day, promote_history, lambda lake, *_: load_prices(lake)]
)
def test_price_facts_reuse_existing_store_id(spark, lake, promote):
    lake.table(DIM_STORES).replace(
        make_df(spark, DIM_STORES, [{"store_id": "other", "name": "Steam"}])
    )
    lake.table(FACT_PRICES).replace(
        make_df(
            spark,
            FACT_PRICES,
            [make_price_fact("alpha", "30 02:30", "9", store_id="other")],
        )
    )
    promote(lake, DAY, AS_OF)
    assert values(lake.read(FACT_PRICES).filter("price > 0"), "store_id", "price") == [
        ("other", 5)
    ]
    assert values(lake.read(DIM_STORES), "store_id") == ["other"]


def test_catch_up_resumes_after_interruption_and_logs_empty_days(
    lake, stop_before_publishing
):
    first_day = date(2025, 3, 28)
    baseline_lake = lake.branch()
    result = catch_up(baseline_lake, first_day, DAY, AS_OF)
    assert [row[1:] for row in values(result.rows)] == [
        (False, 0, 0, 0, 0, None, None),
        (True, 0, 1, 0, 1, 7, None),
        (True, 1, 1, 0, 2, Decimal("1.5"), 4),
    ]
    assert result.counts == {
        "dim_games": 2,
        "dim_stores": 1,
        "fact_popularity": 3,
        "fact_prices": 1,
    }
    assert (
        result.failures
        == values(read_local_runs(baseline_lake).filter("status = 'failed'"), "subject")
        == ["2025-03-28"]
    )
    assert values(baseline_lake.read(DIM_STORES), "left(base_url, 8)") == ["https://"]
    stop_before_publishing("fact_popularity")
    with pytest.raises(Stopped):
        catch_up(lake, first_day, DAY, AS_OF)
    catch_up(lake, first_day, DAY, AS_OF)
    rerun_df = catch_up(lake, first_day, DAY, AS_OF).rows
    assert values(
        rerun_df, "sum(facts_inserted + facts_corrected + prices_inserted)"
    ) == [0]
    assert collect_star_schema_rows(lake) == collect_star_schema_rows(baseline_lake)


def test_backfill_and_late_corrections_update_ranking_and_gold_lag(spark, lake_of):
    lake = lake_of(
        game_mapping=[title(1)],
        dim_games=[make_game("alpha", 1)],
        fact_popularity=[make_popularity_fact("alpha", 20, 1)],
        player_events=[make_player_event(1, "25 12:00", 10)],
    )

    def get_avg_players_and_lag() -> list:
        ranking_df = queries.genre_ranking(spark, lake.root)
        lag_df = gold_lag(spark, lake.root)
        return values(ranking_df, "avg_player_count") + values(lag_df, "lag_days")

    assert get_avg_players_and_lag() == [1, 11]
    JOBS["backfill-days"](lake, date(2025, 3, 25), date(2025, 3, 25), AS_OF)
    assert get_avg_players_and_lag() == [10, 6]
    late_events = [
        make_player_event(1, event_time, 20, timedelta(days=3))
        for event_time in ("25 13:00", "26 13:00")
    ]
    lake.table(PLAYER_EVENTS).append(make_df(spark, PLAYER_EVENTS, late_events))
    JOBS["correct-late-days"](lake, AS_OF)
    assert get_avg_players_and_lag() == [20, 5]
    assert values(lake.read(FACT_POPULARITY), "avg_player_count") == [1, 15, 20]


@pytest.mark.parametrize(
    "load", [lambda lake: load_games(lake, AS_OF), load_popularity, load_prices]
)
def test_merge_is_idempotent(sample_lake, load):
    assert load(sample_lake).counts["inserted"] > 0
    first_run_rows = collect_star_schema_rows(sample_lake)
    assert load(sample_lake).counts["inserted"] == 0
    assert collect_star_schema_rows(sample_lake) == first_run_rows


def test_incremental_merge_processes_only_days_with_new_rows(spark, lake):
    late_arrival_fields = {"ingested_at": march_utc("31 12:00")}
    lake.table(VIEWER_EVENTS).append(
        make_df(
            spark,
            VIEWER_EVENTS,
            [make_viewer_event(1, "29 12:00", 3, **late_arrival_fields)],
        )
    )
    lake.table(PRICE_SNAPSHOTS).append(
        make_df(
            spark,
            PRICE_SNAPSHOTS,
            [make_price_snapshot(1, "20 02:30", "6.00", **late_arrival_fields)],
        )
    )
    load_popularity(lake, since=march_utc("31 00:00"))
    load_prices(lake, since=march_utc("31 00:00"))
    assert values(
        lake.read(FACT_POPULARITY), "avg_player_count", "avg_viewer_count"
    ) == [(7, 3), (99, None)]
    assert values(lake.read(FACT_PRICES), "price") == [6, 9]
    assert (
        load_popularity(lake, since=AS_OF).counts["rows"] == 0
        and lake.read(FACT_POPULARITY).count() == 2
    )


@pytest.mark.parametrize(("keep_audience", "audience"), [(False, None), (True, 9)])
def test_missing_viewer_counts_are_null_or_preserved_not_zero_filled(
    lake, keep_audience, audience
):
    promote_players(lake, keep_audience)
    facts_df = lake.read(FACT_POPULARITY)
    assert values(facts_df, "avg_player_count", "avg_viewer_count") == [
        (Decimal("1.5"), None),
        (7, audience),
    ]


def test_corrupt_staged_viewers_file_raises(lake):
    # Write a deliberately corrupt file, which must not be treated as missing data.
    Path(urlparse(lake.root).path, "staged_viewers.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="staged_viewers"):
        promote_players(lake)


def test_backfill_logs_run_for_each_day_of_month(spark, folder):
    runs_df = queries.backfill_gold_days(spark, str(folder))
    expected = connect_duckdb(folder).sql(
        """SELECT day, if(count(event_id) > 0, 'success', 'failed') AS status, count(event_id) AS records_in,
            count(DISTINCT steam_appid) FILTER (is_active) AS records_written
        FROM (SELECT DATE '2025-03-01' + step::INTEGER AS day FROM range(31) AS steps(step))
        LEFT JOIN player_events ON timezone('UTC', collected_at)::DATE = day
        LEFT JOIN game_mapping USING (steam_appid) GROUP BY day"""
    )
    assert_same_rows(
        runs_df.select(*expected.columns).toArrow(), expected.to_arrow_table()
    )
    distinct_outcomes = set(
        values(runs_df, "status", "left(error_message, 9)", "ended_at >= started_at")
    )
    assert distinct_outcomes == {("success", None, True), ("failed", "EmptyDay:", True)}


def test_restarted_backfill_skips_successful_days(lake, stop_before_publishing):
    stop_before_publishing("title_popularity", skip=1)
    with pytest.raises(Stopped):
        backfill_days(lake, date(2025, 3, 28), DAY)
    assert values(
        read_local_runs(lake).filter("error_message LIKE 'Stopped%'"), "records_written"
    ) == [0]
    result = backfill_days(lake, date(2025, 3, 28), DAY)
    assert (result.counts, result.failures) == (
        {"skipped": 1, "run": 2},
        ["2025-03-28"],
    )
    assert values(result.rows, "day(day)", "records_in", "records_written") == [
        (28, 0, 0),
        (29, 1, 1),
        (30, 3, 2),
    ]
    facts = values(
        lake.read(TITLE_POPULARITY),
        "steam_appid",
        "day(day)",
        "max_player_count",
        "max_viewer_count",
    )
    assert facts == [(1, 29, 7, None), (1, 30, 2, 4), (2, 30, 0, None)]


def test_correct_late_days_matches_full_recomputation(sample_lake):
    recomputed_rows = values(
        aggregate_daily_players(sample_lake.read(PLAYER_EVENTS)),
        *TITLE_PLAYERS.schema.names,
    )
    promote_on_time(sample_lake)
    assert values(sample_lake.read(TITLE_PLAYERS)) != recomputed_rows
    correct_late_days(sample_lake)
    assert values(sample_lake.read(TITLE_PLAYERS)) == recomputed_rows


def test_correct_late_days_recomputes_only_days_with_late_arrivals_since_cutoff(
    lake_of,
):
    ingestion_delay = timedelta(days=7)
    lake = lake_of(
        player_events=[
            make_player_event(1, "01 00:00", 1, ingestion_delay),
            make_player_event(1, "20 00:00", 2, ingestion_delay),
            make_player_event(1, "20 01:00", 4),
        ]
    )
    assert values(
        correct_late_days(lake, since=march_utc("26 00:00")).rows,
        "day(day)",
        "corrected_avg",
    ) == [(20, 3)]


def test_rebuild_retry_matches_uninterrupted_run(
    spark, sample_lake, tmp_path, stop_before_publishing
):
    baseline_path = str(tmp_path / "unbroken")
    resumed_path = str(tmp_path / "resumed")
    rebuild_layers(sample_lake, AS_OF, baseline_path)
    stop_before_publishing("fact_popularity")
    with pytest.raises(Stopped):
        rebuild_layers(sample_lake, AS_OF, resumed_path)
    rebuild_layers(sample_lake, AS_OF, resumed_path)
    for spec in (PLAYER_EVENTS, DIM_GAMES, FACT_POPULARITY, GENRE_RANKING):
        assert (
            values(Lake(spark, resumed_path).read(spec))
            == values(Lake(spark, baseline_path).read(spec))
            != []
        )


def test_dashboard_view_is_queryable_by_name(spark, lake):
    queries.popularity_dashboard_view(spark, lake.root)
    assert values(spark.sql("SELECT avg_viewer_count FROM popularity_dashboard")) == [
        None,
        9,
    ]

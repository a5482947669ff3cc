import pytest

from playmeter.plans.quality import queries
from playmeter.plans.quality.cleanup import (
    QUARANTINED_GAMES,
    QUARANTINED_POPULARITY,
    QUARANTINED_PRICES,
    clean_warehouse,
)
from playmeter.plans.quality.gates import check_contracts, check_integrity, check_silver
from playmeter.sources.journal import journaled
from playmeter.sources.tables import DIM_GAMES, FACT_POPULARITY, FACT_PRICES
from tests.support import (
    Stopped,
    make_alert,
    march_utc,
    make_popularity_fact,
    make_game,
    make_player_event,
    make_player_call,
    make_price_fact,
    run,
    title,
    values,
)

VALID_TABLES = {
    "dim_games": [make_game("alpha", 1), make_game("beta", 2)],
    "fact_popularity": [
        make_popularity_fact("alpha", 8, 800),
        make_popularity_fact("beta", 8, None),
    ],
    "fact_prices": [make_price_fact("alpha", "08 02:30", "24.50")],
}


def test_valid_warehouse_passes_all_checks(spark, lake_of):
    lake = lake_of(**VALID_TABLES)
    integrity = check_integrity(lake)
    contracts = check_contracts(lake)
    assert (integrity.failures, integrity.rows.count()) == ([], 8)
    assert (contracts.failures, contracts.rows.count()) == ([], 29)
    assert queries.gold_violating_keys(spark, lake.root).isEmpty()


def test_invalid_rows_fail_only_the_expected_checks_and_contracts(lake_of):
    invalid_rows = {
        "dim_games": [make_game("copy", 1)],
        "fact_popularity": [make_popularity_fact("alpha", 8, 999)],
        "fact_prices": [
            make_price_fact("beta", "08 02:30", "-5.00"),
            make_price_fact("unknown", "08 02:30", "1.00"),
        ],
    }
    lake = lake_of(
        **{name: rows + invalid_rows[name] for name, rows in VALID_TABLES.items()}
    )
    assert check_integrity(lake).failures == [
        "appid_repeated",
        "popularity_grain_repeated",
        "price_not_positive",
        "price_orphan",
    ]
    assert check_contracts(lake).failures == [
        "dashboard.grain(game_id,day)",
        "dim_games.unique(steam_appid)",
        "fact_popularity.grain(game_id,day)",
        "fact_prices.parent(game_id)",
        "fact_prices.range(price)",
    ]


def test_check_silver_reports_constraint_violations(lake_of):
    lake = lake_of(
        game_mapping=[title(1)],
        player_events=[
            make_player_event(1, "01 00:00", 0),
            make_player_event(1, "01 00:00", -1),
            make_player_event(2, "01 00:00", 1),
        ],
        alerts=[
            make_alert("latence_p95", "01 00:00"),
            make_alert("latence_p95", "02 00:00"),
        ],
        dim_games=[
            make_game("alpha", 1, critical_tier="Superb"),
            make_game("beta", 2, critical_tier="Mixed"),
        ],
        raw_archive=[
            {**make_player_call(1, "01 00:00", 1), "usable": usable}
            for usable in (True, False)
        ],
    )
    assert check_silver(lake).failures == [
        "alerts.open_once(rule)",
        "dim_games.accepted(critical_tier)",
        "player_events.grain(steam_appid,collected_at)",
        "player_events.parent(steam_appid)",
        "player_events.range(player_count)",
        "raw_archive.explained(reject_reason)",
    ]


def test_cleanup_deduplicates_quarantines_invalid_rows_once_and_satisfies_contracts(
    lake_of, stop_before_publishing
):
    lake = lake_of(
        dim_games=[
            make_game("alpha", 1),
            make_game(
                "alpha",
                1,
                unified_name="Renamed",
                metacritic_score=101,
                gold_loaded_at=march_utc("02 00:00"),
            ),
            make_game("copy", 1),
            make_game("boxed", None, metacritic_score=70),
        ],
        fact_popularity=[
            make_popularity_fact("alpha", 8, 5),
            make_popularity_fact("copy", 8, 6),
            make_popularity_fact("copy", 9, None),
            make_popularity_fact("alpha", 7, -1),
            make_popularity_fact("unknown", 8, 1),
        ],
        fact_prices=[
            make_price_fact("alpha", "08 02:30", "9.00"),
            make_price_fact("copy", "08 02:30", "8.00", price_id="twice"),
            make_price_fact("boxed", "08 02:30", "7.00", price_id="twice"),
            make_price_fact("boxed", "09 02:30", "0.00"),
            make_price_fact("boxed", "09 02:30", "1.00", store_id="elsewhere"),
        ],
    )
    stop_before_publishing("fact_prices")
    with pytest.raises(Stopped):
        clean_warehouse(lake)
    assert clean_warehouse(lake).failures == []
    games = values(lake.read(DIM_GAMES), "game_id", "unified_name", "metacritic_score")
    assert games == [("alpha", "Renamed", None), ("boxed", "Boxed", 70)]
    assert values(lake.read(FACT_POPULARITY), "game_id", "avg_player_count") == [
        ("alpha", None),
        ("alpha", 6),
    ]
    assert values(lake.read(FACT_PRICES), "game_id", "price") == [
        ("alpha", 8),
        ("boxed", 7),
    ]
    assert values(lake.read(QUARANTINED_POPULARITY), "reason") == [
        "negative_players",
        "unknown_game",
    ]
    assert values(lake.read(QUARANTINED_PRICES), "reason") == [
        "price_not_positive",
        "unknown_store",
    ]
    assert values(lake.read(QUARANTINED_GAMES), "game_id", "metacritic_score") == [
        ("alpha", 101)
    ]


def test_layer_volumes_include_archive_stores_and_journaled_runs(spark, lake_of):
    lake = lake_of(
        raw_archive=[
            make_player_call(1, "02 00:00", 1),
            make_player_call(1, "05 23:59", 1),
        ],
        dim_stores=[
            {"store_id": name, "name": name} for name in ("one", "two", "three")
        ],
        job_runs=[run("loader", "01 00:00")],
    )
    with journaled(lake, "loader"):
        pass
    non_empty_tables_df = queries.layer_volumes(spark, lake.root).filter(
        "table_rows > 0"
    )
    assert values(
        non_empty_tables_df, "table_name", "table_rows", "day(first_day)"
    ) == [
        ("dim_stores", 3, None),
        ("job_runs", 2, 1),
        ("raw_archive", 2, 2),
    ]

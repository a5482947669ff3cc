import json

import pytest

from playmeter.outcome import JobError
from playmeter.plans.panel.admission import (
    PANEL_REJECTS,
    admit_candidates,
    verify_watchlist,
)
from playmeter.plans.panel.categories import resolve_categories
from playmeter.plans.panel.watchlist import (
    WATCHLIST_REJECTS,
    check_watchlist,
    load_watchlist,
)
from playmeter.settings import AS_OF
from playmeter.sources import panel_files
from playmeter.sources.journal import read_local_runs
from playmeter.sources.lake import MissingTable
from playmeter.sources.tables import GAME_MAPPING, PANEL_FILES
from tests.support import (
    march_utc,
    make_api_call,
    make_df,
    make_panel_file,
    title,
    values,
)

ATTRIBUTES = ("steam_appid", "unified_name", "developer", "genre", "steam_name")


def test_admitted_titles_round_trip_through_watchlist_files_into_game_mapping(
    sample_lake, lake_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(panel_files, "TITLES_PER_FILE", 3)
    folder = tmp_path / "watchlist"
    verdicts_df = admit_candidates(sample_lake, str(folder)).rows
    accepted = values(verdicts_df.filter("verdict = 'kept'"), *ATTRIBUTES)
    files = [json.loads(path.read_text()) for path in folder.glob("part-*")]
    assert len(files) > 1 and sum(len(body["titres"]) for body in files) == len(
        accepted
    )
    assert (
        values(load_watchlist(lake_of(), AS_OF, str(folder)).rows, *ATTRIBUTES)
        == accepted
    )
    rejected = values(
        verdicts_df.filter("verdict != 'kept'"),
        "steam_appid",
        "unified_name",
        "verdict",
    )
    assert rejected and values(sample_lake.read(PANEL_REJECTS)) == rejected


def test_verify_watchlist_rejects_missing_or_duplicate_ids(spark):
    accepted_df = make_df(spark, GAME_MAPPING, [title(1), title(2)])
    files_df = make_df(
        spark,
        PANEL_FILES,
        [make_panel_file("watchlist", [{"steam_appid": 1}, {"steam_appid": 1}])],
    )
    with pytest.raises(JobError, match="lost 1 ids and repeats 1"):
        verify_watchlist(accepted_df, files_df)


def test_load_watchlist_is_idempotent_and_quarantines_invalid_input(lake_of):
    entries = [
        {"steam_appid": 1, "unified_name": "Renamed"},
        {"steam_appid": 0, "unified_name": "Z"},
        {"steam_appid": 3},
    ]
    lake = lake_of(
        panel_files=[
            make_panel_file("watchlist", entries),
            make_panel_file("watchlist", "{"),
        ],
        game_mapping=[
            title(1, twitch_game_id="77", steam_name="Store name", is_active=False)
        ],
    )
    load_watchlist(lake, AS_OF)
    first_load_rows = values(lake.read(GAME_MAPPING))
    load_watchlist(lake, AS_OF)
    assert (
        values(lake.read(GAME_MAPPING))
        == first_load_rows
        == [(1, "Renamed", None, None, "Store name", "77", None, False, AS_OF)]
    )
    assert values(lake.read(WATCHLIST_REJECTS), "reason") == [
        "appid_invalid",
        "file_unreadable",
        "name_missing",
    ]
    assert (
        values(read_local_runs(lake), "status", "records_in", "records_written")
        == [("success", 4, 1)] * 2
    )
    assert check_watchlist(lake).failures == [
        "appid_invalid",
        "field_missing",
        "file_unreadable",
    ]


def test_load_watchlist_without_files_is_journaled_as_failed(lake_of):
    lake = lake_of()
    with pytest.raises(MissingTable):
        load_watchlist(lake, AS_OF)
    assert values(read_local_runs(lake), "component", "status") == [
        ("seed_game_mapping", "failed")
    ]


def test_resolve_categories_updates_only_matches_and_overwrites_on_redo(lake_of):
    search_results = [
        {"id": "10", "name": "TITLE-1"},
        {"id": "20", "name": "Title 2"},
        {"id": "30", "name": "Title 3 Remix"},
    ]
    lake = lake_of(
        game_mapping=[
            title(1),
            title(2, twitch_game_id="old"),
            title(3),
            title(4, twitch_game_id="kept"),
        ],
        api_calls=[
            make_api_call(
                "category_search", "Title", "27 19:00", {"data": search_results}
            )
        ],
    )
    initial_ts = march_utc("01 00:00")
    resolve_categories(lake, AS_OF)
    mapping_rows = values(
        lake.read(GAME_MAPPING), "steam_appid", "twitch_game_id", "updated_at"
    )
    assert mapping_rows == [
        (1, "10", AS_OF),
        (2, "old", initial_ts),
        (3, None, initial_ts),
        (4, "kept", initial_ts),
    ]
    resolve_categories(lake, AS_OF, redo=True)
    assert values(lake.read(GAME_MAPPING), "twitch_game_id") == [
        None,
        "10",
        "20",
        "kept",
    ]

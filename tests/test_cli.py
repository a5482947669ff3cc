import inspect
from pathlib import Path

import pytest

from playmeter.catalogue import JOBS, QUERIES
from playmeter.cli import OPTIONS, main
from playmeter.sources.tables import GAME_MAPPING
from playmeter.views import run_sql
from tests.support import (
    make_api_call,
    make_panel_file,
    make_player_event,
    make_player_call,
    make_price_call,
    title,
    values,
    make_viewer_call,
)

WATCHLIST = [
    make_panel_file(
        "watchlist",
        [{"steam_appid": appid, "unified_name": f"Title {appid}"} for appid in (1, 2)],
    )
]


def test_every_command_parameter_has_a_cli_option():
    commands = (*JOBS.values(), *QUERIES.values(), run_sql)
    parameters = {
        name for function in commands for name in inspect.signature(function).parameters
    }
    assert parameters - {"lake", "spark", "data_dir", "channel"} == set(OPTIONS)


def test_command_docs_match_docstring_summaries():
    commands_doc = (Path(__file__).parents[1] / "docs" / "commands.md").read_text(
        encoding="utf-8"
    )
    for name, function in {**JOBS, **QUERIES}.items():
        summary = inspect.getdoc(function).splitlines()[0].replace("``", "`")
        assert f"| `{name}` | {summary} |" in commands_doc


def test_daily_pipeline_runs_end_to_end_from_empty_lake(spark, lake_of, tmp_path):
    calls = [
        make_api_call(
            "category_search",
            "Title 1",
            "30 00:00",
            {"data": [{"id": "77", "name": "Title 1"}]},
        ),
        make_player_call(1, "31 21:00", 30),
        make_player_call(2, "31 21:00", 10),
        make_viewer_call("77", "31 21:00", [5]),
        make_price_call(1, "31 02:30", final=999),
    ]
    lake = lake_of(panel_files=WATCHLIST, api_calls=calls)
    as_of_option = "--as-of 2025-03-31T21:05"
    commands = [
        "check-watchlist",
        "load-watchlist",
        "resolve-categories",
        f"ingest {as_of_option}",
        f"check-ingestion {as_of_option}",
        "collect-prices",
        "check-silver",
        "promote-day --day 2025-03-31",
        "promote-history --control-day 2025-03-31",
        "check-contracts",
        f"supervise {as_of_option} --output {tmp_path}/rules",
        "notify",
        "heartbeat",
        "escalate",
        f"apply-retention {as_of_option} --retention twitch_viewers=0",
        "compact-table --table raw_archive",
        "compact-journal",
        f"query genre_ranking --output {tmp_path}/ranking",
    ]
    for command in commands:
        assert (
            main([*command.split(), "--lake", lake.root, "--show", "0"], spark) == 0
        ), command
    assert set(values(spark.read.parquet(f"{tmp_path}/rules"), "outcome")) == {
        "nominal"
    }
    ranking_df = spark.read.parquet(f"{tmp_path}/ranking")
    assert values(ranking_df, "genre_rank", "unified_name", "genre_share_pct") == [
        (1, "Title 1", 75),
        (2, "Title 2", 25),
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("check-integrity", "ChecksFailed: appid_repeated, popularity_grain_repeated"),
        ("escalate", "ChecksFailed: fraicheur_frequentation, retard_entrepot_gold"),
        (
            "promote-day --day 2025-03-16",
            "EmptyDay: no player events were collected on 2025-03-16",
        ),
        (
            "consume --rewind viewers",
            "cannot rewind viewers; choose from player_count, viewer_count",
        ),
        (
            "admit-candidates --new-watchlist-dir elsewhere",
            "a dry run cannot keep writes away from new_watchlist_dir",
        ),
    ],
)
def test_failure_prints_error_and_sets_exit_code(
    spark, data_root, capsys, command, complaint
):
    assert (
        main(
            [*command.split(), "--lake", str(data_root / "sf0.001"), "--dry-run"], spark
        )
        == 1
    )
    assert complaint in capsys.readouterr().err


def test_sql_resolves_tables_and_reports_by_name(spark, lake_of, tmp_path):
    lake = lake_of(
        game_mapping=[title(1, genre="Puzzle")],
        player_events=[make_player_event(1, "31 21:00", 3)],
    )
    statement = """SELECT genre, max_player_count,
            (SELECT value FROM platform_status WHERE element = 'fraicheur') AS age
        FROM daily_player_stats JOIN game_mapping USING (steam_appid)"""
    options = [
        "--lake",
        lake.root,
        "--as-of",
        "2025-03-31T21:05",
        "--show",
        "0",
        "--output",
        f"{tmp_path}/rows",
    ]
    assert main(["sql", "--statement", statement, *options], spark.newSession()) == 0
    assert values(spark.read.parquet(f"{tmp_path}/rows")) == [("Puzzle", 3, 5)]


def test_dry_run_and_branch_do_not_modify_source_lake(spark, lake_of, tmp_path):
    lake = lake_of(panel_files=WATCHLIST)
    for options in (["--dry-run"], ["--into", str(tmp_path)]):
        assert main(["load-watchlist", "--lake", lake.root, *options], spark) == 0
    assert not lake.table(GAME_MAPPING).exists()
    assert lake.branch(str(tmp_path)).read(GAME_MAPPING).count() == 2

"""A small synthetic test dataset of edge cases covering all tables.

It includes deliberately malformed and wrongly typed JSON, duplicates, ties, rounding midpoints, and rows
that fall exactly on time window boundaries.
"""

from datetime import timedelta
from decimal import Decimal

from tests.support import (
    make_alert,
    march_utc,
    make_api_call,
    make_popularity_fact,
    make_game,
    message,
    make_panel_file,
    make_player_event,
    make_player_call,
    make_player_message,
    make_price_call,
    make_price_fact,
    run,
    make_price_snapshot,
    title,
    make_viewer_event,
    make_viewer_call,
)

BIGINT_ID = 2**40


def build_edge_case_tables() -> dict[str, list[dict]]:
    competitor_appids = (901, 902, 903)
    competitor_events = [
        make_player_event(appid, timestamp, appid - 901)
        for appid in competitor_appids
        for timestamp in ("09 12:00", "10 12:00")
    ]
    promotion_snapshots = [
        make_price_snapshot(902, "01 02:30", "9.00"),
        make_price_snapshot(902, "10 02:30", "9.00"),
        make_price_snapshot(902, "10 09:00", "0", 100),
    ]
    return {
        "panel_files": _panel_files(),
        "api_calls": [*_player_calls(), *_viewer_calls(), *_price_calls(), *_lookups()],
        "topic_messages": _messages(),
        "game_mapping": [
            *_mapping(),
            *(title(appid, genre="Duel") for appid in competitor_appids),
        ],
        "player_events": [*_players(), *competitor_events],
        "viewer_events": _viewers(),
        "price_snapshots": [*_snapshots(), *promotion_snapshots],
        "job_runs": _runs(),
        "alerts": _alerts(),
        "dim_games": _games(),
        "fact_popularity": _facts(),
        "fact_prices": _price_facts(),
    }


def _mapping() -> list[dict]:
    return [
        title(
            1,
            genre="Action",
            twitch_game_id="77",
            developer="North",
            steam_name="One: Deluxe",
        ),
        title(2, genre="Action", twitch_game_id="77", developer="North"),
        title(3, genre=None, unified_name="one deluxe", developer="north"),
        title(4, genre=None, unified_name="霧の塔", steam_name="Mist Tower"),
        title(5, genre="action ", is_active=False, twitch_game_id="88"),
        title(6, genre="Empty", unified_name="星"),
        title(7, genre="Action", unified_name="77"),
        title(8, genre="Action", is_active=False),
        title(BIGINT_ID, genre="Action", unified_name='Quote " and \\ slash'),
    ]


def _panel_files() -> list[dict]:
    candidates = [
        {"steam_appid": 20 + i, "unified_name": "Deep Well"} for i in range(8)
    ]
    candidates[4]["_hors_panel"] = True
    candidates[6]["_initial"] = True
    return [
        make_panel_file(
            "watchlist",
            [
                {"steam_appid": 1, "unified_name": "First "},
                {"steam_appid": 30, "unified_name": "Twin"},
            ],
        ),
        make_panel_file(
            "watchlist",
            [
                {
                    "steam_appid": 30,
                    "unified_name": "Twin",
                    "genre": "Later",
                    "_nom_steam": "Twin II",
                },
                {"steam_appid": 2, "unified_name": "Off", "_desactive": True},
                {"steam_appid": "31", "unified_name": "Digits in quotes"},
                {"steam_appid": 32.5, "unified_name": "Fraction"},
                {"steam_appid": -4, "unified_name": "Below"},
                {"steam_appid": -4},
                {"steam_appid": None, "unified_name": None},
                "not an entry",
            ],
        ),
        make_panel_file("watchlist", []),
        make_panel_file("watchlist", '{"titres": [{"steam_appid": 33, "unif'),
        make_panel_file("watchlist", '{"titres": {"steam_appid": 34}}'),
        make_panel_file("candidates", candidates),
        make_panel_file(
            "candidates", [{"steam_appid": 20, "unified_name": "Listed again"}]
        ),
    ]


def _player_calls() -> list[dict]:
    source = "steam_player_count"
    valid_body = '{"response": {"player_count": 5, "result": 1}}'
    malformed_bodies = [
        "",
        "null",
        "[]",
        f"[{valid_body}]",
        valid_body[:20],
        f"{valid_body} junk",
        f"{valid_body},{valid_body}",
        "<html>",
        "{}",
        '{"response": []}',
    ]
    return [
        make_api_call(
            source,
            1,
            "31 10:00",
            None,
            http_status=None,
            call_error="Timeout: " + "é" * 600,
        ),
        make_player_call(1, "31 10:00", 40),
        make_player_call(1, "31 10:00", 41),
        make_player_call(1, "30 21:05", 0),
        make_player_call(2, "30 21:04:59.999999", 3),
        make_player_call(2, "31 11:00", -3),
        make_player_call(2, "31 12:00", 2**31),
        make_player_call(2, "31 13:00", "12"),
        make_player_call(2, "31 14:00", 1.5),
        make_player_call(2, "31 15:00", 40),
        make_player_call(3, "31 10:00", 0),
        make_player_call("01", "31 10:00", 9),
        make_player_call(5, "31 10:00", 9),
        make_player_call(BIGINT_ID, "31 21:00:00.123456", 7),
        make_player_call(4, "28 00:00", 1, result=42),
        make_player_call(4, "29 00:00", 1),
        make_player_call(4, "29 01:00", 1, result="1"),
        make_api_call(source, 4, "29 02:00", valid_body, call_error="no colon"),
        make_player_call(4, "29 03:00", 1, result=None),
        make_player_call(4, "29 04:00", 1, result=True),
        *(make_player_call(6, f"29 0{hour}:00", 1, result=42) for hour in range(3)),
        *(
            make_api_call(source, 7, f"31 0{hour}:00", body)
            for hour, body in enumerate(malformed_bodies)
        ),
    ]


def _viewer_calls() -> list[dict]:
    return [
        make_viewer_call("77", "31 10:00", [5, 5, None, "9"]),
        make_viewer_call("77", "31 10:00", [1]),
        make_viewer_call("77", "31 11:00", []),
        make_viewer_call("77", "31 12:00", [1] * 100, cursor="more"),
        make_viewer_call("77", "31 13:00", [1] * 100, cursor=""),
        make_viewer_call("77", "31 14:00", [1] * 100, cursor=7),
        make_viewer_call("77", "31 15:00", [1] * 99, cursor="more"),
        make_viewer_call("77", "30 21:05", [2**31 - 1, 1]),
        make_viewer_call("88", "30 21:04", [0]),
        make_api_call(
            "twitch_viewers", "77", "31 16:00", {"data": [3, None, {"viewer_count": 4}]}
        ),
        *(
            make_api_call(
                "twitch_viewers",
                "99",
                timestamp,
                {"data": [{"language": language, "viewer_count": 2}]},
            )
            for timestamp, language in [
                ("31 01:00", "fr"),
                ("31 01:00", "fr"),
                ("31 02:00", "de"),
                ("31 03:00", 7),
            ]
        ),
        make_api_call(
            "twitch_viewers", "77", "31 17:00", {"data": {"viewer_count": 4}}
        ),
        make_api_call("twitch_viewers", "77", "31 18:00", {"data": None}),
    ]


def _price_calls() -> list[dict]:
    source = "steam_appdetails"
    return [
        make_price_call(1, "31 02:30", final=-1),
        make_price_call(
            1, "31 02:30", final=919, initial=2299, discount_percent=60, currency="USD"
        ),
        make_price_call(1, "30 02:30", final=123456),
        make_price_call(
            2, "31 02:30", final=0, initial=None, discount_percent="10", currency=978
        ),
        make_price_call(3, "31 02:30", final=100, discount_percent=101),
        make_price_call(4, "31 02:30", final=10**10),
        make_price_call(4, "30 02:30", final=10**10 - 1),
        make_price_call(5, "31 02:30", final=100, initial=-100),
        make_price_call(5, "26 21:05", final=99),
        make_price_call(6, "26 21:04", final="99"),
        make_api_call(source, 6, "31 02:30", {"6": {"success": True, "data": []}}),
        make_api_call(
            source,
            7,
            "31 02:30",
            {"8": {"success": True, "data": {"price_overview": {"final": 1}}}},
        ),
        make_api_call(
            source,
            8,
            "31 02:30",
            {"8": {"success": "true", "data": {"price_overview": {"final": 1}}}},
        ),
    ]


def _lookups() -> list[dict]:
    def make_listing_call(appid: int, genres: list[str], **overrides) -> dict:
        app_details = {
            "type": "game",
            "name": "DEEP-WELL",
            "genres": [{"description": name} for name in genres],
            **overrides,
        }
        return make_api_call(
            "store_listing",
            appid,
            "27 08:00",
            {str(appid): {"success": True, "data": app_details}},
        )

    categories = [
        ("9", "One Deluxe"),
        ("10", "ONE-DELUXE"),
        ("5", "Mist Tower"),
        ("6", "雲"),
        (None, "77"),
        ("4", "星"),
    ]
    return [
        make_listing_call(
            20,
            ["Indie", "Casual", "RPG"],
            name="Deep Well: Final Cut",
            developers=["A", "B"],
        ),
        make_listing_call(21, ["Indie"]),
        make_api_call("store_listing", 21, "27 09:00", "<html>"),
        make_listing_call(22, ["Indie"], type="dlc"),
        make_listing_call(23, ["Indie"], name="Other"),
        make_listing_call(24, ["Indie"]),
        make_listing_call(25, ["RPG"]),
        make_listing_call(26, ["Casual"], name=None),
        make_listing_call(27, ["Early Access", "Indie"], name="井", developers=[]),
        make_api_call(
            "category_search",
            "any",
            "27 19:00",
            {
                "data": [
                    {"id": category_id, "name": name}
                    for category_id, name in categories * 2
                ]
            },
        ),
    ]


def _messages() -> list[dict]:
    def make_viewer_message(**overrides) -> dict:
        payload = {
            "steam_appid": 1,
            "twitch_game_id": "77",
            "viewer_count": 0,
            "stream_count": 0,
        }
        return message(
            "viewer_count",
            "31 09:00",
            {**payload, "collected_at": "2025-03-31T09:00:00Z", **overrides},
        )

    def make_message_with_timestamp(collected_at: object) -> dict:
        return message(
            "player_count",
            "31 00:10",
            {"steam_appid": 1, "player_count": 8, "collected_at": collected_at},
        )

    valid_message = make_player_message(1, "30 23:59", 4)
    invalid_message = make_player_message(1, "31 05:00", "many")
    return [
        *(
            valid_message,
            valid_message,
            valid_message,
            invalid_message,
            invalid_message,
        ),
        make_message_with_timestamp("2025-03-31T01:59:00+02:00"),
        *map(
            make_message_with_timestamp,
            [
                "2025-03-31T00:01:00",
                "2025-03-31",
                "2025-02-30T00:00:00Z",
                "now",
                1743379200,
                None,
            ],
        ),
        make_player_message(1, "30 00:00", 99),
        make_player_message(5, "22 07:00", 2**31 - 1, published="31 07:00"),
        make_player_message(BIGINT_ID, "31 07:00:00.000001", 0),
        *(
            make_player_message(1, "31 06:00", count)
            for count in (2**31, -1, 1.0, True, None)
        ),
        make_player_message("1", "31 06:00", 1),
        make_player_message(999, "31 06:00", 1),
        {**make_player_message(2, "31 08:00", 1), "kafka_partition": 3},
        {**make_player_message(2, "31 08:00", 2), "kafka_partition": 1},
        make_viewer_message(player_count=-1),
        make_viewer_message(twitch_game_id=77),
        make_viewer_message(stream_count=-1),
        make_viewer_message(stream_count=None, viewer_count="x"),
        *(
            message("player_count", "29 00:00", payload)
            for payload in (None, "", "[]", '{"steam_appid": 1')
        ),
        message("review_count", "29 00:00", None),
    ]


def _players() -> list[dict]:
    promotion_delay = timedelta(hours=26, minutes=30)
    return [
        *(
            make_player_event(1, f"{day:02d} 12:00", day * day % 17)
            for day in range(5, 28)
            if day not in (16, 20, 21)
        ),
        *(make_player_event(2, f"{day:02d} 00:00", 5) for day in range(5, 20)),
        make_player_event(1, "30 00:00", 1, kafka_partition=0, kafka_offset=1),
        *(make_player_event(1, f"30 0{hour}:00", 0) for hour in range(1, 8)),
        make_player_event(1, "30 21:05", 0, timedelta(seconds=300)),
        make_player_event(1, "31 10:00", 41, timedelta(seconds=300, microseconds=5000)),
        make_player_event(
            2,
            "31 10:00",
            41,
            timedelta(seconds=-2),
            kafka_partition=None,
            kafka_offset=10**9,
        ),
        make_player_event(2, "31 10:14:59.999999", 41),
        make_player_event(2, "31 20:55", 41, timedelta(0)),
        make_player_event(2, "31 20:55", 40, timedelta(0)),
        make_player_event(3, "24 00:00", 2, promotion_delay),
        make_player_event(3, "24 00:00:00.000001", 3, promotion_delay),
        make_player_event(3, "25 00:00:00.000001", 3, timedelta(days=6)),
        *(make_player_event(3, f"30 0{hour}:00", int(hour == 0)) for hour in range(8)),
        *(make_player_event(appid, "30 12:00", 0) for appid in (4, 5, 6, 8, 999)),
        make_player_event(BIGINT_ID, "31 21:05:03", 2**31 - 1),
    ]


def _viewers() -> list[dict]:
    return [
        *(
            make_viewer_event(1, f"{day:02d} 12:00:05", 90 if day == 19 else day % 5)
            for day in range(4, 28)
            if day != 17
        ),
        *(
            make_viewer_event(2, f"{day:02d} 00:00", 10 if day == 12 else 0)
            for day in range(5, 20)
        ),
        *(make_viewer_event(1, "31 10:00", count) for count in (10, 12, 11)),
        make_viewer_event(2, "31 10:00", 0),
        make_viewer_event(2, "31 10:15", 3),
        make_viewer_event(7, "30 10:00", 3),
    ]


def _snapshots() -> list[dict]:
    return [
        make_price_snapshot(1, "05 12:00", "5.00", 50),
        make_price_snapshot(1, "09 12:00:00.000001", "0.00", 100, currency="USD"),
        make_price_snapshot(1, "10 12:10", "10.00"),
        make_price_snapshot(1, "10 12:20", "8.00", 20),
        make_price_snapshot(1, "10 12:30", "11.00"),
        make_price_snapshot(1, "13 11:59:59.999999", "10.00"),
        make_price_snapshot(1, "30 02:30", "7.50", 25),
        make_price_snapshot(1, "30 14:30", "0.00", 100),
        make_price_snapshot(2, "06 00:00", "3.00"),
        make_price_snapshot(2, "06 00:00", "2.70", 10),
        make_price_snapshot(3, "30 02:30", "4.00"),
        make_price_snapshot(999, "30 21:05", "1.00"),
    ]


def _runs() -> list[dict]:
    return [
        run("steam_producer", "31 20:55", "failed"),
        run("steam_producer", "31 21:00", records_written=2**31 - 1),
        run("steam_producer", "31 21:01", "started", records_written=2**31 - 1),
        run("kafka_to_postgres", "30 21:05", "failed", error_message="Late: edge"),
        run("steam_prices", "30 19:05"),
        run("moteur_alertes", "31 20:19:01"),
        run("battement", "10 23:00", "failed"),
        run("battement", "10 23:00", "failed", error_message="Second: same instant"),
        run("battement", "11 23:00", "failed"),
        run("battement", "12 23:00:00.000001", "failed", error_message="New: spell"),
        run("Steam_Producer", "31 21:00", "started"),
    ]


def _alerts() -> list[dict]:
    return [
        make_alert(
            "fraicheur_frequentation", "30 00:59", message="a < b && c > d &amp;"
        ),
        make_alert(
            "fraicheur_frequentation",
            "30 01:00",
            notified_at=march_utc("30 01:00:00.05"),
        ),
        make_alert("composant_muet", "29 00:00", "avertissement"),
        make_alert(
            "latence_p95",
            "30 00:00",
            "avertissement",
            resolved_at=march_utc("30 01:59:59"),
            notified_at=march_utc("30 00:01"),
        ),
        make_alert(
            "latence_p95",
            "29 23:30",
            resolved_at=march_utc("30 01:30"),
            notified_at=march_utc("29 23:31"),
        ),
        make_alert(
            "echecs_composants", "20 00:00", resolved_at=march_utc("20 00:00:03")
        ),
    ]


def _games() -> list[dict]:
    return [
        make_game("alpha", 1, genre="Action", metacritic_score=101),
        make_game("alpha", 1, genre=None),
        make_game(
            "alpha",
            3,
            genre="Older",
            gold_loaded_at=march_utc("01 00:00") - timedelta(days=1),
        ),
        make_game("beta", 2, genre="Action", metacritic_score=100),
        make_game("beta-again", 2, genre="Action"),
        make_game("gamma", None),
        make_game("delta", None, metacritic_score=-1),
        make_game("retired", 5, genre="Zero"),
        make_game("stranger", 999, genre="Action"),
    ]


def _facts() -> list[dict]:
    return [
        *(make_popularity_fact("alpha", day, day) for day in (1, 2, 5, 9, 14, 20, 27)),
        make_popularity_fact("alpha", 28, None, avg_viewer_count=Decimal(4)),
        *(
            make_popularity_fact("alpha", 30, value, avg_viewer_count=Decimal(1))
            for value in ("10.00", "10.00", "3.00", None)
        ),
        make_popularity_fact("beta", 5, 5),
        make_popularity_fact("beta", 6, 5),
        make_popularity_fact("beta-again", 6, None),
        make_popularity_fact("beta", 30, 10),
        make_popularity_fact("beta-again", 30, None),
        make_popularity_fact("gamma", 29, "-0.02"),
        make_popularity_fact("gamma", 30, "-0.01"),
        make_popularity_fact("delta", 30, "0.17"),
        make_popularity_fact("retired", 30, 0),
        make_popularity_fact("stranger", 30, "9999999999.99"),
        make_popularity_fact("orphan", 31, 1),
    ]


def _price_facts() -> list[dict]:
    duplicate_fact = make_price_fact(
        "alpha", "30 02:30", "9.00", currency="GBP", promotion_flag=True
    )
    return [
        duplicate_fact,
        duplicate_fact,
        make_price_fact("alpha", "30 02:30", "9.00", currency="GBP"),
        make_price_fact("alpha", "29 02:30", "12.00"),
        make_price_fact(
            "beta", "20 00:00", "0.00", promotion_flag=True, store_id="store-2"
        ),
        make_price_fact("beta", "20 00:00", "-1.00"),
        make_price_fact("beta", "19 00:00", "2.00", promotion_flag=True),
        make_price_fact("orphan", "20 00:00", "1.00", promotion_flag=True),
    ]

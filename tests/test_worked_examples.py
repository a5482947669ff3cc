"""Test market reports against hand-calculated results on small datasets."""

import math
from decimal import Decimal

import pytest

from playmeter.plans.market import queries
from tests.support import (
    march_utc,
    make_player_event,
    make_price_snapshot,
    title,
    values,
    make_viewer_event,
)


def test_audience_spike_requires_three_prior_days_and_exceeds_3x_their_mean(
    spark, lake_of
):
    daily_viewers = {
        1: [10, 10, 13, 34],
        2: [10, 10, 13, 33],
        3: [1, 1, 1, 9],
        4: [1, 1, 50],
    }
    lake = lake_of(
        viewer_events=[
            make_viewer_event(appid, f"0{day} 12:00", count)
            for appid in daily_viewers
            for day, count in enumerate(daily_viewers[appid], 1)
        ],
        player_events=[
            make_player_event(1, "04 12:00", 5),
            make_player_event(1, "05 12:00", 8),
        ],
    )
    assert values(queries.audience_spikes(spark, lake.root).drop("day")) == [
        (1, 34, 11, 3, 5, 8)
    ]


def test_promotion_period_spans_first_discount_to_next_regular_price(spark, lake_of):
    offers = [
        ("8.00", 20),
        ("10.00", 0),
        ("5.00", 50),
        ("7.00", 30),
        ("12.00", 0),
        ("6.00", 50),
    ]
    lake = lake_of(
        price_snapshots=[
            make_price_snapshot(1, f"0{day} 02:30", *offer)
            for day, offer in enumerate(offers, 1)
        ]
    )
    assert [row[1:] for row in values(queries.promotion_periods(spark, lake.root))] == [
        (
            march_utc("01 02:30"),
            march_utc("01 02:30"),
            march_utc("02 02:30"),
            1,
            20,
            8,
            None,
        ),
        (
            march_utc("03 02:30"),
            march_utc("04 02:30"),
            march_utc("05 02:30"),
            2,
            50,
            5,
            10,
        ),
        (march_utc("06 02:30"), march_utc("06 02:30"), None, 1, 50, 6, 12),
    ]


def test_discount_response_factor_is_independent_of_baseline_player_count(
    spark, lake_of
):
    observations = [
        (1, "01", 9, 0),
        (1, "02", 19, 50),
        (2, "01", 999, 0),
        (2, "02", 1999, 50),
    ]
    lake = lake_of(
        game_mapping=[title(1, genre="Puzzle"), title(2, genre="Puzzle")],
        player_events=[
            make_player_event(appid, f"{day} 12:00", count)
            for appid, day, count, _ in observations
        ],
        price_snapshots=[
            make_price_snapshot(appid, f"{day} 02:30", "1.00", discount_pct)
            for appid, day, _, discount_pct in observations
        ],
    )
    [model] = values(queries.discount_response_model(spark, lake.root))
    assert model == ("Puzzle", 2, 4, pytest.approx(2 * math.log(2)), pytest.approx(2))


def test_market_share_sums_players_and_deduplicates_viewers_across_editions(
    spark, lake_of
):
    editions = [title(appid, genre="Puzzle", twitch_game_id="77") for appid in (1, 2)]
    lake = lake_of(
        game_mapping=[
            *editions,
            title(3, genre="Racing"),
            title(4, genre="Racing", is_active=False),
        ],
        player_events=[
            make_player_event(appid, "01 12:00", 10 * appid) for appid in (1, 2, 3, 4)
        ]
        + [make_player_event(3, "01 13:00", 90)],
        viewer_events=[
            make_viewer_event(1, "01 12:00", 7),
            make_viewer_event(2, "01 12:00", 9),
        ],
    )
    assert values(queries.genre_market_share(spark, lake.root).drop("day")) == [
        ("Puzzle", 2, 30, 1, 9, Decimal("33.3")),
        ("Racing", 1, 60, 0, None, Decimal("66.7")),
    ]


def test_rivals_are_undiscounted_same_genre_titles_with_closest_player_counts(
    spark, lake_of
):
    baseline_players = {1: 100, 2: 110, 3: 90, 4: 100, 5: 100, 6: 101}
    lake = lake_of(
        game_mapping=[
            title(appid, genre="Racing" if appid == 5 else "Puzzle")
            for appid in baseline_players
        ],
        player_events=[
            make_player_event(appid, "03 00:00", count)
            for appid, count in baseline_players.items()
        ]
        + [
            make_player_event(appid, "17 00:00" if appid == 6 else "16 23:59", appid)
            for appid in baseline_players
        ],
        price_snapshots=[
            make_price_snapshot(1, "01 02:30", "9"),
            make_price_snapshot(1, "10 02:30", "5", 40),
            make_price_snapshot(4, "16 02:30", "5", 40),
        ],
    )
    assert values(
        queries.rival_promotion_impact(spark, lake.root).drop("launch_day")
    ) == [
        (1, 1, 2, 100, 1, 110, 2),
        (1, 2, 3, 100, 1, 90, 3),
    ]

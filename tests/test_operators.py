"""Test the generic operators against brute-force results on random data with hot keys, ties and nulls."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR, MINUTE
from playmeter.operators import lookup
from playmeter.operators.checks import (
    accepted_values,
    unique_combination,
    foreign_key,
    in_range,
    not_null,
    run_checks,
    unique,
)
from playmeter.operators.components import connected_components
from playmeter.operators.keys import first_per_key, last_per_key
from playmeter.operators.ordering import (
    BAND_WIDTH,
    exact_percentile,
    nearest_values,
    with_rank,
)
from playmeter.operators.schedule import (
    Schedule,
    count_covered_keys,
    find_firing_intervals,
)
from playmeter.operators.timeline import join_as_of, with_neighbour
from playmeter.operators.upsert import source_col, upsert
from playmeter.sources.inline import create_local_df
from tests.support import march_utc, interpolate_percentile, values


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_local_df(
        spark,
        [(1, 2, "b"), (1, 1, None), (None, 5, "c")],
        "key int, place int, text string",
    )
    assert values(first_per_key(df, ["key"], ["place"])) == [
        (None, 5, "c"),
        (1, 1, None),
    ]
    assert values(last_per_key(df, ["key"], ["place"])) == [(None, 5, "c"), (1, 2, "b")]


def test_upsert_updates_all_matching_rows_and_never_matches_null_keys(spark):
    target_df = create_local_df(
        spark,
        [(1, "a", 1), (1, "b", 2), (2, "c", 3), (None, "d", 4)],
        "key int, text string, kept int",
    )
    source_df = create_local_df(spark, [(1, None), (3, "new")], "key int, text string")
    assert values(
        upsert(
            target_df,
            source_df,
            ["key"],
            {"text": source_col("text")},
            {"kept": F.col("key") * 10},
        )
    ) == [
        (None, "d", 4, "untouched"),
        (1, None, 1, "updated"),
        (1, None, 2, "updated"),
        (2, "c", 3, "untouched"),
        (3, "new", 30, "inserted"),
    ]


@pytest.mark.parametrize("largest_group", [601, None])
def test_rank_matches_builtin_window_function(spark, largest_group):
    rng = random.Random(1)
    hundredths = [
        None,
        0,
        0,
        -1,
        BAND_WIDTH - 1,
        BAND_WIDTH,
        -BAND_WIDTH,
        10**12 - 1,
        1 - 10**12,
    ]
    hundredths += [rng.randrange(-5 * BAND_WIDTH, 5 * BAND_WIDTH) for _ in range(40)]
    scores = [
        None if number is None else Decimal(number) / 100 for number in hundredths
    ]
    rows = [
        (row_id, rng.choice(["hot", "hot", "cold", None]), rng.choice(scores))
        for row_id in range(600)
    ]
    df = create_local_df(
        spark,
        [*rows, (-1, "no values", None)],
        "id int, genre string, score decimal(12,2)",
    )
    window_exprs = (
        "rank() OVER (PARTITION BY genre ORDER BY score DESC NULLS LAST)",
        "sum(score) OVER (PARTITION BY genre)",
    )
    ranked_df = with_rank(df, ["genre"], "score", largest_group)
    assert values(ranked_df, "id", "rank", "group_total") == values(
        df, "id", *window_exprs
    )


@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_exact_percentile_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    groups = {
        size: [
            (
                rng.choice([7, rng.randrange(-20 * BAND_WIDTH, 20 * BAND_WIDTH)]),
                rng.randint(1, 3),
            )
            for _ in range(size)
        ]
        for size in (1, 2, 3, 11, 21, 300)
    }
    df = create_local_df(
        spark,
        [(size, *pair) for size, pairs in groups.items() for pair in pairs],
        "size int, n bigint, w int",
    )
    expected = [
        (
            size,
            interpolate_percentile(
                [number for number, weight in pairs for _ in range(weight)], percent
            ),
        )
        for size, pairs in groups.items()
    ]
    assert values(exact_percentile(df, "n", percent, ["size"], weight="w")) == expected


@pytest.mark.parametrize("band_width", [300, 1 << 18])
def test_nearest_values_match_brute_force(spark, monkeypatch, band_width):
    monkeypatch.setattr("playmeter.operators.ordering.BAND_WIDTH", band_width)
    rng = random.Random(7)
    schema = "id int, team int, value decimal(12,2)"
    candidates = [
        (n, rng.choice([0] * 40 + [1] * 6 + [2]), Decimal(rng.randrange(-20, 20)))
        for n in range(160)
    ]
    query_rows = [
        (0, team, Decimal(step) / 2) for team in range(4) for step in range(-70, 70)
    ]
    input_dfs = create_local_df(spark, query_rows, schema), create_local_df(
        spark, candidates, schema
    )
    assert values(
        nearest_values(*input_dfs, ["team"], "value", "id", 3),
        "team",
        "value",
        "nearest.id",
    ) == [
        (
            team,
            value,
            [
                n
                for _, n in sorted(
                    (abs(v - value), n) for n, t, v in candidates if t == team
                )[:3]
            ],
        )
        for _, team, value in query_rows
    ]


def test_exact_percentile_of_empty_input_returns_single_null(spark):
    assert values(exact_percentile(spark.range(0), "id", 95)) == [None]


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("rows_per_window", [100, 1000])
def test_with_neighbour_matches_builtin_window_function(
    spark, monkeypatch, following, rows_per_window
):
    monkeypatch.setattr("playmeter.operators.timeline.ROWS_PER_WINDOW", rows_per_window)
    rng = random.Random(2)
    rows = [
        (
            row_id,
            rng.randrange(3),
            march_utc("01 00:00") + rng.randrange(60) * 500 * MINUTE,
            rng.choice([row_id, None, None]),
        )
        for row_id in range(300)
    ]
    df = create_local_df(spark, rows, "id int, key int, seen timestamp, value int")
    order_by = "seen DESC, id DESC" if following else "seen, id"
    window_expr = f"last(value, true) OVER (PARTITION BY key ORDER BY {order_by} ROWS BETWEEN 999 PRECEDING AND 1 PRECEDING)"
    result_df = with_neighbour(
        df, "key", "seen", "id", F.col("value"), "neighbour", following
    )
    assert values(result_df, "id", "neighbour") == values(df, "id", window_expr)


def test_as_of_join_matches_brute_force(spark):
    rng, max_age = random.Random(3), 2 * HOUR

    def make_random_rows(count: int, keys: list[str]) -> list[tuple]:
        return [
            (
                row_id,
                rng.choice(keys),
                march_utc("01 00:00") + rng.randrange(300) * 10 * MINUTE,
            )
            for row_id in range(count)
        ]

    versions = make_random_rows(900, ["busy"] * 60 + ["calm"])
    events = make_random_rows(500, ["busy", "calm", "unknown"])
    expected = []
    for event_id, key, event_time in events:
        valid_versions = [
            (valid_from, version_id)
            for version_id, version_key, valid_from in versions
            if version_key == key and timedelta(0) <= event_time - valid_from <= max_age
        ]
        expected.append((event_id, max(valid_versions)[1] if valid_versions else None))
    joined_df = join_as_of(
        create_local_df(spark, events, "event int, key string, seen timestamp"),
        create_local_df(spark, versions, "number int, key string, seen timestamp"),
        key="key",
        instant="seen",
        tie_break="number",
        max_age=max_age,
    )
    assert values(joined_df, "event", "number") == expected


def test_connected_components_handles_long_shuffled_chain_and_large_star_graph(spark):
    chain = list(range(1, 130))
    random.Random(4).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
        (7, 7),
    ]
    expected = [
        *((node, 1) for node in range(2, 130)),
        *((node, 1000) for node in [*range(1001, 1400), 2000]),
    ]
    assert (
        values(
            connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_count_covered_keys_matches_brute_force_at_every_tick(spark):
    rng = random.Random(5)
    schedule = Schedule(march_utc("01 00:30"), march_utc("03 00:30"), HOUR)
    starts = [schedule.first + rng.randrange(-10, 60) for _ in range(80)]
    intervals = [
        (rng.randrange(9), start, start + rng.randrange(-2, 9)) for start in starts
    ]
    expected = [
        (tick, len({key for key, start, end in intervals if start <= tick < end}))
        for tick in range(schedule.first, schedule.last + 1)
    ]
    df = create_local_df(
        spark, intervals, "key int, from_tick bigint, until_tick bigint"
    )
    assert len(expected) == 48
    assert values(count_covered_keys(df, "key", schedule)) == expected


def test_firing_interval_keeps_first_value_and_stays_open_at_schedule_end(spark):
    schedule = Schedule(march_utc("01 00:00"), march_utc("01 04:00"), HOUR)
    first_tick = schedule.first
    states = [(True, None), (True, 8), (False, 1), (True, 9), (True, 10)]
    df = create_local_df(
        spark,
        [(first_tick + step, *state) for step, state in enumerate(states)],
        "tick long, fired boolean, value int",
    )
    assert values(find_firing_intervals(df, schedule)) == [
        (first_tick, first_tick + 2, None, 2),
        (first_tick + 3, None, 9, 2),
    ]


def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    skewed_df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS name")
    joined_df = lookup.join_salted(skewed_df, lookup_df, ["key"], spread_by="id")
    assert values(joined_df, "id", "name") == values(
        skewed_df.join(lookup_df, "key"), "id", "name"
    )


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit_and_preserves_rows(
    spark, monkeypatch, size, broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    lookup_df = lookup.broadcast_if_small(spark.range(size))
    assert values(lookup_df) == list(range(size))
    assert (lookup_df.inputFiles() == []) == broadcast


def test_nulls_violate_only_null_sensitive_checks(spark):
    df = create_local_df(
        spark,
        [(None, "x"), (None, "x"), (1, "x"), (1, "x"), (-1, None), (9, "y")],
        "id int, kind string",
    )
    checks = [
        not_null("rows", "id"),
        unique("rows", "id"),
        unique("rows", "id", null_is_a_value=True).called("with nulls"),
        unique_combination("rows", "id", "kind"),
        in_range("rows", "id", above=0),
        accepted_values("rows", "kind", ["x", "y"]),
        foreign_key("rows", "id", "parents"),
    ]
    parents_df = create_local_df(spark, [(9,), (9,), (None,)], "id int")
    assert dict(
        values(
            run_checks({"rows": df, "parents": parents_df}, checks),
            "check_name",
            "violations",
        )
    ) == {
        "rows.not_null(id)": 2,
        "rows.unique(id)": 1,
        "with nulls": 2,
        "rows.grain(id,kind)": 1,
        "rows.range(id)": 1,
        "rows.accepted(kind)": 0,
        "rows.parent(id)": 3,
    }

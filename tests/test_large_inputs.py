"""Force the large-input code paths on small tables and verify that the results are unchanged."""

import pytest

from playmeter.catalogue import QUERIES
from playmeter.expected import expected_sql
from playmeter.functions.instants import DAY
from playmeter.operators import lookup, ordering, timeline
from playmeter.sources.tables import PLAYER_EVENTS
from playmeter.streaming import inbox
from playmeter.streaming.runner import RunningStream
from tests.support import assert_same_rows, connect_duckdb, make_player_event, values

SIZE_DEPENDENT_QUERIES = (
    "genre_ranking",
    "genre_ranking_history",
    "title_scorecard",
    "promotion_effect",
    "consumer_backlog",
    "collect_price_snapshots",
    "collect_viewer_counts",
    "archive_api_calls",
    "message_quarantine",
    "promotion_periods",
    "rival_promotion_impact",
    "merge_dim_games",
    "merge_popularity_facts",
    "merge_price_facts",
    "popularity_dashboard_view",
)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_results_are_unchanged_above_size_thresholds(spark, folder, monkeypatch, name):
    monkeypatch.setattr(ordering, "BAND_WIDTH", 4)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "MAX_UNSPLIT_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(timeline, "VERSIONS_PER_CELL", 2)
    monkeypatch.setattr(timeline, "ROWS_PER_WINDOW", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = connect_duckdb(folder).sql(expected_sql(QUERIES[name])).to_arrow_table()
    assert_same_rows(QUERIES[name](session, str(folder)).toArrow(), expected)


def test_long_history_is_replayed_in_multiple_ordered_batches(lake_of):
    lake = lake_of(
        player_events=[
            make_player_event(1, f"0{day} 00:00", day) for day in (9, 1, 6, 2)
        ]
    )
    batches = []

    def drain(stream) -> None:
        RunningStream(
            lake,
            "days",
            stream,
            lambda batch_df, _: batches.append(values(batch_df, "player_count")),
        ).wait()

    assert len(inbox.replay(lake, [PLAYER_EVENTS], drain, span=2 * DAY)) == 3
    assert batches == [[1, 2], [6], [9]]

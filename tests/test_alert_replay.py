"""Check the replay of all alert rules against a plain Python reference that evaluates each tick in order."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from playmeter.functions.instants import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    to_micros,
    start_of_day,
)
from playmeter.plans.supervision import queries
from playmeter.settings import AS_OF
from playmeter.sources.lake import Lake
from playmeter.sources.tables import (
    FACT_POPULARITY,
    GAME_MAPPING,
    JOB_RUNS,
    PLAYER_EVENTS,
)
from playmeter.streaming.inbox import get_first_arrival_time
from playmeter.streaming.queries import stream_supervision
from tests.support import (
    march_utc,
    make_popularity_fact,
    interpolate_percentile,
    make_player_event,
    records,
    run,
    title,
    values,
)

THRESHOLD_CHECKS = {
    "fraicheur_frequentation": lambda value: value > 90,
    "completude_collecte": lambda value: value < 100,
    "latence_p95": lambda value: value > 300,
    "retard_entrepot_gold": lambda value: value > 1,
    "echecs_composants": lambda value: value > 0,
    "composant_muet": lambda value: value > 0,
}
LOOKBACK_HOURS = {
    "steam_producer": 24,
    "kafka_to_postgres": 24,
    "steam_prices": 26,
    "snowpark_promotion": 26,
}


def divide_and_round(dividend, divisor: int, precision: str) -> Decimal:
    return (Decimal(dividend) / divisor).quantize(Decimal(precision), ROUND_HALF_UP)


def compute_expected_gauges(
    now: datetime,
    events: list[dict],
    active_title_count: int,
    days: set,
    runs: list[dict],
) -> dict:
    ingested_events = [event for event in events if event["ingested_at"] <= now]
    recent_events = [
        event for event in ingested_events if event["collected_at"] > now - DAY
    ]
    latencies = [
        to_micros(event["ingested_at"] - event["collected_at"])
        for event in recent_events
    ]
    promoted_days = [
        day
        for day in days
        if start_of_day(day) + timedelta(hours=26, minutes=30) <= now
    ]
    started_runs = [job_run for job_run in runs if job_run["started_at"] <= now]
    failed_runs = [
        job_run
        for job_run in started_runs
        if job_run["status"] == "failed" and (job_run["ended_at"] or now) <= now
    ]
    live_components = {
        r["component"]
        for r in started_runs
        if r["started_at"] > now - LOOKBACK_HOURS.get(r["component"], 0) * HOUR
    }
    last_collected_at = max(
        (event["collected_at"] for event in ingested_events), default=None
    )
    return {
        "fraicheur_frequentation": (
            divide_and_round(
                to_micros(now - last_collected_at), to_micros(MINUTE), "0.1"
            )
            if last_collected_at
            else None
        ),
        "completude_collecte": divide_and_round(
            100 * len({event["steam_appid"] for event in recent_events}),
            active_title_count,
            "0.1",
        ),
        "latence_p95": (
            divide_and_round(interpolate_percentile(latencies, 95), 10**6, "0.01")
            if latencies
            else None
        ),
        "retard_entrepot_gold": (
            (now.date() - max(promoted_days)).days if promoted_days else None
        ),
        "echecs_composants": sum(
            job_run["started_at"] > now - DAY for job_run in failed_runs
        ),
        "composant_muet": len(LOOKBACK_HOURS.keys() - live_components),
    }


def simulate_alert_log(
    lake: Lake, start: datetime, end: datetime, runs_arrive_ended: bool = False
) -> list[tuple]:
    events = records(lake.read(PLAYER_EVENTS))
    runs = records(lake.read(JOB_RUNS))
    active_title_count = lake.read(GAME_MAPPING).filter("is_active").count()
    days = set(values(lake.read(FACT_POPULARITY), "day"))
    resolved_alerts, open_alerts = [], {}
    for tick in range((end - start) // QUARTER_HOUR + 1):
        now = start + tick * QUARTER_HOUR
        visible_runs = [
            job_run
            for job_run in runs
            if not runs_arrive_ended or (job_run["ended_at"] or now) <= now
        ]
        for rule, value in compute_expected_gauges(
            now, events, active_title_count, days, visible_runs
        ).items():
            if value is None or THRESHOLD_CHECKS[rule](value):
                open_alerts.setdefault(rule, (rule, now, value))
            elif rule in open_alerts:
                resolved_alerts.append((*open_alerts.pop(rule), now))
    return sorted(
        resolved_alerts + [(*open_alert, None) for open_alert in open_alerts.values()],
        key=lambda alert: alert[:2],
    )


def test_replay_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    replayed_df = queries.alert_log_replay(spark, data_dir).cache()
    lake = Lake(spark, data_dir)
    first_promotion = start_of_day(
        values(lake.read(FACT_POPULARITY), "min(day)")[0]
    ) + timedelta(hours=26, minutes=30)
    assert first_promotion.month == 2
    assert values(
        replayed_df, "rule", "opened_at", "value", "resolved_at"
    ) == simulate_alert_log(lake, first_promotion, AS_OF)
    for alert in records(replayed_df):
        is_critical = alert["severity"] == "critique"
        assert alert["notified_at"] == (alert["opened_at"] if is_critical else None)
        assert (alert["closing_notice"] is not None) == (
            is_critical and alert["resolved_at"] is not None
        )
    replayed_df.unpersist()


def test_streaming_alert_log_matches_per_tick_evaluation(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    alerts_df = stream_supervision(spark, data_dir)
    alert_log = values(
        alerts_df, "rule", "opened_at", "cast(value AS decimal(18,2))", "resolved_at"
    )
    lake = Lake(spark, data_dir)
    start = (
        EPOCH
        + -(
            (EPOCH - get_first_arrival_time(lake, [PLAYER_EVENTS, JOB_RUNS]))
            // QUARTER_HOUR
        )
        * QUARTER_HOUR
    )
    # An alert that is already open when the stream starts carries over, so no new one opens on the first tick.
    carried_over = {
        rule: resolved_at
        for rule, opened_at, _, resolved_at in alert_log
        if opened_at < start < (resolved_at or AS_OF)
    }
    expected = simulate_alert_log(lake, start, AS_OF + 2 * HOUR, runs_arrive_ended=True)
    expected_carried_over = [
        alert for alert in expected if alert[1] == start and alert[0] in carried_over
    ]
    assert carried_over == {
        rule: resolved_at for rule, _, _, resolved_at in expected_carried_over
    }
    assert [alert for alert in alert_log if alert[1] >= start] == [
        alert for alert in expected if alert not in expected_carried_over
    ]
    freshness_alerts = [
        alert
        for alert in records(alerts_df)
        if alert["rule"] == "fraicheur_frequentation"
    ]
    [outage] = [
        alert
        for alert in freshness_alerts
        if alert["opened_at"] < march_utc("16 12:00") < (alert["resolved_at"] or AS_OF)
    ]
    assert (outage["notified_at"], outage["resolution_notified_at"]) == (
        outage["opened_at"],
        outage["resolved_at"],
    )
    assert [
        alert["resolved_at"] for alert in freshness_alerts if alert["opened_at"] > AS_OF
    ] == [None]


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_reference_on_random_data_near_thresholds(spark, lake_of, seed):
    rng = random.Random(seed)
    start = march_utc("10 00:00")

    def random_timestamp() -> datetime:
        return start + rng.randrange(-50, 1500) * 5 * MINUTE

    delays = [
        timedelta(seconds=delay)
        for delay in [10] * 40 + [-4000, 290, 300, 300.005, 301, 340, 900, 200_000]
    ]
    lake = lake_of(
        game_mapping=[title(appid) for appid in range(8)],
        player_events=[
            make_player_event(
                rng.randrange(8), random_timestamp(), 1, rng.choice(delays)
            )
            for _ in range(140)
        ],
        fact_popularity=[make_popularity_fact("alpha", day, 1) for day in (10, 11, 13)],
        job_runs=[
            run(
                rng.choice([*LOOKBACK_HOURS, "other"]),
                random_timestamp(),
                rng.choice(["success"] * 14 + ["failed", "started"]),
            )
            for _ in range(50)
        ],
    )
    expected = simulate_alert_log(lake, start, start + 7 * DAY)
    replayed_df = queries.alert_log_replay(
        spark, lake.root, as_of=start + 7 * DAY, since=start
    )
    assert {alert[0] for alert in expected} == set(THRESHOLD_CHECKS)
    assert values(replayed_df, "rule", "opened_at", "value", "resolved_at") == expected

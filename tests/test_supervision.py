import pytest

from playmeter.outcome import JobError
from playmeter.plans.supervision import queries
from playmeter.plans.supervision.alerts import escalate, supervise
from playmeter.plans.supervision.components import LIVENESS_WINDOW_HOURS
from playmeter.plans.supervision.heartbeat import send_bulletin
from playmeter.plans.supervision.notices import OUTBOX, notify
from playmeter.settings import AS_OF
from playmeter.sources.journal import journaled, read_local_runs
from playmeter.sources.tables import ALERTS, PLAYER_EVENTS
from tests.support import (
    Stopped,
    make_alert,
    march_utc,
    make_popularity_fact,
    make_df,
    make_player_event,
    records,
    run,
    title,
    values,
)

HEALTHY_TABLES = {
    "game_mapping": [title(1)],
    "player_events": [make_player_event(1, "31 21:00", 5)],
    "fact_popularity": [make_popularity_fact("alpha", 31, 5)],
    "job_runs": [
        run(component, "31 21:00")
        for component in (*LIVENESS_WINDOW_HOURS, "moteur_alertes")
    ],
}


def test_alert_opens_once_keeps_initial_value_and_auto_resolves(spark, lake_of):
    lake = lake_of(**HEALTHY_TABLES)
    assert supervise(lake, AS_OF).counts["nominal"] == 6
    outcome = supervise(lake, march_utc("31 22:35"))
    assert (outcome.counts["opened"], outcome.failures) == (
        1,
        ["fraicheur_frequentation"],
    )
    [alert] = records(lake.read(ALERTS))
    assert (alert["value"], alert["threshold"], alert["opened_at"]) == (
        95,
        90,
        march_utc("31 22:35"),
    )
    assert alert["message"] == "Minutes since the last player reading: 95 (limit 90)."
    assert supervise(lake, march_utc("31 22:50")).counts["still_open"] == 1
    assert records(lake.read(ALERTS)) == [alert]
    lake.table(PLAYER_EVENTS).append(
        make_df(spark, PLAYER_EVENTS, [make_player_event(1, "31 23:00", 5)])
    )
    assert supervise(lake, march_utc("31 23:05")).failures == []
    assert records(lake.read(ALERTS)) == [
        {**alert, "resolved_at": march_utc("31 23:05")}
    ]
    assert set(values(read_local_runs(lake), "status")) == {"success"}


def test_cleared_rule_resolves_all_open_alerts_and_new_alerts_get_unique_ids(lake_of):
    resolved_alert = make_alert(
        "latence_p95", "01 00:00", resolved_at=march_utc("02 00:00")
    )
    lake = lake_of(
        **HEALTHY_TABLES,
        alerts=[
            resolved_alert,
            make_alert("latence_p95", "30 00:00"),
            make_alert("latence_p95", "31 00:00"),
        ]
    )
    with pytest.raises(Stopped), journaled(lake, "loader"):
        raise Stopped
    assert supervise(lake, AS_OF).failures == ["echecs_composants"]
    assert values(lake.read(ALERTS), "resolved_at") == [
        None,
        march_utc("02 00:00"),
        AS_OF,
        AS_OF,
    ]
    assert len(set(values(lake.read(ALERTS), "alert_id"))) == 4


def test_missing_metrics_fire_alerts_and_show_as_unknown(spark, lake_of):
    lake = lake_of()
    states = values(queries.platform_status(spark, lake.root), "state")
    assert states == ["inconnu"] * 4 + ["nominal"]
    assert supervise(lake, AS_OF).counts["opened"] == 5
    assert (
        values(
            lake.read(ALERTS).filter("value IS NULL"), "contains(message, 'inconnue')"
        )
        == [True] * 4
    )


@pytest.mark.parametrize(
    ("severity", "failures"), [("avertissement", []), ("critique", ["latence_p95"])]
)
def test_escalates_only_critical_alerts_without_logging_failed_run(
    lake_of, severity, failures
):
    lake = lake_of(alerts=[make_alert("latence_p95", "31 00:00", severity)])
    assert escalate(lake, AS_OF).failures == failures
    assert read_local_runs(lake).isEmpty()


def test_notify_retries_only_undelivered_notifications(lake_of):
    open_alert = make_alert("echecs_composants", "31 20:00", message="1 > 0")
    resolved_alert = make_alert(
        "latence_p95",
        "31 10:00",
        notified_at=march_utc("31 10:00"),
        resolved_at=march_utc("31 16:20"),
    )
    resolved_unnotified_alert = make_alert(
        "composant_muet", "30 10:00", resolved_at=march_utc("30 11:00")
    )
    lake = lake_of(alerts=[open_alert, resolved_alert, resolved_unnotified_alert])
    sent_bodies = []

    def record_delivery(notification) -> bool:
        sent_bodies.append(notification.body)
        return True

    with pytest.raises(JobError, match="1 of 2"):
        notify(
            lake,
            AS_OF,
            channel=lambda notification: notification.kind == "closing"
            and record_delivery(notification),
        )
    notify(lake, march_utc("31 21:20"), channel=record_delivery)
    assert notify(lake, march_utc("31 21:35"), channel=record_delivery).rows.isEmpty()
    assert sent_bodies == [
        "<b>RESOLVED</b> latence_p95, at 31/03 18:20 after 6 h 20",
        "<b>ALERT</b> echecs_composants, since 31/03 22:00\n1 &gt; 0",
    ]
    assert values(lake.read(OUTBOX), "body") == sorted(sent_bodies)
    notification_times = values(
        lake.read(ALERTS), "notified_at", "resolution_notified_at"
    )
    assert notification_times == [
        (None, None),
        (march_utc("31 10:00"), AS_OF),
        (march_utc("31 21:20"), None),
    ]
    assert values(read_local_runs(lake), "status") == ["failed", "success", "success"]


def test_bulletin_is_sent_when_platform_is_healthy(lake_of):
    lake = lake_of(**HEALTHY_TABLES)
    assert values(send_bulletin(lake, AS_OF).rows, "section", "alarm") == [
        ("supervision", False)
    ]
    [body] = values(lake.read(OUTBOX), "body")
    assert (
        "31/03 23:05" in body
        and "Open alerts: 0" in body
        and body.count("(nominal)") == 5
    )
    assert values(read_local_runs(lake), "component", "status") == [
        ("battement", "success")
    ]


def test_bulletin_reports_inactive_alert_engine_and_lists_critical_alerts_first(
    lake_of,
):
    lake = lake_of(
        alerts=[
            make_alert("mild", "01 00:00", "avertissement"),
            make_alert("later", "03 00:00"),
            make_alert("<soon>", "02 00:00"),
        ]
    )
    send_bulletin(lake, AS_OF)
    [body] = values(lake.read(OUTBOX), "body")
    assert "It is silent" in body
    assert body.index("&lt;soon&gt;") < body.index("later") < body.index("mild")

"""Constraint checks for the silver layer and related tables, since Parquet does not enforce constraints."""

from pyspark.sql import functions as F

from playmeter.operators.checks import (
    Check,
    accepted_values,
    unique_combination,
    foreign_key,
    in_range,
    not_null,
    unique,
)
from playmeter.sources.tables import (
    ALERTS,
    DIM_GAMES,
    GAME_MAPPING,
    JOB_RUNS,
    PLAYER_EVENTS,
    PRICE_SNAPSHOTS,
    RAW_ARCHIVE,
    READING_KEY,
    VIEWER_EVENTS,
)

SILVER_TABLES = (
    RAW_ARCHIVE,
    GAME_MAPPING,
    PLAYER_EVENTS,
    VIEWER_EVENTS,
    PRICE_SNAPSHOTS,
    DIM_GAMES,
    JOB_RUNS,
    ALERTS,
)

SILVER_CHECKS = (
    Check(
        "raw_archive",
        "explained",
        ("reject_reason",),
        lambda reason: ~F.col("usable") & reason.isNull(),
    ),
    unique("game_mapping", "steam_appid"),
    not_null("game_mapping", "unified_name"),
    unique_combination("player_events", *READING_KEY),
    foreign_key("player_events", "steam_appid", "game_mapping"),
    in_range("player_events", "player_count", at_least=0),
    unique_combination("viewer_events", *READING_KEY),
    foreign_key("viewer_events", "steam_appid", "game_mapping"),
    in_range("viewer_events", "viewer_count", at_least=0),
    in_range("viewer_events", "stream_count", at_least=0),
    unique_combination("price_snapshots", *READING_KEY),
    foreign_key("price_snapshots", "steam_appid", "game_mapping"),
    in_range("price_snapshots", "price_final", at_least=0),
    in_range("price_snapshots", "price_initial", at_least=0),
    in_range("price_snapshots", "discount_percent", at_least=0, at_most=100),
    accepted_values("dim_games", "critical_tier", ["Acclaimed", "Favorable", "Mixed"]),
    accepted_values("job_runs", "status", ["started", "success", "failed"]),
    accepted_values("alerts", "severity", ["critique", "avertissement"]),
    Check(
        "alerts",
        "open_once",
        ("rule",),
        lambda _: F.isnull("resolved_at"),
        repeats=True,
    ),
)

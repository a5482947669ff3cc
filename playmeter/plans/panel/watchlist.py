"""Validate the watchlist files, which drive all data collection, and load them into the title mapping."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import timestamp_lit
from playmeter.operators.checks import Check, report_to_outcome, run_checks, unique
from playmeter.operators.keys import last_per_key, union_by_name
from playmeter.operators.upsert import (
    assign_from_source,
    source_col,
    target_col,
    upsert,
)
from playmeter.outcome import Outcome
from playmeter.session import run_in_parallel
from playmeter.sources.journal import MAPPING_LOADER, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.panel_files import (
    WATCHLIST,
    explode_file_entries,
    parse_panel_files,
    read_panel_folder,
)
from playmeter.sources.sinks import write_upsert_result
from playmeter.sources.tables import GAME_MAPPING, PANEL_FILES, TableSpec

WATCHLIST_REJECTS = TableSpec(
    "watchlist_rejects", "file_id string, position int, reason string"
)

WATCHLIST_CHECKS = (
    Check("files", "readable", ("entries",), F.isnull, label="file_unreadable"),
    Check(
        "files",
        "not_empty",
        ("entries",),
        lambda entries: F.size(entries) == 0,
        label="list_empty",
    ),
    Check(
        "entries",
        "given",
        ("has_appid", "has_name"),
        lambda appid, name: ~(appid & name),
        label="field_missing",
    ),
    Check(
        "entries",
        "range",
        ("has_appid",),
        lambda has_appid: has_appid & ~_has_valid_id(),
        label="appid_invalid",
    ),
    unique("entries", "steam_appid").called("appid_repeated"),
    unique("entries", "unified_name").called("name_repeated"),
)


def read_watchlist_files(lake: Lake, watchlist_dir: str | None = None) -> DataFrame:
    """Read the JSON files in ``watchlist_dir`` if provided, otherwise the lake's ``panel_files`` table."""
    return (
        read_panel_folder(lake.spark, watchlist_dir, WATCHLIST)
        if watchlist_dir
        else lake.read(PANEL_FILES)
    )


def run_watchlist_checks(files: DataFrame) -> DataFrame:
    """Run the six watchlist checks across all files, including disabled entries."""
    tables = {
        "files": parse_panel_files(files, WATCHLIST),
        "entries": explode_file_entries(files, WATCHLIST),
    }
    return run_checks(tables, WATCHLIST_CHECKS).select(
        "check_name", "violations", "status"
    )


def get_enabled_titles(files: DataFrame) -> DataFrame:
    """Return the valid, enabled entries, deduplicated to the last entry per ``steam_appid``."""
    entries = explode_file_entries(files, WATCHLIST)
    valid_entries = entries.filter(_reject_reason().isNull() & ~F.col("switched_off"))
    titles = last_per_key(valid_entries, ["steam_appid"], ["file_id", "position"])
    return titles.select(
        "steam_appid", "unified_name", "developer", "genre", "steam_name"
    )


def get_watchlist_rejects(files: DataFrame) -> DataFrame:
    """Return unreadable files and invalid entries with their location and reject reason."""
    invalid = (
        explode_file_entries(files, WATCHLIST)
        .withColumn("reason", _reject_reason())
        .filter("reason IS NOT NULL")
    )
    unreadable = (
        parse_panel_files(files, WATCHLIST)
        .filter("entries IS NULL")
        .withColumn("reason", F.lit("file_unreadable"))
    )
    return union_by_name([invalid, unreadable]).select(*WATCHLIST_REJECTS.schema.names)


def merge_watchlist(
    mapping: DataFrame, titles: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the titles into the mapping, preserving resolved ids and the active flag."""
    assignments = {
        **assign_from_source(["unified_name", "developer", "genre"]),
        "steam_name": F.coalesce(source_col("steam_name"), target_col("steam_name")),
        "updated_at": timestamp_lit(as_of),
    }
    defaults = {"is_active": F.lit(True), "updated_at": timestamp_lit(as_of)}
    return upsert(mapping, titles, GAME_MAPPING.key, assignments, defaults)


def check_watchlist(lake: Lake, watchlist_dir: str | None = None) -> Outcome:
    """Validate the watchlist files before they are loaded, failing on any violation."""
    return report_to_outcome(
        run_watchlist_checks(read_watchlist_files(lake, watchlist_dir))
    )


def load_watchlist(
    lake: Lake, as_of: datetime, watchlist_dir: str | None = None
) -> Outcome:
    """Upsert the watchlist into the stored mapping and write rejected records to ``watchlist_rejects``."""
    with journaled(lake, MAPPING_LOADER) as run:
        files = read_watchlist_files(lake, watchlist_dir)
        mapping = lake.table(GAME_MAPPING)
        merged, rejects = run_in_parallel(
            lake.spark,
            lambda: write_upsert_result(
                mapping,
                merge_watchlist(mapping.read(), get_enabled_titles(files), as_of),
            ),
            lambda: lake.table(WATCHLIST_REJECTS).replace(get_watchlist_rejects(files)),
        )
        run.records_written = merged.metrics["inserted"] + merged.metrics["updated"]
        run.records_in = run.records_written + rejects.metrics["rows"]
    return Outcome(
        merged.read(), {**merged.metrics, "set_aside": rejects.metrics["rows"]}
    )


def _has_valid_id() -> Column:
    return F.zeroifnull("steam_appid") > 0


def _reject_reason() -> Column:
    """Return an entry's reject reason, or null if it is valid."""
    return F.when(~_has_valid_id(), "appid_invalid").when(
        F.isnull("unified_name"), "name_missing"
    )

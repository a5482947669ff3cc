"""Helpers for building small test tables and comparing results. All rows built here are synthetic."""

import itertools
import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playmeter.sources import tables
from playmeter.sources.tables import TableSpec

SPECS = {
    spec.name: spec for spec in vars(tables).values() if isinstance(spec, TableSpec)
}

_ids = itertools.count(1)


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def march_utc(text: str) -> datetime:
    """Parse 'day hour:minute[:second]' as a UTC timestamp in March 2025."""
    return datetime.fromisoformat(f"2025-03-{text}").replace(tzinfo=UTC)


def title(appid: int, **overrides) -> dict:
    return {
        "steam_appid": appid,
        "unified_name": f"Title {appid}",
        "is_active": True,
        "updated_at": march_utc("01 00:00"),
        **overrides,
    }


def make_player_event(
    appid: int,
    timestamp: str | datetime,
    count: int,
    delay: timedelta = timedelta(seconds=30),
    **overrides,
) -> dict:
    collected_at = march_utc(timestamp) if isinstance(timestamp, str) else timestamp
    event_fields = {
        "steam_appid": appid,
        "player_count": count,
        "collected_at": collected_at,
    }
    return {
        "event_id": next(_ids),
        **event_fields,
        "ingested_at": collected_at + delay,
        **overrides,
    }


def make_viewer_event(
    appid: int, timestamp: str | datetime, count: int, **overrides
) -> dict:
    return make_player_event(
        appid,
        timestamp,
        0,
        **{
            "viewer_count": count,
            "stream_count": 1,
            "twitch_game_id": "77",
            **overrides,
        },
    )


def make_price_snapshot(
    appid: int, timestamp: str | datetime, price: str, discount: int = 0, **overrides
) -> dict:
    price_fields = {
        "price_final": Decimal(price),
        "discount_percent": discount,
        "currency": "EUR",
    }
    return make_player_event(
        appid, timestamp, 0, **{"snapshot_id": next(_ids), **price_fields, **overrides}
    )


def make_api_call(
    source: str, identifier: object, timestamp: str, payload: object, **overrides
) -> dict:
    call_id = next(_ids)
    return {
        "call_id": call_id,
        "source": source,
        "identifier": str(identifier),
        "collected_at": march_utc(timestamp),
        "http_status": 200,
        "payload": _to_json(payload),
        "received_at": march_utc(timestamp) + timedelta(microseconds=call_id),
        **overrides,
    }


def make_player_call(
    appid: object, timestamp: str, count: object, result: object = 1
) -> dict:
    return make_api_call(
        "steam_player_count",
        appid,
        timestamp,
        {"response": {"player_count": count, "result": result}},
    )


def make_viewer_call(
    category: str, timestamp: str, counts: Iterable[object], cursor: object = None
) -> dict:
    streams = [
        {"user_id": f"u{i}", "viewer_count": count} for i, count in enumerate(counts)
    ]
    return make_api_call(
        "twitch_viewers",
        category,
        timestamp,
        {"data": streams, "pagination": {"cursor": cursor}},
    )


def make_price_call(appid: int, timestamp: str, **price_fields) -> dict:
    return make_api_call(
        "steam_appdetails",
        appid,
        timestamp,
        {str(appid): {"success": True, "data": {"price_overview": price_fields}}},
    )


def message(topic: str, published: str, value: object, **overrides) -> dict:
    kafka_metadata = {"topic": topic, "kafka_partition": 0, "kafka_offset": next(_ids)}
    return {
        **kafka_metadata,
        "message_value": _to_json(value),
        "published_at": march_utc(published),
        **overrides,
    }


def make_player_message(
    appid: object, collected_at: str, count: object, published: str | None = None
) -> dict:
    value = {
        "steam_appid": appid,
        "player_count": count,
        "collected_at": march_utc(collected_at).isoformat(),
    }
    return message("player_count", published or collected_at, value)


def make_panel_file(kind: str, entries: object) -> dict:
    body = (
        entries
        if isinstance(entries, str)
        else json.dumps({"titres": entries}, indent=2).replace("\n", "\r\n")
    )
    return {"file_id": next(_ids), "kind": kind, "body": body}


def make_game(game_id: str, appid: int | None, **overrides) -> dict:
    return {
        "game_id": game_id,
        "steam_appid": appid,
        "unified_name": game_id.title(),
        "gold_loaded_at": march_utc("01 00:00"),
        **overrides,
    }


def make_popularity_fact(game_id: str, day: int, players: object, **overrides) -> dict:
    avg_player_count = None if players is None else Decimal(players)
    return {
        "game_id": game_id,
        "day": march_utc(f"{day:02d} 00:00").date(),
        "avg_player_count": avg_player_count,
        **overrides,
    }


def make_price_fact(game_id: str, timestamp: str, price: str, **overrides) -> dict:
    key_fields = {
        "price_id": f"p{next(_ids)}",
        "game_id": game_id,
        "store_id": "store-1",
        "collected_at": march_utc(timestamp),
    }
    return {
        **key_fields,
        "price": Decimal(price),
        "currency": "EUR",
        "promotion_flag": False,
        **overrides,
    }


def run(
    component: str, timestamp: str | datetime, status: str = "success", **overrides
) -> dict:
    started_at = march_utc(timestamp) if isinstance(timestamp, str) else timestamp
    ended_at = None if status == "started" else started_at + timedelta(seconds=10)
    return {
        "run_id": next(_ids),
        "component": component,
        "status": status,
        "started_at": started_at,
        "ended_at": ended_at,
        **overrides,
    }


def make_alert(
    rule: str, timestamp: str, severity: str = "critique", **overrides
) -> dict:
    return {
        "alert_id": next(_ids),
        "rule": rule,
        "severity": severity,
        "message": "m",
        "opened_at": march_utc(timestamp),
        **overrides,
    }


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.schema)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> None:
    for name, rows in rows_by_table.items():
        pq.write_table(_to_arrow_table(SPECS[name], rows), data_dir / f"{name}.parquet")


def write_inbox_file(inbox_dir: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    inbox_dir.mkdir(exist_ok=True)
    temp_path = inbox_dir / ".draft"
    pq.write_table(_to_arrow_table(spec, rows), temp_path)
    temp_path.rename(inbox_dir / f"{next(_ids)}.parquet")


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view registered for each table in the directory."""
    connection = duckdb.connect()
    for name in SPECS:
        if (path := data_dir / f"{name}.parquet").exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return _normalize_to_utc(df.toArrow()).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars if there is only one column."""
    selected_df = df.selectExpr(*columns) if columns else df
    sorted_rows = _to_sorted_tuples(selected_df.toArrow())
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def interpolate_percentile(samples: list[int], percentile: int) -> Decimal:
    """Compute a percentile by sorting the samples and interpolating linearly."""
    sorted_samples = sorted(samples)
    index, remainder = divmod(percentile * (len(sorted_samples) - 1), 100)
    lower = sorted_samples[index]
    upper = sorted_samples[min(index + 1, len(sorted_samples) - 1)]
    return lower + Decimal(remainder) / 100 * (upper - lower)


def _normalize_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(column.to_pylist() for column in _normalize_to_utc(table).columns),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(spec.schema))


def _to_json(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)

"""Schemas and storage layouts of the tables shared by multiple jobs.

A table written by a single job is defined in that job's module.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from playmeter.functions.instants import utc_day


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    ``key`` is the table's grain, enforced by writers and checks because Parquet has no constraints.
    The highest-cardinality column comes first to make sorting by the key cheap.
    ``dated_by`` is the date or timestamp column whose UTC day partitions the table.
    ``split_by`` is a low-cardinality column that subpartitions each day.
    ``bulky`` tables are written without the shuffle and sort that would produce larger files.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    bulky: bool = False
    split_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the ``columns`` DDL."""
        return StructType.fromDDL(self.columns)

    @property
    def has_instants(self) -> bool:
        """Whether ``dated_by`` is a timestamp rather than a date."""
        return not isinstance(self.schema[self.dated_by].dataType, DateType)

    @property
    def day(self) -> Column:
        """The expression for a row's partition date."""
        return utc_day(self.dated_by) if self.has_instants else F.col(self.dated_by)

    @property
    def folder(self) -> Column:
        """The expression for a row's partition folder name: ``<day>`` or ``<day>.<split_by value>``."""
        return (
            F.concat_ws(".", self.day, F.regexp_replace(self.split_by, r"\W", "_"))
            if self.split_by
            else self.day
        )


# Raw input

PANEL_FILES = TableSpec(
    "panel_files", "file_id bigint, kind string, body string", key=("file_id",)
)

API_CALLS = TableSpec(
    "api_calls",
    """call_id bigint, source string, identifier string, collected_at timestamp, http_status int,
    call_error string, payload string, received_at timestamp""",
    key=("source", "call_id"),
    dated_by="collected_at",
    bulky=True,
    split_by="source",
)

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    """topic string, kafka_partition int, kafka_offset bigint, message_key string,
    message_value string, published_at timestamp""",
    key=("topic", "kafka_partition", "kafka_offset"),
    dated_by="published_at",
)

# Bronze

RAW_ARCHIVE = TableSpec(
    "raw_archive",
    f"{API_CALLS.columns}, usable boolean, reject_reason string, archived_at timestamp",
    key=("identifier", "collected_at", "source"),
    dated_by="collected_at",
    bulky=True,
    split_by="source",
)

# Silver

READING_KEY = ("steam_appid", "collected_at")

GAME_MAPPING = TableSpec(
    "game_mapping",
    """steam_appid bigint, unified_name string, developer string, genre string, steam_name string,
    twitch_game_id string, rawg_id bigint, is_active boolean, updated_at timestamp""",
    key=("steam_appid",),
)

PLAYER_EVENTS = TableSpec(
    "player_events",
    """event_id bigint, steam_appid bigint, player_count int, collected_at timestamp,
    ingested_at timestamp, kafka_partition int, kafka_offset bigint""",
    key=READING_KEY,
    dated_by="collected_at",
)

VIEWER_EVENTS = TableSpec(
    "viewer_events",
    """event_id bigint, steam_appid bigint, twitch_game_id string, viewer_count int,
    stream_count int, collected_at timestamp, ingested_at timestamp, kafka_partition int,
    kafka_offset bigint""",
    key=READING_KEY,
    dated_by="collected_at",
)

PRICE_SNAPSHOTS = TableSpec(
    "price_snapshots",
    """snapshot_id bigint, steam_appid bigint, price_final decimal(10,2),
    price_initial decimal(10,2), discount_percent int, currency string, collected_at timestamp,
    ingested_at timestamp""",
    key=READING_KEY,
    dated_by="collected_at",
)

# Gold

DIM_GAMES = TableSpec(
    "dim_games",
    """game_id string, unified_name string, genre string, developer string, release_date date,
    metacritic_score int, critical_tier string, steam_appid bigint, twitch_game_id string,
    gog_slug string, rawg_id bigint, gold_loaded_at timestamp""",
    key=("game_id",),
)

DIM_STORES = TableSpec(
    "dim_stores",
    "store_id string, name string, source_type string, base_url string",
    key=("name",),
)

POPULARITY_COLUMNS = """avg_player_count decimal(12,2), max_player_count int,
    avg_viewer_count decimal(12,2), max_viewer_count int"""

FACT_POPULARITY = TableSpec(
    "fact_popularity",
    f"game_id string, day date, {POPULARITY_COLUMNS}",
    key=("game_id", "day"),
    dated_by="day",
)

FACT_PRICES = TableSpec(
    "fact_prices",
    """price_id string, game_id string, store_id string, price decimal(10,2), currency string,
    promotion_flag boolean, collected_at timestamp""",
    key=("game_id", "store_id", "collected_at"),
    dated_by="collected_at",
)

# Operations

JOB_RUNS = TableSpec(
    "job_runs",
    """run_id bigint, component string, status string, started_at timestamp, ended_at timestamp,
    records_in bigint, records_written bigint, error_message string""",
    key=("run_id",),
    dated_by="started_at",
)

ALERTS = TableSpec(
    "alerts",
    """alert_id bigint, rule string, severity string, message string, value double,
    threshold double, opened_at timestamp, resolved_at timestamp, notified_at timestamp,
    resolution_notified_at timestamp""",
    key=("alert_id",),
)

"""Encode, decode and validate JSON messages for the player-count and viewer-count topics."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import (
    any_of,
    with_pushdown_barrier,
    first_matching_label,
)
from playmeter.functions.instants import parse_iso_instant, in_date_range
from playmeter.functions.strict_json import is_present, strict_cast, with_parsed_json
from playmeter.operators.lookup import with_membership
from playmeter.sources.tables import PLAYER_EVENTS, VIEWER_EVENTS, TableSpec

# Sort columns that define message arrival order.
ARRIVAL_ORDER = ("published_at", "kafka_partition", "kafka_offset")

# Expected type of each field required by at least one topic. The 32-bit integer fields are the counts.
_FIELD_TYPES = {
    "steam_appid": "bigint",
    "collected_at": "string",
    "player_count": "int",
    "twitch_game_id": "string",
    "viewer_count": "int",
    "stream_count": "int",
}
# Field and header types as sent by producers, which do not range-check counts.
_WIRE_TYPES = {
    **_FIELD_TYPES,
    "unified_name": "string",
    "collected_at": "timestamp",
    "player_count": "bigint",
    "viewer_count": "bigint",
    "call_id": "bigint",
    "truncated": "boolean",
}
_VARIANT_VALUE_SCHEMA = ", ".join(f"{name} variant" for name in _FIELD_TYPES)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Topic:
    """A topic definition with its ordered message fields and target event table.

    ``headers`` carry source metadata and are sent separately from the message value.
    """

    name: str
    fields: tuple[str, ...]
    events: TableSpec
    headers: tuple[str, ...] = ("call_id",)

    @property
    def header_columns(self) -> str:
        """The headers as a DDL column list."""
        return _build_wire_schema(self.headers)

    @property
    def required(self) -> list[str]:
        """The fields a message must have to be stored."""
        return [name for name in self.fields if name in _FIELD_TYPES]


PLAYER_TOPIC = Topic(
    "player_count",
    ("steam_appid", "unified_name", "player_count", "collected_at"),
    PLAYER_EVENTS,
)
VIEWER_TOPIC = Topic(
    "viewer_count",
    (
        "steam_appid",
        "twitch_game_id",
        "unified_name",
        "viewer_count",
        "stream_count",
        "collected_at",
    ),
    VIEWER_EVENTS,
    headers=("call_id", "truncated"),
)
TOPICS = (PLAYER_TOPIC, VIEWER_TOPIC)


def is_in_topics(*topics: Topic) -> Column:
    """Return a predicate matching messages from any of the given topics."""
    return F.col("topic").isin([topic.name for topic in topics])


def encode(readings: DataFrame, topic: Topic) -> DataFrame:
    """Encode each reading as a JSON message keyed by ``steam_appid`` and timestamped with ``received_at``."""
    return readings.select(
        *topic.headers,
        F.lit(topic.name).alias("topic"),
        F.col("steam_appid").cast("string").alias("message_key"),
        F.to_json(F.struct(*topic.fields), _JSON_OPTIONS).alias("message_value"),
        F.col("received_at").alias("published_at"),
    )


def decode_valid_messages(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode messages known to be valid into headers, topic, key and fields. The inverse of ``encode``."""
    parsed = messages.withColumn(
        "value", F.from_json("message_value", _build_wire_schema(topic.fields))
    )
    return parsed.select(*topic.headers, "topic", "message_key", "value.*")


def decode(messages: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Add each message's typed fields and a rejection ``reason``, which is null for valid messages.

    Fields that do not belong to the message's topic are null. If ``mapping`` is given, messages for
    unmapped titles are also invalid. Without it, this also supports streaming DataFrames.
    """
    fields = []
    missing_conditions = []
    bad_type_conditions = []
    for name, data_type in _FIELD_TYPES.items():
        raw_value = F.col(f"_value.{name}")
        is_required = is_in_topics(*(topic for topic in TOPICS if name in topic.fields))
        fields.append(
            F.when(is_required, strict_cast(raw_value, data_type)).alias(name)
        )
        missing_conditions.append(is_required & ~is_present(raw_value))
        bad_type_conditions.append(is_required & F.isnull(name))
    content = F.struct(
        *fields,
        F.isnull("_value").alias("_unreadable"),
        any_of(missing_conditions).alias("_incomplete"),
    )
    decoded = (
        with_parsed_json(messages, "message_value", _VARIANT_VALUE_SCHEMA, "_value")
        .withColumn("_content", with_pushdown_barrier(content))
        .select(*messages.columns, "_content.*")
        .withColumn(
            "collected_at",
            with_pushdown_barrier(parse_iso_instant(F.col("collected_at"))),
        )
    )
    reject_conditions = {
        "unknown_topic": ~is_in_topics(*TOPICS),
        "unreadable": F.col("_unreadable"),
        "missing_field": F.col("_incomplete"),
        "bad_type": any_of(bad_type_conditions)
        | ~in_date_range(F.col("collected_at"), date.min, date.max),
        "negative_count": F.least(
            *(name for name, data_type in _FIELD_TYPES.items() if data_type == "int")
        )
        < 0,
    }
    if mapping is not None:
        decoded = with_membership(
            decoded, mapping, "steam_appid", spread_by="kafka_offset", name="_mapped"
        )
        reject_conditions["unknown_title"] = ~F.col("_mapped")
    return decoded.select(
        *messages.columns,
        *_FIELD_TYPES,
        first_matching_label(reject_conditions).alias("reason"),
    )


def _build_wire_schema(field_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} {_WIRE_TYPES[name]}" for name in field_names)

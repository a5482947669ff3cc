"""Parse and validate responses from the polled APIs.

The DataFrame functions take rows with the ``api_calls`` schema and derive columns without a shuffle.
A response is *parseable* if the call succeeded and its payload is a JSON object. Zero is a valid
value; null or mistyped fields are treated as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import map_values, first_matching_label
from playmeter.functions.strict_json import clamped_integer, with_parsed_json

PLAYERS = "steam_player_count"
VIEWERS = "twitch_viewers"
PRICES = "steam_appdetails"
LISTINGS = "store_listing"
CATEGORIES = "category_search"
POLLED_SOURCES = (PLAYERS, VIEWERS, PRICES)

# A full page of live streams with a pagination cursor means the result is truncated.
STREAMS_PER_PAGE = 100
MAX_REASON_LENGTH = 500

_PLAYER_RESPONSE_SCHEMA = (
    "struct<response: struct<result: bigint, player_count: bigint>>"
)
_VIEWER_RESPONSE_SCHEMA = "struct<data: array<struct<viewer_count: bigint>>, pagination: struct<cursor: string>>"
_BROADCASTER_RESPONSE_SCHEMA = "struct<data: array<struct<user_id: string>>>"
_LANGUAGE_RESPONSE_SCHEMA = (
    "struct<data: array<struct<language: string, viewer_count: bigint>>>"
)
_CATEGORY_RESPONSE_SCHEMA = "struct<data: array<struct<id: string, name: string>>>"
_GENERIC_LIST_RESPONSE_SCHEMA = "struct<data: array<struct<>>>"
_PRICE_ENTRY_SCHEMA = """struct<success: boolean, data: struct<price_overview: struct<
    currency: string, initial: variant, final: variant, discount_percent: variant>>>"""
_LISTING_ENTRY_SCHEMA = """struct<success: boolean, data: struct<type: string, name: string,
    developers: array<string>, genres: array<struct<description: string>>>>"""

# Per-source reject reasons for refused requests and missing metrics, worded to match the archive.
_REFUSAL_REASONS = {PLAYERS: "result=%s", PRICES: "success=false cote Steam"}
_NO_DATA_REASONS = {
    PLAYERS: "player_count absent de la reponse",
    VIEWERS: "champ data absent de la reponse",
    PRICES: "aucun price_overview expose",
}

_CALL_COLUMNS = ("call_id", "identifier", "collected_at", "received_at")


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or zero if the payload is null."""
    return F.zeroifnull(F.octet_length("payload")).cast("bigint")


def parse_player_responses(calls: DataFrame) -> DataFrame:
    """Return parseable player-count responses with a ``refused`` flag and ``player_count`` (null if refused)."""
    is_success = F.col("body.response.result").eqNullSafe(1)
    return _parse_payloads(calls, PLAYERS, _PLAYER_RESPONSE_SCHEMA).select(
        *_CALL_COLUMNS,
        (~is_success).alias("refused"),
        F.when(is_success, F.col("body.response.player_count")).alias("player_count"),
    )


def player_readings(calls: DataFrame) -> DataFrame:
    """Return valid player-count responses with their ``player_count``."""
    return (
        parse_player_responses(calls).filter("player_count IS NOT NULL").drop("refused")
    )


def parse_viewer_readings(calls: DataFrame) -> DataFrame:
    """Compute viewer metrics for each valid stream list. An empty list counts as zero viewers."""
    viewer_counts = F.transform("body.data.viewer_count", F.zeroifnull)
    stream_count = F.size("body.data")
    has_cursor = F.coalesce("body.pagination.cursor", F.lit("")) != ""
    return _parse_stream_lists(calls, _VIEWER_RESPONSE_SCHEMA).select(
        *_CALL_COLUMNS,
        F.aggregate(viewer_counts, F.lit(0).cast("bigint"), F.try_add).alias(
            "viewer_count"
        ),
        stream_count.alias("stream_count"),
        F.zeroifnull(F.array_max(viewer_counts)).alias("top_stream_viewers"),
        ((stream_count >= STREAMS_PER_PAGE) & has_cursor).alias("truncated"),
    )


def parse_stream_broadcasters(calls: DataFrame) -> DataFrame:
    """Return one row per live stream that has a broadcaster ``user_id``."""
    streams = _parse_stream_lists(calls, _BROADCASTER_RESPONSE_SCHEMA).select(
        *_CALL_COLUMNS, F.inline("body.data")
    )
    return streams.filter("user_id IS NOT NULL")


def parse_stream_languages(calls: DataFrame) -> DataFrame:
    """Return each valid stream list as a ``streams`` array of ``language`` and ``viewer_count`` structs."""
    return _parse_stream_lists(calls, _LANGUAGE_RESPONSE_SCHEMA).select(
        *_CALL_COLUMNS, F.col("body.data").alias("streams")
    )


def parse_price_readings(calls: DataFrame) -> DataFrame:
    """Return valid price readings in cents, with defaults for fields the store omits.

    Values outside the 64-bit range are clamped rather than replaced by a default.
    """
    price_overview = F.col("body.block.data.price_overview")
    final, initial, discount = (
        clamped_integer(price_overview[name])
        for name in ("final", "initial", "discount_percent")
    )
    return (
        _parse_payloads(calls, PRICES, _PRICE_ENTRY_SCHEMA, keyed_by="identifier")
        .filter(F.col("body.block.success") & final.isNotNull())
        .select(
            *_CALL_COLUMNS,
            final.alias("final_cents"),
            F.coalesce(initial, final).alias("initial_cents"),
            F.zeroifnull(discount).alias("discount_percent"),
            F.coalesce(price_overview["currency"], F.lit("EUR")).alias("currency"),
        )
    )


def parse_store_listings(calls: DataFrame) -> DataFrame:
    """Return all store lookups, including failed ones, with a ``found`` flag and the listing fields."""
    lookups = calls.filter(F.col("source") == LISTINGS)
    payload = F.when(F.isnull("call_error"), F.col("payload"))
    return with_parsed_json(
        lookups, payload, _LISTING_ENTRY_SCHEMA, "body", keyed_by="identifier"
    ).select(
        *_CALL_COLUMNS,
        F.col("body.block.success").eqNullSafe(True).alias("found"),
        F.col("body.block.data.type").alias("listed_type"),
        F.col("body.block.data.name").alias("listed_name"),
        F.array_compact("body.block.data.developers").alias("developers"),
        F.array_compact("body.block.data.genres.description").alias("genres"),
    )


def parse_category_catalogue(calls: DataFrame) -> DataFrame:
    """Return the ``id`` and ``name`` of every stream category in the search results."""
    return (
        _parse_payloads(calls, CATEGORIES, _CATEGORY_RESPONSE_SCHEMA)
        .select(F.inline("body.data"))
        .dropna()
    )


def with_reject_reason(calls: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and its ``cause`` category to calls from any source. Both are null for valid calls.

    Each payload is parsed once, using the schema for its source. Responses from sources outside
    ``POLLED_SOURCES`` only need to be parseable.
    """
    source = F.col("source")
    payload = F.col("payload")
    parsed = with_parsed_json(
        calls, F.when(source == PLAYERS, payload), _PLAYER_RESPONSE_SCHEMA, "_players"
    )
    parsed = with_parsed_json(
        parsed,
        F.when(source == PRICES, payload),
        _PRICE_ENTRY_SCHEMA,
        "_prices",
        keyed_by="identifier",
    )
    parsed = with_parsed_json(
        parsed,
        F.when(~source.isin(PLAYERS, PRICES), payload),
        _GENERIC_LIST_RESPONSE_SCHEMA,
        "_list",
    )
    result_code = F.col("_players.response.result")
    success_by_source = {
        PLAYERS: result_code.eqNullSafe(1),
        PRICES: F.col("_prices.block.success").eqNullSafe(True),
    }
    no_data_by_source = {
        PLAYERS: F.isnull("_players.response.player_count"),
        VIEWERS: F.isnull("_list.data"),
        PRICES: F.isnull(
            clamped_integer(F.col("_prices.block.data.price_overview.final"))
        ),
    }
    error_type = first_matching_label(
        {
            "unreadable": F.isnull("_players")
            & F.isnull("_prices")
            & F.isnull("_list"),
            "refused": ~map_values("source", success_by_source),
            "no_data": map_values("source", no_data_by_source),
        }
    )
    reject_reasons = {
        "unreadable": "unreadable",
        "refused": F.printf(
            map_values("source", _REFUSAL_REASONS),
            F.coalesce(result_code.cast("string"), F.lit("None")),
        ),
        "no_data": map_values("source", _NO_DATA_REASONS),
    }
    truncated_error = F.substring("call_error", 1, MAX_REASON_LENGTH)
    return parsed.withColumn("_fault", error_type).select(
        *calls.columns,
        F.coalesce(F.substring_index("call_error", ":", 1), "_fault").alias("cause"),
        F.coalesce(truncated_error, map_values("_fault", reject_reasons)).alias(
            "reject_reason"
        ),
    )


def _parse_payloads(
    calls: DataFrame, source: str, schema: str, keyed_by: str | None = None
) -> DataFrame:
    successful_calls = calls.filter(
        (F.col("source") == source) & F.isnull("call_error")
    )
    return with_parsed_json(
        successful_calls, "payload", schema, "body", keyed_by
    ).filter("body IS NOT NULL")


def _parse_stream_lists(calls: DataFrame, schema: str) -> DataFrame:
    return _parse_payloads(calls, VIEWERS, schema).filter("body.data IS NOT NULL")

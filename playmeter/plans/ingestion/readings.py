"""Join raw API responses to titles and conform them to the silver table schemas."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.functions.exact import decimal_div
from playmeter.functions.instants import timestamp_lit
from playmeter.operators.lookup import join_lookup
from playmeter.sources.answers import (
    player_readings,
    parse_price_readings,
    parse_viewer_readings,
)
from playmeter.sources.tables import TableSpec

MAX_COUNT = 2**31 - 1
MAX_CENTS = 10**10 - 1


def is_storable(count_col: str) -> Column:
    """Check that a player or viewer count is non-negative and fits its column type."""
    return F.col(count_col).between(0, MAX_COUNT)


def with_store_identifier(titles: DataFrame) -> DataFrame:
    """Add the ``identifier`` used for each title in store API requests."""
    return titles.withColumn("identifier", F.col("steam_appid").cast("string"))


def title_players(calls: DataFrame, titles: DataFrame) -> DataFrame:
    """Parse the valid player-count responses and join each to the requested title."""
    title_lookup = with_store_identifier(titles.select("steam_appid", "unified_name"))
    return join_lookup(
        player_readings(calls), title_lookup, ["identifier"], spread_by="call_id"
    )


def title_viewers(calls: DataFrame, titles: DataFrame) -> DataFrame:
    """Parse the valid stream lists and join each to every title in its Twitch category."""
    readings = parse_viewer_readings(calls).withColumnRenamed(
        "identifier", "twitch_game_id"
    )
    title_lookup = titles.select("steam_appid", "unified_name", "twitch_game_id")
    return join_lookup(readings, title_lookup, ["twitch_game_id"], spread_by="call_id")


def title_offers(calls: DataFrame, titles: DataFrame) -> DataFrame:
    """Parse the valid price responses, join them to titles and set a reject ``reason`` on out-of-range offers.

    Prices that are negative or overflow their column type are set to null.
    """

    def cents_to_price(cents: Column) -> Column:
        return F.when(
            cents.between(0, MAX_CENTS), decimal_div(cents, 100, "decimal(10,2)")
        )

    final_cents = F.col("final_cents")
    initial_cents = F.col("initial_cents")
    reason = first_matching_label(
        {
            "negative_price": F.least(final_cents, initial_cents) < 0,
            "price_too_large": F.greatest(final_cents, initial_cents) > MAX_CENTS,
            "discount_out_of_range": ~F.col("discount_percent").between(0, 100),
        }
    )
    title_lookup = with_store_identifier(titles.select("steam_appid"))
    offers = join_lookup(
        parse_price_readings(calls), title_lookup, ["identifier"], spread_by="call_id"
    )
    return offers.withColumns(
        {
            "price_final": cents_to_price(final_cents),
            "price_initial": cents_to_price(initial_cents),
            "reason": reason,
        }
    )


def to_silver_rows(
    readings: DataFrame, table: TableSpec, ingested_at: datetime
) -> DataFrame:
    """Conform readings to the columns of an event or snapshot table, filling missing ones with nulls.

    The row ID (the table's first column) is a hash of the natural key, so it is stable across
    retries. It is informational only: rows are always matched on the natural key.
    """
    column_names = table.schema.names
    missing_cols = dict.fromkeys(set(column_names) - set(readings.columns), F.lit(None))
    metadata_cols = {
        column_names[0]: F.xxhash64(*table.key),
        "ingested_at": timestamp_lit(ingested_at),
    }
    return readings.withColumns({**missing_cols, **metadata_cols}).select(*column_names)

"""Resolve each title's stream category by name.

Fuzzy matches are never accepted: an unmatched title only lacks viewer metrics,
whereas a false match would attribute another game's viewers to it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import timestamp_lit
from playmeter.functions.text import name_join_key
from playmeter.operators.keys import first_per_key
from playmeter.operators.lookup import enable_skew_split
from playmeter.operators.upsert import source_col, update
from playmeter.outcome import Outcome
from playmeter.sources.answers import parse_category_catalogue
from playmeter.sources.journal import CATEGORY_RESOLVER, journaled
from playmeter.sources.lake import Lake
from playmeter.sources.sinks import write_upsert_result
from playmeter.sources.tables import API_CALLS, GAME_MAPPING, TableSpec

CATEGORY_MATCHES = TableSpec(
    "category_matches",
    "steam_appid bigint, twitch_game_id string, matched_on string, match_kind string",
)

# Name columns to match on, in priority order.
TITLE_NAME_COLUMNS = ("unified_name", "steam_name")


def match_categories(titles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each title's highest-priority category match and how it matched, or nulls if unmatched.

    The catalogue is first deduplicated to the smallest id per join key, so each name variant
    matches at most one row and very common names do not fan out the join.
    """
    join_keys = ["match_kind", "label"]
    category_variants = catalogue.select("id", F.inline(_name_variants("name")))
    category_lookup = category_variants.groupBy(*join_keys).agg(
        F.min("id").alias("twitch_game_id")
    )
    candidates = (
        titles.select(
            "steam_appid",
            F.posexplode(F.concat(*map(_name_variants, TITLE_NAME_COLUMNS))).alias(
                "attempt", "tried"
            ),
        )
        .select("steam_appid", "attempt", "tried.*")
        .filter("label IS NOT NULL")
        .join(enable_skew_split(category_lookup), join_keys, "left")
        .drop("label")
    )
    is_matched = F.isnotnull("twitch_game_id")
    return first_per_key(candidates, ["steam_appid"], [~is_matched, "attempt"]).select(
        "steam_appid",
        "twitch_game_id",
        F.when(is_matched, F.col("matched_on")).alias("matched_on"),
        F.when(is_matched, F.col("match_kind")).alias("match_kind"),
    )


def resolve_categories(lake: Lake, as_of: datetime, redo: bool = False) -> Outcome:
    """Resolve and store categories for active titles without one, or for all active titles if ``redo`` is set.

    Unmatched titles keep their existing category.
    """
    with journaled(lake, CATEGORY_RESOLVER) as run:
        mapping = lake.table(GAME_MAPPING)
        titles = lake.read(GAME_MAPPING).filter(
            "is_active" if redo else "is_active AND twitch_game_id IS NULL"
        )
        write_result = lake.table(CATEGORY_MATCHES).replace(
            match_categories(titles, parse_category_catalogue(lake.read(API_CALLS))),
            resolved=F.count("twitch_game_id"),
        )
        matches = write_result.read()
        assignments = {
            "twitch_game_id": source_col("twitch_game_id"),
            "updated_at": timestamp_lit(as_of),
        }
        resolved_titles = matches.filter("twitch_game_id IS NOT NULL")
        write_upsert_result(
            mapping,
            update(mapping.read(), resolved_titles, GAME_MAPPING.key, assignments),
        )
        run.records_in, run.records_written = (
            write_result.metrics["rows"],
            write_result.metrics["resolved"],
        )
    return Outcome(matches, write_result.metrics)


def _name_variants(name: str) -> Column:
    """Return the join key variants of a name column: the exact value, then the normalized value."""
    variants = {"exact": F.col(name), "normalised": name_join_key(name)}
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("matched_on"),
                F.lit(match_kind).alias("match_kind"),
                variant.alias("label"),
            )
            for match_kind, variant in variants.items()
        )
    )

"""Validate candidate titles against their store listings and write the accepted ones to a watchlist.

Candidate ids are entered manually and may refer to a different product, so a title is only tracked
once its store listing confirms that the id is a game with a matching name.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.columns import first_matching_label
from playmeter.functions.text import normalize_name
from playmeter.operators.keys import first_per_key, last_per_key, union_by_name
from playmeter.outcome import JobError, Outcome
from playmeter.plans.ingestion.readings import with_store_identifier
from playmeter.session import run_in_parallel
from playmeter.sources.answers import parse_store_listings
from playmeter.sources.lake import Lake
from playmeter.sources.panel_files import (
    CANDIDATES,
    WATCHLIST,
    explode_file_entries,
    read_panel_folder,
    write_watchlist,
)
from playmeter.sources.tables import API_CALLS, PANEL_FILES, TableSpec

# Store tags that describe how a game is made or sold rather than its genre.
NON_GENRE_TAGS = ("Indie", "Early Access", "Free To Play", "Casual")

PANEL_DECISIONS = TableSpec(
    "panel_verdicts",
    """steam_appid bigint, unified_name string, verdict string, developer string, genre string,
    steam_name string""",
)
PANEL_REJECTS = TableSpec(
    "panel_rejects", "steam_appid bigint, unified_name string, verdict string"
)


def validate_candidates(files: DataFrame, calls: DataFrame) -> DataFrame:
    """Validate each candidate id's first entry against its latest store lookup.

    ``verdict`` is 'kept' or the first matching rejection reason. Accepted titles are enriched with the
    listing's developer and genre, and with the store name if it differs from the candidate name.
    """
    entries = explode_file_entries(files, CANDIDATES).filter(
        "steam_appid IS NOT NULL AND unified_name IS NOT NULL"
    )
    candidates = with_store_identifier(
        first_per_key(entries, ["steam_appid"], ["file_id", "position"])
    )
    listings = last_per_key(parse_store_listings(calls), ["identifier"], ["call_id"])
    candidate_name = normalize_name("unified_name")
    store_name = normalize_name("listed_name")
    is_indie = F.array_contains("genres", "Indie").eqNullSafe(True)
    decision = first_matching_label(
        {
            "lookup_failed": ~F.col("found").eqNullSafe(True),
            "not_game": ~F.col("listed_type").eqNullSafe("game"),
            "name_differs": ~(
                candidate_name.contains(store_name)
                | store_name.contains(candidate_name)
            ),
            "excluded": F.col("barred"),
            "not_indie": ~(is_indie | F.col("founding")),
        },
        otherwise="kept",
    )
    genre_tags = F.filter("genres", lambda tag: ~tag.isin(*NON_GENRE_TAGS))
    is_accepted = F.col("verdict") == "kept"
    return (
        candidates.join(listings, "identifier", "left")
        .withColumn("verdict", decision)
        .select(
            "steam_appid",
            "unified_name",
            "verdict",
            F.when(
                is_accepted, F.coalesce(F.get("developers", 0), F.lit("inconnu"))
            ).alias("developer"),
            F.when(
                is_accepted, F.coalesce(F.get(genre_tags, 0), F.when(is_indie, "Indie"))
            ).alias("genre"),
            F.when(
                is_accepted & (candidate_name != store_name), F.col("listed_name")
            ).alias("steam_name"),
        )
    )


def verify_watchlist(accepted: DataFrame, files: DataFrame) -> None:
    """Raise ``JobError`` unless the watchlist ``files`` contain every accepted id exactly once and no other ids."""
    expected = accepted.select("steam_appid", F.lit(-1).alias("copies"))
    actual = explode_file_entries(files, WATCHLIST).select(
        "steam_appid", F.lit(1).alias("copies")
    )
    count_diffs = (
        union_by_name([expected, actual])
        .groupBy("steam_appid")
        .agg(F.sum("copies").alias("surplus"))
    )
    missing_count, extra_count = count_diffs.agg(
        F.count_if(F.col("surplus") < 0), F.count_if(F.col("surplus") > 0)
    ).first()
    if missing_count or extra_count:
        raise JobError(
            f"the written watchlist lost {missing_count} ids and repeats {extra_count}"
        )


def admit_candidates(lake: Lake, new_watchlist_dir: str | None = None) -> Outcome:
    """Validate the candidates, store the rejected ones, and write and verify the watchlist.

    ``new_watchlist_dir`` must not exist yet. It defaults to a new directory under ``watchlists``.
    """
    output_dir = new_watchlist_dir or f"{lake.root}/watchlists/{uuid.uuid4().hex}"
    validated = validate_candidates(lake.read(PANEL_FILES), lake.read(API_CALLS))
    write_result = lake.table(PANEL_DECISIONS).replace(
        validated, kept=F.count_if(F.col("verdict") == "kept")
    )
    decisions = write_result.read()

    def publish_watchlist() -> None:
        accepted = decisions.filter("verdict = 'kept'")
        write_watchlist(accepted, write_result.metrics["kept"], output_dir)
        verify_watchlist(accepted, read_panel_folder(lake.spark, output_dir, WATCHLIST))

    rejected = decisions.filter("verdict != 'kept'").select(*PANEL_REJECTS.schema.names)
    run_in_parallel(
        lake.spark,
        publish_watchlist,
        lambda: lake.table(PANEL_REJECTS).replace(rejected),
    )
    return Outcome(decisions, write_result.metrics)

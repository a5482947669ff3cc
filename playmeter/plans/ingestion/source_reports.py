"""Reports on source health, refused requests and data volume, computed from raw API responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.exact import percent
from playmeter.functions.instants import timestamp_lit, utc_day
from playmeter.operators.lookup import join_salted
from playmeter.settings import RECENT_WINDOW
from playmeter.sources.answers import (
    POLLED_SOURCES,
    payload_bytes,
    parse_player_responses,
    with_reject_reason,
)
from playmeter.sources.files import materialize
from playmeter.sources.tables import RAW_ARCHIVE

MIN_CONSECUTIVE_REFUSALS = 3
DAYS_PER_YEAR = 365
BYTES_PER_MIB = 1 << 20


def compute_poll_success_rate(calls: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the percentage of recent polls with a valid response per source. A retried poll counts once."""
    recent_calls = _filter_polled_calls(calls).filter(
        F.col("collected_at") >= timestamp_lit(as_of - RECENT_WINDOW)
    )
    polls = (
        with_reject_reason(recent_calls)
        .groupBy(*RAW_ARCHIVE.key)
        .agg(F.min_by(F.isnull("cause"), "call_id").alias("good"))
    )
    total_count = F.count("*")
    valid_count = F.count_if("good")
    return polls.groupBy("source").agg(
        total_count.alias("calls"),
        valid_count.alias("usable"),
        (total_count - valid_count).alias("rejects"),
        percent(valid_count, total_count, "decimal(4,1)").alias("usable_pct"),
        F.max("collected_at").alias("last_call_at"),
    )


def count_rejects_by_cause(calls: DataFrame) -> DataFrame:
    """Count rejected calls to the polled sources by source, day and cause, including retries."""
    rejects = with_reject_reason(_filter_polled_calls(calls)).filter(
        "cause IS NOT NULL"
    )
    return rejects.groupBy("source", utc_day("collected_at").alias("day"), "cause").agg(
        F.count("*").alias("calls"),
        F.count_distinct("identifier").alias("identifiers"),
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("last_at"),
    )


def find_persistent_refusals(
    calls: DataFrame, min_refusals: int = MIN_CONSECUTIVE_REFUSALS
) -> DataFrame:
    """Find identifiers whose last ``min_refusals`` or more player-count polls were all refused.

    The current streak consists of all refusals after the last successful response, so two aggregations
    find it without sorting. Responses are materialized first so that each is parsed only once.
    """
    polls = parse_player_responses(calls).groupBy("identifier", "collected_at")
    responses = materialize(polls.agg(F.min_by("refused", "call_id").alias("refused")))
    succeeded_at = F.when(~F.col("refused"), F.col("collected_at"))
    last_success = responses.groupBy("identifier").agg(
        F.max(succeeded_at).alias("last_good_at")
    )
    return (
        join_salted(
            responses.filter("refused"),
            last_success,
            ["identifier"],
            spread_by="collected_at",
        )
        .filter("last_good_at IS NULL OR collected_at > last_good_at")
        .groupBy("identifier")
        .agg(
            F.count("*").alias("refusals"),
            F.min("collected_at").alias("refused_since"),
            F.max("collected_at").alias("last_refused_at"),
            F.max("last_good_at").alias("last_good_at"),
        )
        .filter(F.col("refusals") >= min_refusals)
    )


def estimate_yearly_volume(calls: DataFrame) -> DataFrame:
    """Summarize payload sizes per source and extrapolate yearly volume from the daily average."""
    payload_size = payload_bytes()
    daily_stats = calls.groupBy("source", utc_day("collected_at")).agg(
        F.count("*").alias("rows"),
        F.sum(payload_size).alias("bytes"),
        F.max(payload_size).alias("largest"),
    )
    call_count = F.sum("rows")
    day_count = F.count("*")
    total_bytes = F.sum("bytes")
    return daily_stats.groupBy("source").agg(
        call_count.alias("calls"),
        day_count.alias("days"),
        total_bytes.alias("payload_bytes"),
        F.max("largest").alias("max_payload_bytes"),
        (total_bytes / call_count).alias("mean_payload_bytes"),
        (total_bytes / day_count * DAYS_PER_YEAR / BYTES_PER_MIB).alias("mib_per_year"),
    )


def _filter_polled_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("source").isin(*POLLED_SOURCES))

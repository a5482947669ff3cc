"""Entry points for panel jobs and reports over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmeter.plans.panel import admission, categories, composition, watchlist
from playmeter.settings import AS_OF
from playmeter.sources.lake import Lake
from playmeter.sources.tables import GAME_MAPPING, PANEL_FILES


def panel_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission decision for each candidate title, including any rejection reason."""
    return admission.admit_candidates(Lake(spark, data_dir).branch()).rows


def watchlist_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the six watchlist validation rules."""
    return watchlist.run_watchlist_checks(Lake(spark, data_dir).read(PANEL_FILES))


def seed_game_mapping(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the watchlist and return the resulting title mapping, with the action applied to each row."""
    return watchlist.load_watchlist(Lake(spark, data_dir).branch(), as_of).rows


def resolve_category_ids(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve the stream category for each active title without one."""
    return categories.resolve_categories(Lake(spark, data_dir).branch(), as_of).rows


def panel_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active titles by genre, with a total row."""
    return composition.summarize_by_genre(Lake(spark, data_dir).read(GAME_MAPPING))


def title_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster editions of the same game, whose shared viewers would otherwise be double-counted."""
    return composition.cluster_related_titles(Lake(spark, data_dir).read(GAME_MAPPING))

"""Panel composition: genre breakdown and entity resolution of titles that are editions of the same game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.text import name_join_key
from playmeter.operators.components import connected_components
from playmeter.operators.keys import union_by_name
from playmeter.operators.lookup import join_salted, enable_skew_split


def summarize_by_genre(mapping: DataFrame) -> DataFrame:
    """Count active titles, distinct developers and titles with a resolved category per genre, plus a total row."""
    active_titles = mapping.filter("is_active")
    aggregations = [
        F.count("*").alias("titles"),
        F.count_distinct("developer").alias("developers"),
        F.count("twitch_game_id").alias("resolved_titles"),
    ]
    # A rollup would omit the total row when there are no active titles.
    by_genre = active_titles.groupBy(F.lit(False).alias("is_total"), "genre").agg(
        *aggregations
    )
    return union_by_name(
        [by_genre, active_titles.agg(F.lit(True).alias("is_total"), *aggregations)]
    )


def cluster_related_titles(mapping: DataFrame) -> DataFrame:
    """Cluster titles linked directly or transitively by a shared stream category or name.

    Each title gets an edge to the smallest id with the same match key, rather than pairwise edges. This
    yields the same connected components with a linear number of edges.
    """
    # Normalized names cannot contain a colon, so category keys never collide with name keys.
    category_key = F.concat(F.lit("category:"), "twitch_game_id")
    match_keys = F.array(
        category_key, name_join_key("unified_name"), name_join_key("steam_name")
    )
    title_keys = mapping.select(
        "steam_appid", F.explode(match_keys).alias("trait")
    ).filter("trait IS NOT NULL")
    key_groups = title_keys.groupBy("trait").agg(
        F.min("steam_appid").alias("hub"), F.count("*").alias("holders")
    )
    edges = join_salted(
        title_keys, key_groups.filter("holders > 1"), ["trait"], spread_by="steam_appid"
    )
    components = connected_components(edges.select("steam_appid", "hub").toDF("a", "b"))
    members = mapping.join(
        components.withColumnRenamed("node", "steam_appid"), "steam_appid", "left"
    ).select(
        "steam_appid",
        "twitch_game_id",
        F.coalesce("component", "steam_appid").alias("cluster_id"),
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("twitch_game_id").alias("cluster_categories"),
    )
    return members.join(enable_skew_split(clusters), "cluster_id").select(
        "steam_appid", *clusters.columns
    )

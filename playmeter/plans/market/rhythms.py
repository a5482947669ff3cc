"""Cluster titles by time-of-day player activity, regardless of size or genre."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR, slot_index
from playmeter.outcome import Outcome
from playmeter.session import cached, run_in_parallel
from playmeter.sources.inline import create_local_df
from playmeter.sources.lake import Lake
from playmeter.sources.tables import PLAYER_EVENTS, TableSpec

SHARE_COLUMNS = ("share_00", "share_06", "share_12", "share_18")
BLOCK_DURATION = 6 * HOUR
NUM_CLUSTERS = 4
SEEDS = range(4)
PROFILES_PER_TASK = 500_000

_SHARE_SCHEMA = ", ".join(f"{share} double" for share in SHARE_COLUMNS)
ACTIVITY_PROFILES = TableSpec("rhythm_profiles", f"steam_appid bigint, {_SHARE_SCHEMA}")
ACTIVITY_CENTROIDS = TableSpec("rhythm_centres", f"cluster int, {_SHARE_SCHEMA}")


def build_activity_profiles(players: DataFrame) -> DataFrame:
    """Compute mean players per six-hour UTC block, normalized to sum to 1, for titles with data in all four blocks."""
    block = F.pmod(slot_index("collected_at", BLOCK_DURATION), len(SHARE_COLUMNS))
    means = players.groupBy("steam_appid").agg(
        *(
            F.avg(F.when(block == index, F.col("player_count"))).alias(share)
            for index, share in enumerate(SHARE_COLUMNS)
        )
    )
    total = sum(map(F.col, SHARE_COLUMNS))
    return means.filter(total > 0).withColumns(
        {share: F.col(share) / total for share in SHARE_COLUMNS}
    )


def fit_centroids(
    profiles: DataFrame, profile_count: int, num_clusters: int = NUM_CLUSTERS
) -> list[list[float]]:
    """Fit k-means with several seeds and return the lowest-cost model's centroids in ascending order.

    K-means initialization samples per partition. Profiles are therefore partitioned and sorted by id, with
    the partition count derived from the row count, so that results are reproducible on any Spark cluster.
    """
    if not profile_count:
        return []
    num_partitions = profile_count // PROFILES_PER_TASK + 2
    repartitioned = profiles.repartition(
        num_partitions, "steam_appid"
    ).sortWithinPartitions("steam_appid")
    with cached(
        VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features").transform(
            repartitioned
        )
    ) as features:
        fit_tasks = (
            partial(KMeans(k=num_clusters, seed=seed).fit, features) for seed in SEEDS
        )
        models = run_in_parallel(profiles.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / profile_count, 12)
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster`` of the nearest stored centroid. New titles can be assigned without refitting."""

    def build_distance_struct(centroid: Row) -> Column:
        squared_distance = sum(
            (F.col(share) - centroid[share]) ** 2 for share in SHARE_COLUMNS
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(centroid.cluster).alias("cluster")
        )

    candidates = [build_distance_struct(centroid) for centroid in centroids.collect()]
    nearest_cluster = (
        F.array_min(F.array(*candidates))["cluster"]
        if candidates
        else F.lit(None).cast("int")
    )
    return profiles.withColumn("cluster", nearest_cluster)


def cluster_rhythms(lake: Lake) -> Outcome:
    """Build activity profiles, fit and store the centroids, and assign each title to a cluster."""
    profiles_result = lake.table(ACTIVITY_PROFILES).replace(
        build_activity_profiles(lake.read(PLAYER_EVENTS))
    )
    profiles = profiles_result.read()
    centroid_rows = [
        (cluster_id, *centroid)
        for cluster_id, centroid in enumerate(
            fit_centroids(profiles, profiles_result.metrics["rows"])
        )
    ]
    centroids_result = lake.table(ACTIVITY_CENTROIDS).replace(
        create_local_df(lake.spark, centroid_rows, ACTIVITY_CENTROIDS.schema)
    )
    return Outcome(
        assign_clusters(profiles, centroids_result.read()),
        {"titles": profiles_result.metrics["rows"], "clusters": len(centroid_rows)},
    )

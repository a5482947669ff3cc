"""Discount periods and their effect on player counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmeter.functions.instants import HOUR
from playmeter.operators.timeline import join_as_of, with_neighbour
from playmeter.plans.warehouse.daily import TITLE_DAY_KEY, with_day

# As-of join tolerance: a price snapshot older than this is considered stale.
PRICE_VALIDITY_PERIOD = 48 * HOUR


def find_discount_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive discounted snapshots for each title.

    Snapshots are grouped by the preceding full-price snapshot (gaps and islands), so each
    group holds one run and the full-price snapshot that ended it.
    """
    is_discounted = F.col("discount_percent") > 0
    collected_at = F.col("collected_at")
    full_price_snapshot = F.when(~is_discounted, F.struct("snapshot_id", "price_final"))
    return (
        with_neighbour(
            snapshots,
            "steam_appid",
            "collected_at",
            "snapshot_id",
            full_price_snapshot,
            "last_regular",
        )
        .groupBy("steam_appid", "last_regular")
        .agg(
            F.min(F.when(is_discounted, collected_at)).alias("started_at"),
            F.max(F.when(is_discounted, collected_at)).alias("last_seen_at"),
            F.min(F.when(~is_discounted, collected_at)).alias("ended_at"),
            F.count_if(is_discounted).alias("snapshots"),
            F.max("discount_percent").alias("max_discount_percent"),
            F.min(F.when(is_discounted, F.col("price_final"))).alias("lowest_price"),
            F.col("last_regular.price_final").alias("price_before"),
        )
        .filter("snapshots > 0")
        .drop("last_regular")
    )


def compute_discount_effect(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each title's mean player count when discounted and at full price, using an as-of join to prices."""
    events_with_price = join_as_of(
        players.select("steam_appid", "collected_at", "player_count"),
        snapshots.select(
            "steam_appid", "collected_at", "snapshot_id", "discount_percent"
        ),
        key="steam_appid",
        instant="collected_at",
        tie_break="snapshot_id",
        max_age=PRICE_VALIDITY_PERIOD,
    )
    is_discounted = F.col("discount_percent") > 0
    player_count = F.col("player_count")
    return (
        events_with_price.groupBy("steam_appid")
        .agg(
            F.count_if(is_discounted).alias("discounted_events"),
            F.count_if(~is_discounted).alias("regular_events"),
            F.count_if(is_discounted.isNull()).alias("unpriced_events"),
            F.avg(F.when(is_discounted, player_count)).alias("discounted_avg"),
            F.avg(F.when(~is_discounted, player_count)).alias("regular_avg"),
        )
        .withColumn("uplift", F.try_divide("discounted_avg", "regular_avg"))
    )


def fit_discount_response(
    players: DataFrame, snapshots: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Fit the least-squares slope of log players on discount depth per genre, with title fixed effects.

    A per-title intercept is equivalent to demeaning each title's observations, so the slope is
    the sum of per-title co-moments divided by the sum of second moments. No design matrix is needed.
    """
    log_players = F.log1p(F.greatest(F.avg("player_count"), F.lit(0)))
    daily_players = (
        with_day(players).groupBy(*TITLE_DAY_KEY).agg(log_players.alias("log_players"))
    )
    daily_discounts = (
        with_day(snapshots)
        .groupBy(*TITLE_DAY_KEY)
        .agg((F.max("discount_percent") / 100).alias("depth"))
    )
    day_count = F.count("*")
    depth_varies = F.min("depth") < F.max("depth")
    return (
        daily_players.join(daily_discounts, TITLE_DAY_KEY)
        .groupBy("steam_appid")
        .agg(
            day_count.alias("days"),
            F.when(depth_varies, F.covar_pop("depth", "log_players") * day_count).alias(
                "co_moment"
            ),
            F.when(depth_varies, F.var_pop("depth") * day_count).alias("moment"),
        )
        .join(mapping, "steam_appid")
        .groupBy("genre")
        .agg(
            F.count("*").alias("titles"),
            F.sum("days").alias("observations"),
            F.try_divide(F.sum("co_moment"), F.sum("moment")).alias("slope"),
        )
        .withColumn("half_price_factor", F.exp(F.col("slope") / 2))
    )

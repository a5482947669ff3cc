"""Join a large, possibly skewed DataFrame to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.sources.files import materialize

MAX_BROADCAST_ROWS = 100_000
SALTS = 1024
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 100_000
MAX_UNSPLIT_BYTES = 32 << 20


def enable_skew_split(lookup: DataFrame) -> DataFrame:
    """Return the same rows with a plan that allows adaptive query execution (AQE) to split a skewed join.

    Spark splits a skewed partition only if both sides of the join come straight from a shuffle. A side
    that was just aggregated on the join key does not, so its partitioning is hidden here behind a
    generator. This costs nothing if the side turns out to be small enough to broadcast.
    """
    return lookup.select(F.inline(F.array(F.struct("*"))))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Eagerly compute a narrow lookup table and broadcast it if small, otherwise materialize it to shared storage.

    Spark learns the size of an aggregate only after it has started shuffling the other side. Checking the
    size first can avoid shuffling a large table. Both paths use a hash join, so the large side is not sorted.
    """
    broadcast_df = _try_broadcast(lookup)
    return (
        materialize(lookup).hint("shuffle_hash")
        if broadcast_df is None
        else broadcast_df
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join, distributing each key over up to ``SALTS`` tasks.

    The salt is a hash of ``spread_by``, which should vary within a key. A lookup row is replicated only
    to the salts that occur for its key, so rare keys cost nothing extra.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), SALTS))
    replicated = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join without skew: broadcast the lookup if its row count is small, otherwise use a salted join."""
    broadcast_df = _try_broadcast(lookup)
    return (
        join_salted(materialize(rows), lookup, key, spread_by)
        if broadcast_df is None
        else rows.join(broadcast_df, list(key))
    )


def salt_hot_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``rows`` for an inner or left join, and return both sides and the join key.

    A key gets one salt per ``ROWS_PER_SALT`` rows, and the other side's rows are replicated to each salt.
    The salt is derived from the row and its input partition, so it also spreads exact duplicates and is stable
    across task retries. Only the ``MAX_HOT_KEYS`` largest keys are broadcast; the rest join unsalted.
    Counting and salting are skipped if ``rows`` is estimated to fit in one task. Evaluation is lazy.
    """
    if _estimated_bytes(rows) <= MAX_UNSPLIT_BYTES:
        return rows, other, list(key)
    salt_counts = (
        rows.groupBy(*key)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
    )
    # Wrap the key in a struct so null keys are salted too; a left join would otherwise send them all to one task.
    ranked_keys = salt_counts.select(F.struct(*key).alias("_key"), "_salts").orderBy(
        F.desc("_salts"), "_key"
    )
    hot_keys = F.broadcast(ranked_keys.limit(MAX_HOT_KEYS))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", F.struct(*key)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = add_salt(
        other, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted, replicated, [*key, "_salt"]


def with_membership(
    rows: DataFrame, members: DataFrame, key: str, spread_by: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's key is in ``members``, whose keys must be unique.

    The rows may be wide, so they are not shuffled if either the members or the unmatched keys are small
    enough to broadcast. Otherwise a salted join is used, which also spreads rows with a null key.
    """
    flag = F.lit(True).alias(name)
    if (broadcast_df := _try_broadcast(members.select(key, flag))) is not None:
        return rows.join(broadcast_df, key, "left").withColumn(name, F.isnotnull(name))
    rows = materialize(rows)
    unmatched = materialize(
        rows.select(key).distinct().join(members, key, "left_anti").select(key, flag)
    )
    broadcast_df = _try_broadcast(unmatched)
    joined = (
        join_salted(rows, unmatched, [key], spread_by, "left")
        if broadcast_df is None
        else rows.join(broadcast_df, key, "left")
    )
    return joined.withColumn(name, F.isnull(name) & F.isnotnull(key))


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions. It is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _try_broadcast(lookup: DataFrame) -> DataFrame | None:
    head = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return None
    return F.broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))

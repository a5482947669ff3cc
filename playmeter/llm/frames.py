"""DataFrame helpers shared by the corpus operators: row keys, materialization and skew-resistant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.operators.lookup import salt_hot_keys
from playmeter.sources.files import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_FINGERPRINTS = 32_000_000
FINGERPRINT_BLOCKS = 1 << 16
MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 200

# Applied while materializing: clean up shuffle files right after the write, and use small Arrow batches.
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def row_key(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> Column:
    """Build a ``row`` join key that distinguishes null or duplicate ids by content. It sorts by id, nulls last."""
    return F.struct(
        rows[id_column].isNull().alias("anonymous"),
        rows[id_column].alias("id"),
        F.xxhash64(rows[content]).alias("content"),
    ).alias("row")


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's type as DDL, for the output schema of a task that passes the column through."""
    return rows.schema[column].dataType.simpleString()


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], *names: str
) -> DataFrame:
    """Build a small DataFrame of literals from a plain SQL expression. Requires at least one row."""
    records = (
        F.struct(
            *(F.lit(value).alias(name) for value, name in zip(row, names, strict=True))
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows to the shared directory and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_conf = {name: conf.get(name) for name in _LOW_RESOURCE_CONF}
    try:
        for name, value in _LOW_RESOURCE_CONF.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        # An override that was already set may belong to another thread, which will restore the original value.
        for name, value in previous_conf.items():
            if value != _LOW_RESOURCE_CONF[name]:
                conf.set(name, value)


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to narrow, materialized rows if their count is small. Otherwise a join shuffles them."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def sample_by_hash(rows: DataFrame, count: int, total_rows: int) -> DataFrame:
    """Sample up to ``count`` of ``total_rows`` rows, taking those with the smallest ``draw``, a 64-bit hash.

    Pre-filters to about twice that many, since a limit alone would send ``count`` rows per partition to one task.
    """
    fraction = min(1.0, (2 * count + 100) / max(total_rows, 1))
    return (
        rows.filter(F.col("draw") <= (fraction - 0.5) * 2.0**64)
        .orderBy("draw")
        .limit(count)
    )


def join_salted_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join rows to their groups, salting hot keys to distribute large groups across tasks.

    ``groups`` must be materialized and have one row per ``key``, with its row count in ``size``. A key is hot
    only if it has more than ``1 / MAX_HOT_KEYS`` of all rows, so at most ``MAX_HOT_KEYS`` keys are broadcast.
    """
    total_rows, max_group_size = groups.agg(
        F.zeroifnull(F.sum(size)), F.zeroifnull(F.max(size))
    ).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, total_rows // MAX_HOT_KEYS)
    if max_group_size <= rows_per_salt:
        return rows.join(groups, key)
    salts_per_key = F.ceil(F.col(size) / rows_per_salt).alias("_salts")
    hot_keys = F.broadcast(
        groups.filter(F.col(size) > rows_per_salt).select(key, salts_per_key)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_groups = add_salt(
        groups, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_rows.join(replicated_groups, [key, "_salt"]).drop("_salt")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow, materialized ``lookup`` on a key whose distribution is unknown.

    The lookup is broadcast if its row count is small. Otherwise hot keys are salted.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    salted_rows, replicated_lookup, salted_key = salt_hot_keys(rows, lookup, [key])
    return salted_rows.join(replicated_lookup, salted_key, how).drop("_salt")


def join_sparse(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Inner, left or anti join wide rows on ``row`` to a narrow, materialized ``lookup`` matching only some of them.

    A small lookup is broadcast. For up to ``MAX_FINGERPRINTS`` lookup rows, two-byte key fingerprints are
    broadcast as a pre-filter, so only matching rows and false positives (at most 1% of the rest) are shuffled.
    Beyond that, all rows are shuffled. All three strategies return the same result.
    """
    lookup_count = lookup.count()
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), "row", how)
    if lookup_count > MAX_FINGERPRINTS:
        return rows.join(lookup, "row", how)
    key_hash = F.xxhash64("row")
    block = F.pmod(key_hash, F.lit(FINGERPRINT_BLOCKS))
    fingerprint = F.shiftright(key_hash, 48).cast("short")
    fingerprints = stored(
        lookup.groupBy(block.alias("_block")).agg(
            F.collect_set(fingerprint).alias("_marks")
        )
    )
    probed = rows.withColumn("_block", block).join(
        F.broadcast(fingerprints), "_block", "left"
    )
    is_candidate = F.coalesce(F.array_contains("_marks", fingerprint), F.lit(False))
    joined = probed.filter(is_candidate).select(rows.columns).join(lookup, "row", how)
    if how == "inner":
        return joined
    return joined.unionByName(
        probed.filter(~is_candidate).select(rows.columns), allowMissingColumns=True
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in the materialized column ``excluded_keys.row``."""
    return join_sparse(
        _wrap_with_row_key(docs), excluded_keys.select("row"), "left_anti"
    ).select("whole.*")


def select_retained_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as kept in ``keep_flags`` (``row``, ``kept``; one row per document).

    Rows with the same id and text are deduplicated to the one whose JSON representation sorts first.
    """
    per_key = keep_flags.groupBy("row").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    )
    dropped_or_duplicate_keys = stored(per_key.filter("NOT kept OR repeats > 1"))
    unique_docs = exclude_rows(docs, dropped_or_duplicate_keys)
    duplicate_keys = dropped_or_duplicate_keys.filter("kept").select("row")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = join_sparse(_wrap_with_row_key(docs), duplicate_keys)
    deduplicated = duplicates.groupBy("row").agg(
        F.min_by("whole", F.to_json("whole")).alias("whole")
    )
    return unique_docs.union(deduplicated.select("whole.*"))


def _wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select each document's ``row`` key and nest its columns in a ``whole`` struct to avoid name collisions."""
    return docs.select(row_key(docs), F.struct("*").alias("whole"))

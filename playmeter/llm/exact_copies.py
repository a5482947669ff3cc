"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Adjacent input partitions are combined into a run of distinct digests. Runs are then merged along a
binomial tree: in each round, the partitions whose ids (``holder``) differ only in the next base-``fan_in``
digit exchange their runs and merge them in digest order, keeping the canonical id and the count of each
text. The merged run stays range-partitioned by digest across those partitions, so neither the root nor a
heavily duplicated text overloads a single task. The texts themselves are not shuffled during the merge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm.frames import (
    join_sparse,
    join_salted_groups,
    select_retained_docs,
    row_key,
    stored,
)

FAN_IN = 4
ROWS_PER_RUN = 4_000_000


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Group identical texts and flag the row to retain in each group.

    The row with the smallest id is retained, or the one with the largest integer id if ``keep_largest`` is set.
    Null text is treated as empty. A row with a null id is retained only if all ids in its group are null.
    Repeated rows all count towards ``group_size``, and exactly one row per group is flagged ``kept``.

    At every level, entries merge only if their SHA-256, length and a second, independent hash all match.
    With ``compare_texts``, each duplicate is also compared byte by byte with the retained text, and a
    mismatch fails the job. This check requires shuffling the texts.

    Returns, per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    return _flag_duplicates(docs, keep_largest, fan_in, compare_texts).select(
        F.col("row.id").alias("doc_id"),
        F.col("foremost.id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest.sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` retains, one per distinct text, with all their columns."""
    return select_retained_docs(
        docs, _flag_duplicates(docs, keep_largest, fan_in, compare_texts)
    )


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge entries (``holder``, ``digest``, ``foremost``, ``group_size``) from ``runs`` partitions into one run."""
    merged = _aggregate_by_digest(entries)
    digest_fraction = F.conv(F.hex(F.substring("digest.sha256", 1, 4)), 16, 10).cast(
        "long"
    ) / (1 << 32)
    span = 1
    while span < runs:
        span *= fan_in
        root = F.col("holder") - F.col("holder") % span
        target_partition = root + F.floor(
            digest_fraction * F.least(F.lit(span), runs - root)
        )
        shuffled = merged.withColumn(
            "holder", target_partition.cast("int")
        ).repartitionById(runs, "holder")
        merged = _aggregate_by_digest(shuffled.sortWithinPartitions("holder", "digest"))
    return merged.drop("holder")


def _aggregate_by_digest(entries: DataFrame) -> DataFrame:
    """Aggregate by ``holder`` and ``digest``. Taking the minimum of a struct makes this a streaming sort aggregate."""
    return entries.groupBy("holder", "digest").agg(
        F.min("foremost").alias("foremost"), F.sum("group_size").alias("group_size")
    )


def _digest(text: Column) -> Column:
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("bytes"),
        F.xxhash64(text).alias("check"),
    )


def _flag_duplicates(
    docs: DataFrame, keep_largest: bool, fan_in: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select(row_key(docs), F.coalesce("text", F.lit("")).alias("text"))
    # Materialize so that partition ids and serial numbers are stable across task retries.
    digests = stored(
        texts.select(
            "row",
            _digest(F.col("text")).alias("digest"),
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sort_key = F.bitwise_not("row.id") if keep_largest else F.col("row.id")
    priority = F.struct("row.anonymous", sort_key.alias("order"), "serial", "row.id")
    row_count, num_partitions = digests.agg(
        F.count("*"), F.zeroifnull(F.max("partition")) + 1
    ).first()
    # Digests are far smaller than texts, so one run covers many input partitions once all cores are in use.
    num_runs = min(
        num_partitions,
        max(
            docs.sparkSession.sparkContext.defaultParallelism, row_count // ROWS_PER_RUN
        ),
    )
    run_id = (
        (F.col("partition") / num_partitions * num_runs).cast("int").alias("holder")
    )
    entries = digests.select(
        run_id, "digest", priority.alias("foremost"), F.lit(1).alias("group_size")
    )
    groups = stored(merge_runs(entries, num_runs, fan_in))
    flagged = join_salted_groups(digests, groups, "digest", "group_size", ["serial"])
    flagged = flagged.withColumn("kept", F.col("serial") == F.col("foremost.serial"))
    if compare_texts:
        flagged = stored(flagged)
        _check_hash_collisions(texts, flagged.filter("group_size > 1"))
    return flagged


def _check_hash_collisions(texts: DataFrame, copies: DataFrame) -> None:
    grouped = copies.groupBy(
        "row", F.col("foremost.serial").alias("group"), "group_size"
    )
    members = stored(
        join_sparse(texts, stored(grouped.agg(F.bool_or("kept").alias("kept"))))
    )
    retained = stored(
        members.filter("kept")
        .select("group", "group_size", F.col("text").alias("original"))
        .distinct()
    )
    pairs = join_salted_groups(
        members.filter("NOT kept").drop("group_size"),
        retained,
        "group",
        "group_size",
        ["row"],
    )
    if collision := pairs.filter("text != original").agg(F.min("row")).first()[0]:
        raise ValueError(
            f"document {collision.id} shares its digests with a different text"
        )

"""Tests for exact deduplication against a reference that groups rows by text."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playmeter.llm import exact_copies as module
from playmeter.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)

ROWS = [
    *((n, "hot" if n % 3 == 0 else f"text {n % 170}") for n in range(900)),
    (1000, "hot "),
    (1001, "Hot"),
    (None, "hot"),
    *make_edge_case_rows(),
]


@pytest.mark.parametrize(
    ("keep_largest", "fan_in", "partitions"),
    [(False, 2, 11), (True, 3, 10), (True, 16, 1)],
)
def test_groups_identical_texts_regardless_of_merge_tree_shape(
    spark, keep_largest, fan_in, partitions
):
    ids_by_digest = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_digest[sha256((text or "").encode()).hexdigest()].append(doc_id)
    select_keep_id = max if keep_largest else min
    results = find_exact_duplicates(
        make_documents_df(spark, ROWS).repartition(partitions), keep_largest, fan_in
    ).collect()
    assert to_multiset(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in results
    ) == to_multiset(
        (doc_id, select_keep_id(set(ids) - {None}, default=None), len(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    )
    assert Counter(row.text_sha256 for row in results if row.kept) == Counter(
        ids_by_digest.keys()
    )
    assert all(row.doc_id == row.keep_id for row in results if row.kept)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {text or "" for _, text in ROWS}
    )


def test_merge_runs_shuffles_once_per_round_and_balances_output_partitions(spark):
    digest = F.struct(
        F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("sha256")
    ).alias("digest")
    entries_df = spark.range(4_000).select(
        (F.col("id") % 8).alias("holder"),
        digest,
        F.struct("id").alias("foremost"),
        F.lit(1).alias("group_size"),
    )
    merged_df = merge_runs(entries_df, runs=8, fan_in=2)
    assert get_physical_plan(merged_df).count("Exchange") == 1 + 3
    assert "HashAggregate" not in get_physical_plan(merged_df)
    partition_counts = Counter(
        row.task
        for row in merged_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(partition_counts) == 8 and max(partition_counts.values()) < 600


def test_raises_on_hash_collision(spark, monkeypatch):
    original_digest = module._digest
    monkeypatch.setattr(module, "_digest", lambda text: original_digest(F.lower(text)))
    with pytest.raises(ValueError, match="document 2 "):
        find_exact_duplicates(make_documents_df(spark, [(1, "text"), (2, "TEXT")]))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()

"""Tests for the join and row key helpers shared by the corpus operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmeter.llm import frames
from playmeter.llm.frames import (
    join_skewed,
    join_sparse,
    join_salted_groups,
    row_key,
    stored,
    exclude_rows,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)


def test_salted_join_distributes_skewed_group_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = join_salted_groups(
        skewed_df, stored(skewed_df.groupBy("key").count()), "key", "count", ["id"]
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("key") == -1))
        .collect()
    )
    assert sum(row[1] for row in partition_counts) == 30_000
    assert max(row[2] for row in partition_counts) < 3_000


@pytest.mark.parametrize(
    ("how", "hot"), [("inner", "0"), ("left", "0"), ("left", "-1"), ("left", "NULL")]
)
def test_skewed_join_distributes_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, beyond_broadcast, how, hot
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, id) AS key"
    )
    lookup_df = session.range(4_000).selectExpr("id AS key", "-id AS value")
    results = (
        join_skewed(skewed_df, lookup_df, "key", how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert to_multiset(row[:-1] for row in results) == to_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(Counter(row.task for row in results if row.id % 3 == 0).values()) < 1_000


def test_exclude_rows_distinguishes_null_id_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs_df = make_documents_df(spark, make_edge_case_rows())
    remaining_df = exclude_rows(
        docs_df, stored(docs_df.filter("text IS NULL").select(row_key(docs_df)))
    )
    assert remaining_df.columns == docs_df.columns
    assert to_multiset(remaining_df, "doc_id", "text") == to_multiset(
        row for row in make_edge_case_rows() if row[1] is not None
    )


def test_stored_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert stored(spark.range(3)).count() == 3
    assert spark.conf.get(config_key) == original_value


@pytest.fixture(
    params=[(10**6, 10**6), (0, 10**6), (0, 0)],
    ids=["broadcast", "fingerprints", "shuffle"],
)
def any_size(request, monkeypatch) -> None:
    """Parametrize a test over the sparse join strategies. A single fingerprint block forces many false positives."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", request.param[0])
    monkeypatch.setattr(frames, "MAX_FINGERPRINTS", request.param[1])
    monkeypatch.setattr(frames, "FINGERPRINT_BLOCKS", 1)


def make_texts_df(spark, num_rows: int):
    """Build documents that include null IDs, duplicate IDs, null text and duplicate rows."""
    numbers_df = spark.range(num_rows).selectExpr(f"id % {num_rows - 100} AS number")
    return numbers_df.selectExpr(
        "nullif(number % 5000, 7) AS doc_id", "string(nullif(number, 9)) AS text"
    )


def test_sparse_join_matches_standard_join(spark, any_size):
    docs_df = make_texts_df(spark, 6_000)
    keyed_df = docs_df.select(row_key(docs_df), "text")
    findings_df = stored(
        keyed_df.filter("coalesce(int(text), 0) % 3 = 0").select(
            "row", F.length("text").alias("finding")
        )
    )
    for how in ("inner", "left", "left_anti"):
        actual_df = join_sparse(keyed_df, findings_df, how)
        expected_df = keyed_df.join(findings_df, "row", how)
        assert actual_df.columns == expected_df.columns and Counter(
            actual_df.collect()
        ) == Counter(expected_df.collect())
    wide_df = add_conflicting_columns(docs_df).withColumns(
        {"whole": F.lit(1), "_block": F.lit(2), "_marks": F.lit(3)}
    )
    remaining_df = exclude_rows(wide_df, findings_df)
    row_json = F.to_json(F.struct("*")).alias("json")
    assert remaining_df.schema.simpleString() == wide_df.schema.simpleString()
    assert to_multiset(remaining_df.select(row_json)) == to_multiset(
        wide_df.filter("int(text) % 3 != 0").select(row_json)
    )


def test_rows_without_fingerprint_match_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.range(9_000, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    remaining_df = exclude_rows(
        docs_df, stored(docs_df.filter("doc_id % 10 = 0").select(row_key(docs_df)))
    )
    partition_pair_counts = (
        remaining_df.groupBy(F.expr("doc_id DIV 3000"), F.spark_partition_id())
        .count()
        .orderBy(F.desc("count"))
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_pair_counts) == 8_100
        and sum(row["count"] for row in partition_pair_counts[:3]) > 8_020
    )

"""Tests for the co-trained quality classifier on held-out labels and edge-case rows."""

import pytest
from pyspark.sql import functions as F

from playmeter.llm.quality import CoTrainingConfig, co_train
from playmeter.llm.queries import read_table
from playmeter.sources.inline import create_local_df
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SOURCE_CO_TRAINING = CoTrainingConfig(metadata=["source"], exchanged=200)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = (
        co_train(docs_df, labels_df.filter(~is_held_out))
        .score(docs_df)
        .join(labels_df.filter(is_held_out), "doc_id")
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.07


def test_each_view_learns_unlabelled_patterns_from_pseudo_labels(spark):
    # Two types of synthetic low-quality text. Only uppercase text from "farm" is labelled as low quality;
    # the "mill" source and the symbol-heavy text are unlabelled.
    categories = [
        ("press", str, 1),
        ("farm", str.upper, 0),
        ("press", str, None),
        ("farm", lambda text: text.replace(" ", "$$$ "), None),
        ("mill", str.upper, None),
    ]
    rows = [
        (n, categories[n % 5][1](generate_text(n, 30 + n % 40)), categories[n % 5][0])
        for n in range(1000)
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, source string")
    labels_df = make_labels_df(spark, [(n, categories[n % 5][2]) for n in range(1000)])

    def compute_mean_scores(model):
        means = (
            model.score(docs_df)
            .groupBy(F.col("doc_id") % 5)
            .avg("content_score", "metadata_score")
            .collect()
        )
        scores_by_category = {
            category: (content, metadata) for category, content, metadata in means
        }
        return (
            scores_by_category[3][0],
            scores_by_category[4][1],
            scores_by_category[2][0],
        )

    symbols_baseline, mill_baseline, _ = compute_mean_scores(
        co_train(docs_df, labels_df, CoTrainingConfig(["source"], rounds=0))
    )
    model = co_train(docs_df, labels_df, CoTrainingConfig(["source"], exchanged=300))
    symbols_score, mill_score, clean_score = compute_mean_scores(model)
    assert min(model.taught[-1].values()) > 0
    assert max(symbols_score, mill_score) < 0.1 and clean_score > 0.9
    assert symbols_score < symbols_baseline - 0.2 and mill_score < mill_baseline - 0.2


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *(
            (n, generate_text(n, 40).upper() if n % 2 else generate_text(n, 40))
            for n in range(80)
        ),
        *make_edge_case_rows(),
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(80)),
        (None, 1),
        (0, None),
        (2, 0),
        (4, 1),
        (6, 7),
        (9001, 1),
        (-5, 0),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    model = co_train(docs_df, make_labels_df(spark, labels), SOURCE_CO_TRAINING)
    results = model.score(docs_df).collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert {row.score for row in results if row.doc_id in (9001, 9002, 9003)} == {0}
    assert {row.doc_id for row in results if row.kept} >= {*range(0, 80, 2), None, 9008}
    accepted_df = model.drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert to_multiset(accepted_df, "doc_id") == to_multiset(
        (row.doc_id,) for row in results if row.kept
    )


@pytest.mark.parametrize(
    ("labels", "keeps"),
    [([], True), ([(9004, 1)], True), ([(9004, 0), (9006, 0)], False)],
)
def test_insufficient_labels_produce_constant_prediction(spark, labels, keeps):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "source", F.lit("web")
    )
    accepted_df = co_train(
        docs_df, make_labels_df(spark, labels), SOURCE_CO_TRAINING
    ).drop_rejected(docs_df)
    assert accepted_df.count() == keeps * sum(
        bool(split_words(text)) for _, text in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, []).withColumn("source", F.lit("web"))
    assert (
        co_train(docs_df, make_labels_df(spark, [(1, 1)]), SOURCE_CO_TRAINING)
        .score(docs_df)
        .isEmpty()
    )

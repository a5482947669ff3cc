"""Integration tests for the corpus queries and pipeline on Parquet datasets."""

from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playmeter.expected import expected_sql
from playmeter.llm import queries
from playmeter.llm.pieces import decode
from tests.llm.corpus import CONFLICTING_COLUMNS, to_multiset, make_edge_case_rows
from tests.llm.test_substrings import brute_force_substring_dedup as without_repeats

TABLES = ("documents", "labels", "benchmark", "pages")


def copy_tables(
    source_dir: Path,
    target_dir: Path,
    rows: int | None = None,
    **extra_rows: list[dict],
) -> str:
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        table = pa.concat_tables([table.slice(0, rows), extra_table])
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).fetchall()


@pytest.fixture(scope="module")
def tables(data_root, tmp_path_factory) -> str:
    """Copy the smallest sample dataset, adding edge-case rows, duplicate pages and synthetic PII."""
    documents = [
        {"doc_id": n, "text": text}
        for n, text in [
            *make_edge_case_rows(),
            (777, "é a@b.c, SSN 123-45-6789, 1.2.3.4"),
        ]
    ]
    pages = [
        {"page_id": 500 - n, "html": ["é" * 50, "x" * 99, None][n % 3]}
        for n in range(9)
    ] + [{"html": "é" * 50}]
    return copy_tables(
        data_root / "sf0.001",
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        pages=pages,
    )


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.warc_round_trip])
def test_query_matches_reference_sql(spark, tables, query):
    assert to_multiset(query(spark, tables)) == to_multiset(
        run_duckdb_query(tables, expected_sql(query))
    )


def test_repeated_substrings_reports_counts_and_digest(spark, tables):
    expected = without_repeats(
        run_duckdb_query(tables, "SELECT doc_id, text FROM documents"), 35
    )
    assert to_multiset(
        queries.repeated_substrings(spark, tables),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == to_multiset(
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    )


def test_personal_data_report_counts_and_lists_spans(spark, tables):
    core_spans = "email:2:7,ip:26:33"
    assert to_multiset(
        queries.personal_data_report(spark, tables).filter("doc_id IN (777, 9001)")
    ) == to_multiset(
        [
            (
                777,
                1,
                1,
                0,
                0,
                sha256(core_spans.encode()).hexdigest(),
                f"{core_spans},ssn:13:24",
            ),
            (9001, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
        ]
    )


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    large_sample_dir = str(data_root / "sf0.1")
    clean_docs_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 1500 ORDER BY doc_id"
    first, second, third = (
        " ".join(reversed(text.split(" ")))
        for (text,) in run_duckdb_query(large_sample_dir, clean_docs_sql)[:300:100]
    )
    [(benchmark_text,)] = run_duckdb_query(
        str(data_root / "sf0.01"), "SELECT text FROM benchmark WHERE item_id = 3"
    )
    # Inject low-quality text, an exact duplicate, a near duplicate and a benchmark-contaminated document.
    texts = [
        first.replace(" ", "$$$ "),
        first,
        first,
        second,
        f"{second} More.",
        f"{third}\n{benchmark_text}",
    ]
    injected_docs = [
        {"doc_id": 5000 + n, "text": text, "lang": "en", "n_chars": len(text)}
        for n, text in enumerate(texts)
    ]
    edge_case_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()
    ]
    tokens_df = corpus_pipeline.run(
        spark,
        copy_tables(
            data_root / "sf0.01", tmp_path, documents=injected_docs + edge_case_docs
        ),
    )
    assert to_multiset(
        decode(tokens_df.filter("doc_id BETWEEN 5000 AND 9003"))
    ) == to_multiset([(5002, first), (5003, second)])
    assert 700 < tokens_df.filter("round_trip").count() == tokens_df.count() < 850


def test_pipeline_returns_no_tokens_for_empty_tables(spark, data_root, tmp_path):
    assert corpus_pipeline.run(
        spark, copy_tables(data_root / "sf0.001", tmp_path, rows=0)
    ).isEmpty()

"""Check each query against its documented schema and key, and against its reference SQL (if any) in DuckDB."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playmeter.catalogue import QUERIES
from playmeter.expected import expected_sql
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_EXPECTED_SQL = [
    name for name, query in QUERIES.items() if expected_sql(query)
]
RESULTS_DOC = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_SCHEMAS = {
    name: key_and_schema
    for name, *key_and_schema in re.findall(
        r"^\| `(\w+)` \| (.+) \| (.+) \|$", RESULTS_DOC, re.MULTILINE
    )
}


def assert_documented_schema(
    name: str, table: pa.Table, stored_rows_repeat: bool = False
) -> None:
    if name in DOCUMENTED_SCHEMAS:
        key, schema_ddl = DOCUMENTED_SCHEMAS[name]
        assert (
            from_arrow_schema(table.schema).simpleString()
            == StructType.fromDDL(schema_ddl).simpleString()
        )
        if stored_rows_repeat and "inserted boolean" in schema_ddl:
            table = table.filter(table["inserted"])
        assert (
            key == "none"
            or table.group_by(key.split(", ")).aggregate([]).num_rows == table.num_rows
        )


@pytest.fixture(scope="module", params=["sample", "dirty", "awkward", "empty"])
def tables(request, folders) -> str:
    if request.param == "dirty" and not folders["dirty"].exists():
        pytest.skip(
            "the sample with nulls and repeated rows is not among the test data"
        )
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, folders, tables) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since single-threaded planning dominates on small tables."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str):
        return QUERIES[name](spark, str(folders[tables])).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_EXPECTED_SQL
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(folders, tables, results, name):
    expected = (
        connect_duckdb(folders[tables])
        .sql(expected_sql(QUERIES[name]))
        .to_arrow_table()
    )
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[name].result(), expected)
    assert_documented_schema(
        name, results[name].result(), stored_rows_repeat=tables in ("dirty", "awkward")
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - set(QUERIES_WITH_EXPECTED_SQL))
)
def test_query_without_reference_sql_runs_on_empty_tables(spark, folders, name):
    result = QUERIES[name](spark, str(folders["empty"])).toArrow()
    assert_documented_schema(name, result)
    # These three queries are time-driven, so they return rows even when no data was collected.
    assert bool(result) == (
        name in ("alert_log_replay", "backfill_gold_days", "stream_supervision")
    )

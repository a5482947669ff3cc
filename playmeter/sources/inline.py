"""Build DataFrames from small driver-side datasets, such as rule definitions or counters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from ``rows``, so Spark knows its size and reads it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_locally(report: DataFrame) -> DataFrame:
    """Collect a small report (one row per rule or check) into a local DataFrame to avoid recomputing it."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)

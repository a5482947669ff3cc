"""Read relational database tables in parallel over JDBC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from playmeter.sources.tables import TableSpec

DEFAULT_CONNECTIONS = 16


def read_relational(
    spark: SparkSession,
    url: str,
    source: str,
    spec: TableSpec,
    num_partitions: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read the columns in ``spec`` from ``source``, a table or aliased subquery with matching column names.

    The read is range-partitioned on the table's date or numeric ID column, with one connection per
    partition. Tables with neither (dimension tables) are read over a single connection.
    """
    first_field = spec.schema.fields[0]
    partition_col = spec.dated_by or (
        first_field.name if isinstance(first_field.dataType, LongType) else None
    )
    partition_options = {}
    if partition_col:
        bounds_query = f"(SELECT min({partition_col}) AS low, max({partition_col}) AS high FROM {source}) bounds"
        lower_bound, upper_bound = (
            spark.read.jdbc(url, bounds_query)
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": partition_col,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
                "numPartitions": str(num_partitions),
            }
    return spark.read.jdbc(
        url, source, properties={"fetchsize": "10000", **partition_options}
    ).select(*spec.schema.names)

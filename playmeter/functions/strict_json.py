"""Parse JSON strings against a schema without type coercion.

``from_json`` coerces numbers into string fields, drops a whole array over one mistyped element, and
cannot distinguish malformed JSON from a type mismatch. This module parses the text once into a variant
and keeps each field only if its JSON type matches the schema. As a result:

* the parsed document is null if and only if the text is not a JSON object;
* for duplicate keys, the last value is used;
* a missing, null or mistyped field becomes null without affecting other fields;
* a ``variant`` field is passed through unchanged, for use with ``is_present`` and ``strict_cast``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playmeter.functions.columns import ColumnOrName, with_pushdown_barrier

# Expected ``schema_of_variant`` result for each target Spark type.
_JSON_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def is_present(variant: Column) -> Column:
    """Check whether a ``variant`` field is present and not JSON null."""
    return variant.isNotNull() & ~F.is_variant_null(variant)


def strict_cast(variant: Column, spark_type: str) -> Column:
    """Cast a ``variant`` field to ``spark_type``, returning null on type mismatch or overflow."""
    # Casting via a string is several times faster than casting a variant directly to a number.
    value = variant if spark_type == "string" else F.to_json(variant)
    return F.when(
        F.schema_of_variant(variant) == _JSON_TYPES[spark_type],
        value.try_cast(spark_type),
    )


def clamped_integer(variant: Column) -> Column:
    """Cast a ``variant`` field to bigint, clamping out-of-range integers so they do not become null."""
    variant_type = F.schema_of_variant(variant)
    number = variant.try_cast("double")
    # Integers are parsed as decimals beyond 64 bits, and as doubles beyond 38 digits.
    limit = F.when(variant_type.rlike(r"^DECIMAL\(\d+,0\)$"), 2.0**63).when(
        variant_type == "DOUBLE", 1e38
    )
    return F.coalesce(
        strict_cast(variant, "bigint"),
        F.when(number >= limit, 2**63 - 1).when(number <= -limit, -(2**63)),
    )


def with_parsed_json(
    df: DataFrame,
    json_col: ColumnOrName,
    schema: str,
    output_col: str,
    keyed_by: str | None = None,
) -> DataFrame:
    """Parse the JSON object in ``json_col`` using the DDL struct ``schema`` and add it as ``output_col``.

    For objects keyed by id, ``keyed_by`` names the column containing the id to look up. ``schema``
    then describes the value under that key, which is returned as the result's only field, ``block``.

    Side effect: enables ``spark.sql.variant.allowDuplicateKeys`` and leaves it on, because Spark
    only accepts duplicate keys through this session setting.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    target_type = DataType.fromDDL(schema)
    document = F.col("_document")
    if keyed_by:
        variant_schema = MapType(StringType(), _to_variant_schema(target_type))
        fields = F.struct(
            _cast_to_schema(document[F.col(keyed_by)], target_type).alias("block")
        )
    else:
        variant_schema = _to_variant_schema(target_type)
        fields = _cast_to_schema(document, target_type)
    # The parser ignores trailing content. To detect it, wrap the text in an array with its own hash as a sentinel,
    # which the text cannot contain. The sentinel is the second element only if the text is one complete value.
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "string") == sentinel.cast(
        "string"
    )
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(
            "_document",
            F.when(
                is_single_value,
                F.try_variant_get("_sealed", "$[0]", variant_schema.simpleString()),
            ),
        )
        .select(
            *df.columns,
            with_pushdown_barrier(F.when(document.isNotNull(), fields)).alias(
                output_col
            )
        )
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Return ``data_type`` with every leaf type replaced by variant."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType()


def _cast_to_schema(value: Column, target_type: DataType) -> Column:
    """Recursively cast ``value`` from ``_to_variant_schema(target_type)`` to ``target_type``."""
    if _to_variant_schema(target_type) == target_type:
        return value
    if isinstance(target_type, StructType):
        return F.struct(
            *(
                _cast_to_schema(value[field.name], field.dataType).alias(field.name)
                for field in target_type
            )
        )
    if isinstance(target_type, ArrayType):
        return F.transform(
            value, lambda item: _cast_to_schema(item, target_type.elementType)
        )
    return strict_cast(value, target_type.simpleString())

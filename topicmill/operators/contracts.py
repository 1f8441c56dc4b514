"""Strict JSON decoding against a declared contract.

`from_json` is too permissive for validation: it coerces numbers and arrays to strings and ignores
trailing content after the first value. This module parses each string once into a variant, which preserves
the JSON type of every value, and compiles the contract into a single Spark expression over that variant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from topicmill.session import forced_setting

# Validation verdicts, in evaluation order.
UNDECODABLE = "undecodable"
JSON_NULL = "json_null"
WRONG_SHAPE = "wrong_shape"
MISSING_REQUIRED = "missing_required"
EXTRA_MEMBER = "extra_member"
WRONG_TYPE = "wrong_type"
VALID = "valid"

IS_VALID = f"verdict = '{VALID}'"
IS_INVALID = f"verdict != '{VALID}'"

_OBJECT_TYPES = (StructType, MapType)
_CONTAINER_TYPES = (*_OBJECT_TYPES, ArrayType)


@dataclass(frozen=True)
class Contract:
    """Schema and constraints for a JSON value. Types are never coerced: a number is not a valid string.

    Attributes:
        shape: the value's Spark type as a DDL string. Fields may be null or missing unless required, and a
            variant accepts any value.
        required: top-level fields that must be present and non-null.
        closed: whether top-level fields not declared in `shape` are rejected instead of ignored.
        null_elements: whether a top-level array may contain nulls.
    """

    shape: str
    required: tuple[str, ...] = ()
    closed: bool = False
    null_elements: bool = True


def decode_json(df: DataFrame, json_col: str, contract: Contract) -> DataFrame:
    """Validate the JSON in `json_col` and add the `verdict` and typed `value` columns. Supports streaming.

    The value, or each of its fields, is null unless the verdict is `VALID`. Fields that the caller
    does not select are never cast.
    """
    schema = DataType.fromDDL(contract.shape)
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the JSON again.
    pushdown_barrier = f"inline(array(struct(_verdict, if(_verdict = '{VALID}', _top, NULL)))) AS (verdict, _valid)"
    return (
        _parse_with_checksum(df, json_col)
        .selectExpr("*", f"{_unpack_variant('_sealed', schema, '$[0]')} AS _top")
        .selectExpr(
            "*", f"{_build_verdict_sql(json_col, schema, contract)} AS _verdict"
        )
        .selectExpr("*", pushdown_barrier)
        .selectExpr(
            "* EXCEPT (_sealed, _top, _verdict, _valid)",
            f"{_cast_to_shape('_valid', schema)} AS value",
        )
    )


def parse_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into the variant `output_col`, which is null unless the input is exactly one JSON value."""
    value_sql = f"if({_checksum_matches(json_col)}, variant_get(_sealed, '$[0]'), NULL)"
    return _parse_with_checksum(df, json_col).selectExpr(
        "* EXCEPT (_sealed)", f"{value_sql} AS {output_col}"
    )


def is_json_kind(variant: str, schema: DataType) -> str:
    """Return a SQL predicate that checks a variant's top-level JSON type against `schema`, ignoring nested values."""
    return _unpacked_has_kind(_unpack_variant(variant, schema), schema)


def _parse_with_checksum(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON wrapped in a two-element array, with a hash of the raw string appended as a checksum.

    Spark's parser stops after the first value. With this wrapper, trailing content either makes the array
    malformed or displaces the checksum. For duplicate object keys, the last value wins.
    """
    spark = df.sparkSession
    wrapped_expr = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseExpression(f"concat('[', `{json_col}`, ',', xxhash64(`{json_col}`), ']')")
    )
    # `try_parse_json` reads this setting during plan optimization. Expanding the call here pins the value in
    # the plan, so the caller's session config can stay unchanged.
    with forced_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed_expr = (
            spark._jvm.org.apache.spark.sql.catalyst.expressions.variant.ParseJson(
                wrapped_expr, False
            ).replacement()
        )
    return df.withColumn(
        "_sealed",
        Column(
            spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(parsed_expr)
        ),
    )


def _checksum_matches(json_col: str) -> str:
    return f"try_variant_get(_sealed, '$[1]', 'bigint') <=> xxhash64(`{json_col}`)"


def _build_verdict_sql(json_col: str, schema: DataType, contract: Contract) -> str:
    error_cases = [
        (_is_absent(f"_top['{name}']"), MISSING_REQUIRED) for name in contract.required
    ]
    if contract.closed:
        allowed_fields = ", ".join(f"'{name}'" for name in schema.names)
        error_cases.append(
            (
                f"exists(map_keys(_top), name -> name NOT IN ({allowed_fields}))",
                EXTRA_MEMBER,
            )
        )
    if not contract.null_elements:
        error_cases.append(("exists(_top, item -> is_variant_null(item))", WRONG_TYPE))
    if isinstance(schema, _CONTAINER_TYPES):
        error_cases.append(
            (f"NOT ({_contents_conform('_top', schema, depth=0)})", WRONG_TYPE)
        )
    return f"""CASE WHEN NOT ({_checksum_matches(json_col)}) THEN '{UNDECODABLE}'
                    WHEN NOT ({_unpacked_has_kind("_top", schema)})
                        THEN if(is_variant_null(variant_get(_sealed, '$[0]')), '{JSON_NULL}', '{WRONG_SHAPE}')
                    {" ".join(f"WHEN {condition} THEN '{verdict}'" for condition, verdict in error_cases)}
                    ELSE '{VALID}' END"""


def _unpack_variant(variant: str, schema: DataType, path: str = "$") -> str:
    """Return SQL that unpacks a container into a map or array of variants, or null on a type mismatch.

    Scalars remain variants. Unpacking an object once is much cheaper than a variant lookup per field.
    """
    if isinstance(schema, _CONTAINER_TYPES):
        target_type = (
            "map<string,variant>"
            if isinstance(schema, _OBJECT_TYPES)
            else "array<variant>"
        )
        return f"try_variant_get({variant}, '{path}', '{target_type}')"
    return variant if path == "$" else f"variant_get({variant}, '{path}')"


def _unpacked_has_kind(unpacked: str, schema: DataType) -> str:
    if isinstance(schema, _CONTAINER_TYPES):
        return f"{unpacked} IS NOT NULL"
    if isinstance(schema, VariantType):
        return "true"
    actual_type = f"schema_of_variant({unpacked})"
    if isinstance(schema, IntegralType):
        return f"{actual_type} = 'BIGINT' AND {_cast_to_shape(unpacked, schema)} IS NOT NULL"
    if isinstance(schema, NumericType):
        return (
            f"({actual_type} IN ('BIGINT', 'DOUBLE') OR {actual_type} LIKE 'DECIMAL%')"
        )
    if isinstance(schema, (StringType, BooleanType)):
        return f"{actual_type} = '{schema.simpleString().upper()}'"
    raise ValueError(f"JSON has no value of type {schema.simpleString()}")


def _conforms(variant: str, schema: DataType, depth: int) -> str:
    if not isinstance(schema, _CONTAINER_TYPES):
        return f"({_unpacked_has_kind(variant, schema)} OR {_is_absent(variant)})"
    lambda_var = f"inner{depth}"
    predicate = f"{lambda_var} IS NOT NULL AND {_contents_conform(lambda_var, schema, depth + 1)}"
    return f"(forall(array({_unpack_variant(variant, schema)}), {lambda_var} -> {predicate}) OR {_is_absent(variant)})"


def _contents_conform(unpacked: str, schema: DataType, depth: int) -> str:
    if isinstance(schema, StructType):
        return " AND ".join(
            _conforms(f"{unpacked}['{field.name}']", field.dataType, depth)
            for field in schema
        )
    item = f"item{depth}"
    if isinstance(schema, MapType):
        return f"forall(map_values({unpacked}), {item} -> {_conforms(item, schema.valueType, depth)})"
    return f"forall({unpacked}, {item} -> {_conforms(item, schema.elementType, depth)})"


def _cast_to_shape(unpacked: str, schema: DataType) -> str:
    if not isinstance(schema, StructType):
        return f"try_cast({unpacked} AS {schema.simpleString()})"
    field_exprs = [
        f"'{field.name}', try_cast({unpacked}['{field.name}'] AS {field.dataType.simpleString()})"
        for field in schema
    ]
    return f"named_struct({', '.join(field_exprs)})"


def _is_absent(variant: str) -> str:
    return f"({variant} IS NULL OR is_variant_null({variant}))"

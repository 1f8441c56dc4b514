"""Serialize JSON and parse trusted JSON. Use `operators.contracts` to validate JSON from external sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns, in order, as a compact JSON object that includes null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_value(value: Column) -> Column:
    """Serialize any value as JSON, including scalars such as strings and booleans. Null input returns null."""
    array_json = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.when(
        value.isNotNull(), F.regexp_extract(array_json, r"(?s)\A\[(.*)\]\z", 1)
    )


def to_single_line_json(json_text: Column | str) -> Column:
    """Strip line breaks and indentation. This is safe for valid JSON, where they only occur between tokens."""
    return F.regexp_replace(json_text, r"[\r\n][ \t]*", "")


def expand_json_fields(json_text: Column, schema: str) -> Column:
    """Expand a JSON object that is known to be valid into the columns of `schema`, parsing it once."""
    return F.inline(F.array(F.from_json(json_text, schema)))

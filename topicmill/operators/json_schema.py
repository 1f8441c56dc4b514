"""JSON Schema (draft 7) validation and structure inspection of variants, built from Spark expressions."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.functions.arrays import let

VIOLATIONS_TYPE = "array<struct<path:string, keyword:string>>"

CHECKED_KEYWORDS = {"type", "properties", "required", "additionalProperties", "items"}
# Metadata keywords that do not affect validation.
ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "readOnly",
    "writeOnly",
}

SchemaDocument = Mapping | bool


def violations(
    schema: SchemaDocument, value: Column, path: Column | None = None
) -> Column:
    """Validate the variant `value` and return each violation's `path` (a JSON Pointer) and failed `keyword`.

    The contents of a value with the wrong type are not validated. Raises ValueError for unsupported constraints.
    """
    path, schema = F.lit("") if path is None else path, _validate_schema_document(
        schema
    )
    violation_arrays = [_no_violations()]
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        violation_arrays.append(
            _check_if_not_null(
                _variant_as_map(value),
                lambda members: _member_violations(schema, members, path),
            )
        )
    if "items" in schema:
        violation_arrays.append(
            _check_if_not_null(
                _variant_as_array(value),
                lambda elements: _element_violations(schema["items"], elements, path),
            )
        )
    if "type" not in schema:
        return F.concat(*violation_arrays)
    allowed_types = (
        schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
    )
    type_matches = reduce(
        or_, (_has_type(value, type_name) for type_name in allowed_types), F.lit(False)
    )
    return F.when(type_matches, F.concat(*violation_arrays)).otherwise(
        make_violation(path, "type")
    )


def make_violation(path: Column, keyword: str) -> Column:
    """Return an array containing a single violation."""
    return F.array(F.struct(path.alias("path"), F.lit(keyword).alias("keyword")))


def extract_paths_and_kinds(value: Column, max_depth: Column) -> Column:
    """Return the `path` (e.g. $.images[].url) and JSON type (`kind`) of every value in a variant, up to `max_depth`."""

    def make_node(path: Column, variant: Column) -> Column:
        contents = _variant_as_map(variant).alias("members"), _variant_as_array(
            variant
        ).alias("elements")
        return F.struct(path.alias("path"), variant.alias("value"), *contents)

    def get_children(parent: Column) -> Column:
        return F.coalesce(
            F.transform(
                F.map_entries(parent.members),
                lambda entry: make_node(
                    F.concat(parent.path, F.lit("."), entry.key), entry.value
                ),
            ),
            F.transform(
                parent.elements,
                lambda element: make_node(F.concat(parent.path, F.lit("[]")), element),
            ),
            F.array(),
        )

    def describe_node(node: Column) -> Column:
        kind = F.when(node.members.isNotNull(), "object").when(
            node.elements.isNotNull(), "array"
        )
        return F.struct(
            node.path.alias("path"),
            kind.otherwise(_scalar_kind(node.value)).alias("kind"),
        )

    def visit_level(acc: Column, _: Column) -> Column:
        visited = F.concat(acc.found, F.transform(acc.level, describe_node)).alias(
            "found"
        )
        next_state = F.struct(
            visited, F.flatten(F.transform(acc.level, get_children)).alias("level")
        )
        return F.when(F.size(acc.level) > 0, next_state).otherwise(acc)

    empty_paths = F.array().cast("array<struct<path:string, kind:string>>")
    initial_state = F.struct(
        empty_paths.alias("found"), F.array(make_node(F.lit("$"), value)).alias("level")
    )
    return F.aggregate(
        F.sequence(F.lit(0), max_depth),
        initial_state,
        visit_level,
        lambda acc: acc.found,
    )


def _validate_schema_document(schema: SchemaDocument) -> Mapping:
    if schema is True:
        return {}
    if not isinstance(schema, Mapping):
        raise ValueError(f"Cannot check against the schema {schema!r}")
    if unsupported := schema.keys() - CHECKED_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(f"Cannot check the keywords {', '.join(sorted(unsupported))}")
    if not isinstance(schema.get("required", []), list):
        raise ValueError("Cannot check a required that is not a list of names")
    return schema


def _member_violations(schema: Mapping, members: Column, path: Column) -> Column:
    def build_pointer(name: Column) -> Column:
        return F.concat(
            path,
            F.lit("/"),
            F.replace(
                F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
            ),
        )

    def validate_property(name: str) -> Column:
        nested_violations = let(
            members[name],
            lambda member: violations(
                properties[name], member, build_pointer(F.lit(name))
            ),
        )
        return F.when(F.map_contains_key(members, name), nested_violations).otherwise(
            _no_violations()
        )

    def validate_additional_property(entry: Column) -> Column:
        if additional_schema is False:
            return make_violation(build_pointer(entry.key), "additionalProperties")
        return violations(additional_schema, entry.value, build_pointer(entry.key))

    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    violation_arrays = [_no_violations(), *map(validate_property, properties)]
    for name in dict.fromkeys(schema.get("required", [])):
        required_violation = make_violation(build_pointer(F.lit(name)), "required")
        violation_arrays.append(
            F.when(F.map_contains_key(members, name), _no_violations()).otherwise(
                required_violation
            )
        )
    if additional_schema is not True:
        additional_entries = F.filter(
            F.map_entries(members), lambda entry: ~entry.key.isin(list(properties))
        )
        violation_arrays.append(
            F.flatten(F.transform(additional_entries, validate_additional_property))
        )
    return F.concat(*violation_arrays)


def _element_violations(
    items: SchemaDocument | list[SchemaDocument], elements: Column, path: Column
) -> Column:
    def validate_element(element: Column, index: Column) -> Column:
        pointer = F.concat(path, F.lit("/"), index.cast("string"))
        if not isinstance(items, list):
            return violations(items, element, pointer)
        positional_checks = [
            F.when(index == position, violations(schema, element, pointer))
            for position, schema in enumerate(items)
        ]
        return F.coalesce(*positional_checks, _no_violations())

    return F.flatten(F.transform(elements, validate_element))


def _has_type(value: Column, type_name: str) -> Column:
    if type_name in ("object", "array"):
        return (_variant_as_map if type_name == "object" else _variant_as_array)(
            value
        ).isNotNull()
    if type_name == "integer":
        # Any number with a zero fractional part is an integer, regardless of notation.
        matches_pattern = F.regexp_like(
            value.try_cast("string"), F.lit(r"\A-?\d+(\.0*)?\z|E")
        )
        return (
            (_scalar_kind(value) == "number")
            & matches_pattern
            & (value.try_cast("double") % 1 == 0)
        )
    if type_name in ("string", "number", "boolean", "null"):
        return _scalar_kind(value) == type_name
    raise ValueError(f"JSON has no type {type_name!r}")


def _scalar_kind(value: Column) -> Column:
    """Return the JSON type of a scalar variant, or null for an object or array."""
    json_types = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
    }
    type_lookup = F.map_from_arrays(
        F.lit([*json_types, "VOID"]), F.lit([*json_types.values(), "null"])
    )
    return type_lookup[F.substring_index(F.schema_of_variant(value), "(", 1)]


def _variant_as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _variant_as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _check_if_not_null(unpacked: Column, check: Callable[[Column], Column]) -> Column:
    return let(
        unpacked,
        lambda contents: F.when(contents.isNotNull(), check(contents)).otherwise(
            _no_violations()
        ),
    )


def _no_violations() -> Column:
    return F.array().cast(VIOLATIONS_TYPE)

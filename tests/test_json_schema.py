"""Tests comparing JSON Schema validation and profiling with recursive references. Malformed payloads are synthetic."""

import json
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.builders import at, make_df, make_tagged_payload
from tests.compare import assert_same_rows, collect_sorted_rows
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.topics import queries
from topicmill.topics.profile import profile_schemas
from topicmill.topics.validation import validate_json_schemas, split_by_json_schema

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
JSON_TYPES[type(None)] = "null"
UNDECODABLE = object()


def parse_payload(payload: bytes | None) -> object:
    try:
        return (
            json.loads(payload[5:].decode(), parse_constant=int)
            if payload and payload[0] == 0
            else UNDECODABLE
        )
    except ValueError:
        return UNDECODABLE


def find_violations(
    schema: dict, value: object, path: str = ""
) -> Iterator[tuple[str, str]]:
    if value is UNDECODABLE:
        yield "", "undecodable"
    elif schema["type"] not in (
        JSON_TYPES[type(value)],
        JSON_TYPES[type(value)] == "number" and value % 1 == 0 and "integer",
    ):
        yield path, "type"
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(schema["items"], item, f"{path}/{index}")
    elif isinstance(value, dict):
        yield from (
            (f"{path}/{name}", "required")
            for name in schema["required"]
            if name not in value
        )
        for name, member in value.items():
            if name in schema["properties"]:
                yield from find_violations(
                    schema["properties"][name], member, f"{path}/{name}"
                )
            elif "additionalProperties" in schema:
                yield f"{path}/{name}", "additionalProperties"


def walk_json(value: object, path: str = "$") -> Iterator[tuple[str, str]]:
    yield path, JSON_TYPES[type(value)]
    for name, member in value.items() if isinstance(value, dict) else ():
        yield from walk_json(member, f"{path}.{name}")
    for item in value if isinstance(value, list) else ():
        yield from walk_json(item, f"{path}[]")


def reference_profile(records: list[tuple]) -> list[tuple]:
    occurrences = defaultdict(list)
    record_counts = defaultdict(int)
    for offset, partition, time, topic, _, payload in set(records):
        if (value := parse_payload(payload)) is not UNDECODABLE:
            schema_key = topic, int.from_bytes(payload[1:5])
            record_counts[schema_key] += 1
            for path_and_type in walk_json(value):
                occurrences[*schema_key, *path_and_type].append(
                    (time, partition, offset)
                )
    return [
        (
            *key,
            len(positions),
            len(set(positions)),
            len(set(positions)) / record_counts[key[:2]],
            min(positions)[0],
            max(positions)[0],
        )
        for key, positions in occurrences.items()
    ]


def make_records(*texts: str) -> list[tuple]:
    return [
        (offset, 0, at(offset), "t", None, make_tagged_payload(2**32 - 1, text))
        for offset, text in enumerate(texts)
    ]


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_bundled_schema_violations_match_reference(spark, data_dir):
    schemas = {
        file.stem: json.loads(file.read_text())
        for file in Path(queries.__file__).parent.glob("schemas/*")
    }
    expected = [
        (topic, partition, offset, *violation)
        for offset, partition, _, topic, _, payload in set(
            collect_sorted_rows(TOPIC_RECORDS.load(spark, data_dir))
        )
        if topic in schemas
        for violation in find_violations(schemas[topic], parse_payload(payload))
    ]
    assert_same_rows(queries.schema_document_violations(spark, data_dir), expected)


def test_custom_schema_validates_nested_values(spark, tmp_path):
    row_schema = {"type": "array", "items": {"type": ["integer", "null"]}}
    schema = {
        "title": "made up",
        "required": ["it's/~"],
        "properties": {
            "grid": {"items": row_schema},
            "pair": {"items": [{"type": "boolean"}, True]},
            "it's/~": True,
        },
        "additionalProperties": {"additionalProperties": False},
    }
    records = make_records(
        '{"it\'s/~": null, "grid": [[1, 2.0, 1e3, 123456789012345678901234567890, null]], "other": 5}',
        '{"grid": [[], [1.5, "1", true, 1.00000000000000000001, 1e-9], {}], "pair": [0, 0, 0], "other": {"a/b": 1}}',
        '{"it\'s/~": 1, "grid": [["x"]], "grid": []}',
        "7",
        "{} {}",
    )
    valid_df, rejected_df = split_by_json_schema(
        make_df(TOPIC_RECORDS, records * 2), {"t": schema}, str(tmp_path)
    )
    assert_same_rows(valid_df.drop("violations"), [records[0], records[2], records[3]])
    assert_same_rows(rejected_df.drop("violations"), [records[1], records[4]])
    wrong_type_paths = [
        *(f"/grid/1/{index}" for index in range(5)),
        "/grid/2",
        "/pair/0",
    ]
    other_violations = [
        (1, "/it's~1~0", "required"),
        (1, "/other/a~1b", "additionalProperties"),
        (4, "", "undecodable"),
    ]
    expected = [(1, path, "type") for path in wrong_type_paths] + other_violations
    assert_same_rows(
        rejected_df.selectExpr("log_offset", "inline(violations)"), expected
    )


@pytest.mark.parametrize(
    "document",
    [
        {"minLength": 1},
        {"items": {"$ref": "#"}},
        {"type": "date"},
        {"required": True},
        False,
    ],
)
def test_unsupported_constraint_raises(spark, document):
    with pytest.raises(ValueError):
        validate_json_schemas(
            make_df(TOPIC_RECORDS, []), {"t": {"properties": {"deep": document}}}
        )


def test_topic_schema_profile_matches_reference(spark, data_dir):
    expected = reference_profile(
        collect_sorted_rows(TOPIC_RECORDS.load(spark, data_dir))
    )
    assert_same_rows(queries.topic_schema_profile(spark, data_dir), expected)


def test_profile_handles_deep_nesting_and_path_like_keys(spark):
    ambiguous_keys_json = '{"a.b": 1, "a": {"b": 2.5}, "": [], "\\u00e9": 1, "é": null}'
    records = make_records("[" * 200 + "1e5" + "]" * 200, ambiguous_keys_json, "null")
    assert_same_rows(
        profile_schemas(make_df(TOPIC_RECORDS, records)), reference_profile(records)
    )

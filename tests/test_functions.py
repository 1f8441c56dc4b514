"""Tests for column functions."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows
from topicmill.functions import labels, tags, text, time
from topicmill.functions.json import json_value


def assert_column_function(data_type: str, function, expected: dict) -> None:
    assert_same_rows(
        make_df(f"x {data_type}", zip(expected)).select(
            "x", function(F.col("x")).alias("y")
        ),
        expected.items(),
    )


def test_six_decimals_rounds_shortest_repr_half_away_from_zero(spark):
    rng = Random(0)
    numbers = [
        12.0,
        7740977152.0,
        0.0078125,
        -0.0078125,
        5e-7,
        3.2e-8,
        1.5e17,
        2e23,
        -(2.0**60),
        1e300,
        2.0**53,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 16) for _ in range(300)]
    decimal_context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = {
        number: f"{decimal_context.quantize(Decimal(repr(number)), Decimal('1e-6')):f}"
        for number in numbers
    }
    assert_column_function("double", text.six_decimals, {**expected, None: "null"})


def test_non_breaking_spaces_count_as_content(spark):
    assert_column_function(
        "string",
        text.has_content,
        {None: False, "": False, " \t\n\u2003": False, "\xa0": True, " a": True},
    )
    assert_column_function(
        "string",
        text.has_content,
        {"\x85": False, "\x1f": True, "\u2007": True, "\u202f": True},
    )


def test_line_escapes_round_trip(spark):
    texts = ["", "a\r\nb\n", "%0A", "%250D%", "tab\t\u2028"]
    assert_column_function(
        "string",
        lambda x: text.unescape_line(text.escape_line(x)),
        {original: original for original in texts},
    )
    assert_column_function(
        "string",
        text.escape_line,
        {"5%\r\n": "5%25%0D%0A", "plain текст": "plain текст"},
    )


def test_json_value_escapes_only_required_characters(spark):
    raw_text = 'é🙂/\x7f\u2028[]"\\\b\f\n\r\t'
    assert_column_function(
        "string",
        json_value,
        {
            raw_text: json.dumps(raw_text, ensure_ascii=False),
            "\x1f": '"\\u001F"',
            None: None,
        },
    )


def test_schema_ids_are_unsigned_and_require_complete_header(spark):
    assert_column_function(
        "binary",
        tags.tag_id,
        {
            b"\0\x80\0\0\x01": 2**31 + 1,
            b"\0\0\0\0": None,
            b"\1\0\0\0\1": None,
            None: None,
        },
    )
    assert_column_function(
        "binary",
        tags.tag_body,
        {
            b"\0\0\0\0\1": "",
            b"\0\0\0\0\1\xd1\x8f": "я",
            b"\0\0\0\0\1\xed\xa0\x80": None,
        },
    )


def test_timestamps_round_in_utc_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 30)
    late_evening = datetime(2026, 3, 2, 23, 0)
    assert_column_function(
        "timestamp",
        time.utc_date,
        {pre_epoch: date(1969, 12, 31), late_evening: date(2026, 3, 2)},
    )
    assert_column_function(
        "timestamp",
        lambda x: time.floor_time(x, time.HOUR),
        {pre_epoch: datetime(1969, 12, 31, 23), late_evening: late_evening},
    )
    assert_column_function(
        "timestamp",
        lambda x: time.ceil_time(x, time.MINUTE),
        {pre_epoch: datetime(1970, 1, 1), late_evening: late_evening},
    )


def test_label_text_sorts_by_key_and_drops_empty_labels(spark):
    label_maps = [([("a1", "y"), ("b", ""), ("a", "z"), ("c", None)],), ([],)]
    assert_same_rows(
        make_df("label_map map<string,string>", label_maps).select(labels.label_text()),
        [("a=z,a1=y",), ("",)],
    )

"""Test strict JSON decoding. All malformed inputs are synthetic."""

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from topicmill.operators.contracts import Contract, decode_json
from topicmill.plans.inspection import get_plan_text
from topicmill.topics.registry import PRODUCT

ORDER_CONTRACT = Contract(
    "id string, count int, parts array<struct<weight:double>>, notes map<string,string>",
    ("id",),
    True,
)


def collect_verdicts(contract: Contract, texts) -> dict:
    return dict(
        collect_sorted_rows(
            decode_json(make_df("text string", zip(texts)), "text", contract).select(
                "text", "verdict"
            )
        )
    )


def test_malformed_json_is_undecodable():
    malformed = [
        None,
        "",
        " ",
        "{",
        '{"id":"a"} x',
        '{"id":"a"}{}',
        '{"id":"a"},1',
        '{"id":"a"},0]',
        '{"id":"a",}',
    ]
    malformed += [
        "{'id':'a'}",
        "{id:1}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":"a\nb"}',
        '{"id":"\\x"}',
        '/**/{"id":"a"}',
    ]
    assert set(collect_verdicts(ORDER_CONTRACT, malformed).values()) == {"undecodable"}


def test_verdict_reports_first_validation_error():
    expected = {
        " null\r\n": "json_null",
        '[{"id":"a"}]': "wrong_shape",
        '{"ID":"a"}': "missing_required",
        '{"id":null,"other":1}': "missing_required",
        '{"id":1,"other":null}': "extra_member",
        '{"id":1}': "wrong_type",
        '{"id":"a","count":1.0}': "wrong_type",
        '{"id":"a","count":2147483648}': "wrong_type",
        '{"id":"a","parts":[{"weight":"1"}]}': "wrong_type",
        '{"id":"a","id":1}': "wrong_type",
        '{"id":1,"id":""}': "valid",
        '{"\\u0069d":"a","count":-2147483648,"parts":[null,{"weight":1e3,"more":[]}],"notes":{"a":null}}': "valid",
    }
    assert collect_verdicts(ORDER_CONTRACT, expected) == expected


def test_validates_top_level_scalars_and_arrays():
    assert collect_verdicts(Contract("boolean"), ["true", '"true"']) == {
        "true": "valid",
        '"true"': "wrong_shape",
    }
    array_contract = Contract("array<string>", null_elements=False)
    assert collect_verdicts(array_contract, ["[]", "[null]", "[1]"]) == {
        "[]": "valid",
        "[null]": "wrong_type",
        "[1]": "wrong_type",
    }


def test_amounts_round_half_away_from_zero_and_overflow_to_null():
    amounts = {
        "2.005": Decimal("2.01"),
        "-2.005": Decimal("-2.01"),
        "1.5e2": Decimal(150),
        "1e16": None,
        "1e999": None,
    }
    template = '{"product_id":"p","name":"n","price":{"amount":%s,"currency":"X"}}'
    rows = [(amount, template % amount) for amount in amounts]
    decoded_df = decode_json(
        make_df("written string, text string", rows), "text", PRODUCT.contract
    )
    assert_same_rows(
        decoded_df.select("written", "value.price.*"),
        [(*item, "X") for item in amounts.items()],
    )


def test_filters_do_not_reparse_json(spark):
    decoded_df = decode_json(
        spark.range(9).selectExpr("string(id) AS text"), "text", ORDER_CONTRACT
    )
    assert (
        get_plan_text(decoded_df.filter("verdict = 'valid' AND value.count > 0")).count(
            "parseJson"
        )
        == 1
    )


def reference_verdict(value: object) -> str:
    def is_null_or_type(item: object, *types: type) -> bool:
        return item is None or type(item) in types

    if type(value) is not dict:
        return "json_null" if value is None else "wrong_shape"
    if value.get("id") is None:
        return "missing_required"
    if set(value) - {"id", "count", "parts", "notes"}:
        return "extra_member"
    count = value.get("count")
    parts = value.get("parts")
    notes = value.get("notes")
    types_match = (
        is_null_or_type(value["id"], str)
        and (is_null_or_type(count, int) and -(2**31) <= (count or 0) < 2**31)
        and (
            is_null_or_type(notes, dict)
            and all(is_null_or_type(note, str) for note in (notes or {}).values())
        )
        and is_null_or_type(parts, list)
        and all(
            is_null_or_type(part, dict)
            and is_null_or_type((part or {}).get("weight"), int, float)
            for part in parts or []
        )
    )
    return "valid" if types_match else "wrong_type"


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**32), 2**32)
    | st.floats(-9, 9)
    | st.text(max_size=3)
)
FIELD_NAMES = st.sampled_from(["id", "count", "parts", "notes", "weight"])
JSON_VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(FIELD_NAMES, children),
    max_leaves=4,
)
ORDERS = st.dictionaries(FIELD_NAMES, JSON_VALUES, max_size=2).map(
    lambda fields: {"id": "a"} | fields
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(values=st.lists(ORDERS | JSON_VALUES, min_size=20, max_size=40))
def test_verdicts_match_reference_validator(spark, values):
    expected = {json.dumps(value): reference_verdict(value) for value in values}
    assert collect_verdicts(ORDER_CONTRACT, expected) == expected

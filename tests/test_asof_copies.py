"""Test that the as-of join deduplicates redelivered events and shuffles payloads once. All rows are synthetic."""

import re

import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows
from topicmill.operators.changelog import asof_join
from topicmill.settings import SLICE_ROWS

UPDATES = [("a", 10, "early"), ("a", 60, "late")]
EVENTS = [(key, i // 2, i, f"text {i}") for key in ("a", "b", None) for i in range(200)]


def run_asof_join(events: list[tuple]):
    return asof_join(
        make_df("key string, time int, serial int, payload string", events),
        make_df("key string, time int, rule string", UPDATES),
        on=["key"],
        event_order=["time", "serial"],
        update_order=["time"],
        into="in_force",
        drop_copies=True,
    ).select("key", "time", "serial", "payload", "in_force.rule")


def expected_rule_at(key: str | None, time: int) -> str | None:
    return next(
        (
            rule
            for update_key, valid_from, rule in reversed(UPDATES)
            if update_key == key and valid_from <= time
        ),
        None,
    )


@pytest.mark.parametrize("slice_rows", [16, 100_000])
@pytest.mark.parametrize("crowd", [0, 500])
def test_deduplicates_events_and_joins_effective_rule(
    spark, set_conf, slice_rows, crowd
):
    set_conf(SLICE_ROWS.name, slice_rows)
    result = run_asof_join(EVENTS + EVENTS[::3] + EVENTS[::7] + [EVENTS[50]] * crowd)
    assert_same_rows(
        result, [(*event, expected_rule_at(*event[:2])) for event in EVENTS]
    )


@pytest.mark.parametrize("crowd, shuffles", [(3, 1), (5_000, 2)])
def test_adds_deduplication_shuffle_only_for_heavily_duplicated_events(
    spark, set_conf, capsys, crowd, shuffles
):
    set_conf(SLICE_ROWS.name, 1_000)
    run_asof_join(EVENTS + [EVENTS[50]] * crowd).explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == shuffles

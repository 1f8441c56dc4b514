"""Tests for source mixing: hand-computed targets, balanced sampling and inclusion probabilities."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    documents,
    words_of,
)
from topicmill.llm import mixing
from topicmill.llm.mixing import plan_mix, assign_cyclic_weights, materialize_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "\uffff", "a", "B", "", "a"]
    weights = assign_cyclic_weights(
        documents([(1, "", source) for source in sources]), [3, 1, 2]
    )
    assert dict(weights.collect()) == {
        "": 3,
        "B": 1,
        "a": 2,
        "b": 3,
        "\uffff": 1,
        "😀": 2,
        None: 3,
    }


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes = {"small": 10, "middle": 30, "large": 100, None: 50, "unweighted": 10}
    rows = [
        (doc_id, "word", source)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    weights = make_df(
        WEIGHTS_SCHEMA,
        [
            ("small", 3),
            ("middle", 2),
            ("large", 1),
            ("large", 1),
            (None, 1),
            ("wordless", 1),
        ],
    )
    planned = plan_mix(documents([*rows, (0, None, "wordless")]), weights, budget=1.5)
    # Of the 300-word budget, "small" is capped at 20 and "middle" at 60; the others split the remaining 220 by 2:1.
    targets = {
        "small": 20,
        "middle": 60,
        "large": 440 / 3,
        None: 220 / 3,
        "unweighted": 0,
        "wordless": 0,
    }
    assert dict(
        planned.select("source", "target").distinct().collect()
    ) == pytest.approx(targets)
    sampled_counts = dict(materialize_mix(planned).groupBy("source").count().collect())
    assert sampled_counts == {"small": 20, "middle": 60, "large": 147, None: 73}


def test_skewed_source_is_balanced_deterministically_across_multiple_levels(spark):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(3, 1.2)) for _ in range(1_200)]
    rows = [
        (doc_id, "w " * size, "hot" if doc_id % 4 else f"s{doc_id % 3}")
        for doc_id, size in enumerate(sizes)
    ]

    def build_plan(rows: list[tuple]):
        docs = documents(rows)
        return plan_mix(
            docs, assign_cyclic_weights(docs, [1, 5]), budget=0.7, block_documents=120
        )

    planned = build_plan(rows + EDGE_CASE_ROWS)
    by_source = defaultdict(list)
    for row in planned.collect():
        assert (
            row.size == len(words_of(row.text))
            and row.taken == row.copies * row.size
            and 0 <= row.copies <= 2
        )
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows + EDGE_CASE_ROWS)
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    hot_rows = by_source["hot"]
    assert sum(row.taken for row in hot_rows) == pytest.approx(
        hot_rows[0].target, rel=0.002
    )
    assert sum(row.copies for row in hot_rows) == pytest.approx(
        len(hot_rows) * hot_rows[0].target / hot_rows[0].source_size, abs=6
    )
    assert_preserves_other_columns(planned, "size")
    columns = ["doc_id", "size", "copies"]
    assert_same_rows(
        build_plan((rows + EDGE_CASE_ROWS)[::-1]).select(columns),
        planned.select(columns),
    )


@pytest.mark.parametrize("doc_id", [-1, None])
def test_source_of_identical_rows_meets_its_target(spark, doc_id):
    rows = [(i, "one two", "plain") for i in range(400)] + [
        (doc_id, "one two", "hot")
    ] * 200
    planned = plan_mix(
        documents(rows),
        make_df(WEIGHTS_SCHEMA, [("plain", 2), ("hot", 1)]),
        budget=1.5,
        block_documents=48,
    )
    assert planned.count() == len(rows)
    assert dict(planned.groupBy("source").sum("taken").collect()) == {
        "plain": 1_200,
        "hot": 600,
    }


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    word_counts = np.arange(40.0)[::-1] ** 2
    trials = []
    for seed in range(1_500):
        probabilities = np.full(len(word_counts), 0.3)
        undecided = mixing._run_flight_phase(
            probabilities, word_counts, np.random.default_rng(seed)
        )
        assert len(undecided) <= mixing.LANDING_PHASE_DOCUMENTS
        trials.append(probabilities)
    assert np.dot(trials, word_counts) == pytest.approx(0.3 * sum(word_counts))
    assert np.sum(trials, axis=1) == pytest.approx(0.3 * len(word_counts))
    assert np.mean(trials, axis=0) == pytest.approx(0.3, abs=0.045)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents([]), assign_cyclic_weights(documents([]), [1]))
        .select("taken")
        .collect()
        == []
    )

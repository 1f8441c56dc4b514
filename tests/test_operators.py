"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from topicmill.operators import graph, matching, ordered
from topicmill.operators.changelog import asof_join, latest_per_key
from topicmill.operators.evaluation import accuracy, area_under_roc
from topicmill.operators.ranking import draw, sample_per_group
from topicmill.settings import SLICE_ROWS

KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b", ""]


@pytest.fixture(params=[1, 7, 10**9], ids=["every row cut", "some cuts", "no cuts"])
def any_slicing(request, set_conf):
    set_conf(SLICE_ROWS.name, request.param)


@pytest.mark.parametrize(
    "sliced, aggregate, bounds",
    [
        (ordered.with_latest, "last(v, true)", "UNBOUNDED PRECEDING AND CURRENT ROW"),
        (ordered.with_previous, "last(v, true)", "UNBOUNDED PRECEDING AND 1 PRECEDING"),
        (ordered.with_next, "first(v, true)", "1 FOLLOWING AND UNBOUNDED FOLLOWING"),
        (ordered.with_running_sum, "sum(v)", "UNBOUNDED PRECEDING AND CURRENT ROW"),
    ],
)
def test_sliced_windows_match_native_window_functions(
    any_slicing, sliced, aggregate, bounds
):
    rng = Random(1)
    rows = [(rng.choice(KEYS), t, rng.choice([None, None, t])) for t in range(200)]
    df = make_df("k string, t int, v int", rows)
    expected_df = df.selectExpr(
        "*", f"{aggregate} OVER (PARTITION BY k ORDER BY t ROWS BETWEEN {bounds})"
    )
    assert_same_rows(sliced(df, ["k"], ["t"], F.col("v"), "result"), expected_df)


def test_asof_join_matches_latest_update_at_or_before_each_event(any_slicing):
    rng = Random(2)
    events = [(rng.choice(KEYS), rng.randrange(12), n) for n in range(200)]
    updates = [
        (rng.choice(KEYS), rng.randrange(2, 12), n, rng.choice([None, n]))
        for n in range(30)
    ]

    def get_update_as_of(key: str | None, time: int) -> tuple:
        candidates = [
            update[1:]
            for update in updates
            if key is not None and update[0] == key and update[1] <= time
        ]
        return max(candidates, default=(None,) * 3)

    joined_df = asof_join(
        make_df("k string, t int, id int", events),
        make_df("k string, since int, n int, v int", updates),
        on=["k"],
        event_order=["t", "id"],
        update_order=["since", "n"],
        into="rule",
    )
    assert_same_rows(
        joined_df.select("id", "rule.*"),
        [(n, *get_update_as_of(key, time)) for key, time, n in events],
    )


def test_latest_per_key_preserves_null_in_latest_record(spark):
    updates_df = make_df(
        "k string, t int, v string", [("a", 2, None), ("a", 1, "old"), (None, 1, "x")]
    )
    assert_same_rows(
        latest_per_key(updates_df, ["k"], ["t"], n=F.count("*")),
        [("a", 2, None, 2), (None, 1, "x", 1)],
    )


def test_string_matching_equals_pairwise_comparison(spark):
    rng = Random(3)

    def make_random_strings(count: int, length_limit: int) -> list[str]:
        return sorted(
            {
                "".join(rng.choices("a.🙂", k=rng.randrange(length_limit)))
                for _ in range(count)
            }
        )

    names = make_random_strings(60, 9)
    words = make_random_strings(40, 5)
    names_df = make_df("name string", zip([*names, None]))
    terms_df = make_df("term string", zip(words))
    assert_same_rows(
        matching.prefix_join(names_df, "name", terms_df),
        [(w, n) for w in words for n in names if n.startswith(w)],
    )
    assert_same_rows(
        matching.prefix_join_after_marker(names_df, "name", "..", terms_df),
        [(w, n) for w in words for n in names if f"..{w}" in n],
    )
    match_counts_df = matching.aggregate_substring_matches(
        names_df, "name", terms_df, hits=F.count("*")
    )
    assert_same_rows(match_counts_df, [(w, sum(w in n for n in names)) for w in words])


def test_connected_components_of_long_chain_star_and_pairs(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", 5)
    chain = [f"c{n}" for n in range(300)]
    star = [f"s{n}" for n in range(100)]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star[1:]],
        ("", "🙂"),
        ("\0a", "\0b"),
    ]
    labelled_df = graph.connected_components(
        make_df("a string, b string", Random(4).sample(edges, len(edges)))
    )
    components_df = (
        labelled_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        components_df,
        [(sorted(chain),), (sorted(star),), (["", "🙂"],), (["\0a", "\0b"],)],
    )


def test_hop_count_is_unbounded_and_treats_null_as_a_group(spark):
    groups = [None, *map(str, range(30))]
    chain_rows = [
        (f"n{n}", group, n == 0)
        for n, pair in enumerate(pairwise(groups))
        for group in pair
    ]
    extra_rows = [("beside", None, False), ("apart", "", False)]
    memberships_df = make_df(
        "node string, group string, is_seed boolean", chain_rows + extra_rows
    )
    assert_same_rows(
        graph.compute_hops_from_seeds(memberships_df),
        [("beside", 1), *[(f"n{n}", n) for n in range(30)]],
    )


def test_sampling_depends_on_seed_and_not_row_order(spark):
    names_df = make_df("name string", [(f"n{n}",) for n in range(50)])
    sampled = collect_sorted_rows(draw(names_df, "name", 3, seed=1))
    assert [rank for rank, _ in sampled] == [1, 2, 3] and len(
        {name for _, name in sampled}
    ) == 3
    assert (
        sampled
        == collect_sorted_rows(draw(names_df.repartition(5), "name", 3, seed=1))
        != collect_sorted_rows(draw(names_df, "name", 3, seed=2))
    )
    assert draw(names_df.limit(2), "name", 3, seed=1).count() == 2


def test_sample_per_group_is_approximately_uniform(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS lot", "string(id % 10) AS name")
    sample_counts = Counter(
        name
        for _, name, _ in collect_sorted_rows(
            sample_per_group(df, "lot", "name", 3, seed=0)
        )
    )
    assert len(sample_counts) == 10 and all(
        520 < count < 680 for count in sample_counts.values()
    )


def test_roc_auc_and_accuracy(spark):
    scores_df = make_df(
        "label boolean, score double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 1.0)],
    )
    assert_same_rows(area_under_roc(scores_df, "label", "score"), [(2, 3, 3.5 / 6)])
    assert_same_rows(
        area_under_roc(scores_df.filter("label"), "label", "score"), [(2, 0, None)]
    )
    predictions_df = make_df(
        "label string, guess string", [("a", "a"), ("b", None), (None, "a")]
    )
    assert_same_rows(accuracy(predictions_df, "label", "guess"), [(2, 0.5)])

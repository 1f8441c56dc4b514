"""Test query plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from topicmill.cli import discover_public_functions
from topicmill.operators import ordered
from topicmill.operators.changelog import asof_join
from topicmill.operators.contracts import Contract, decode_json
from topicmill.operators.joins import join_groups
from topicmill.operators.matching import prefix_join
from topicmill.plans.inspection import (
    find_plan_risks,
    get_plan_text,
    get_pushed_filters,
    count_shuffles,
)
from topicmill.session import cached_in_parts, materialize
from topicmill.settings import SLICE_ROWS
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.streaming.jobs import TopicJob
from topicmill.streaming.redelivery import OffsetTracker

QUERIES = discover_public_functions("queries")

SHUFFLE_BUDGETS = {
    "latest_recommendation": 0,
    "censor_words": 1,
    "schema_tagged_decode": 1,
    "metric_allow_deny": 1,
    "user_statistics": 2,
    "metric_instant": 2,
    "counter_rate": 2,
    "blocked_messages": 2,
}


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_shuffle_count_matches_budget(spark, small_data, name):
    assert count_shuffles(QUERIES[name](spark, small_data)) == SHUFFLE_BUDGETS[name]


@pytest.mark.parametrize(
    "name, condition",
    [
        ("metric_ratio", "In(metric_name"),
        ("alert_states", "EqualTo(metric_name,up)"),
        ("metric_bundle_explode", "EqualTo(topic,metrics)"),
        ("user_snapshot_diff", "GreaterThan(lsn"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, name, condition):
    assert any(
        condition in filters
        for filters in get_pushed_filters(QUERIES[name](spark, small_data))
    )


def test_hot_key_sampling_prunes_message_payloads(spark, small_data, monkeypatch):
    sampled_dfs = []
    monkeypatch.setattr(
        ordered,
        "_sample_cuts",
        lambda df, keys, order: sampled_dfs.append(df.select(*keys, *order)),
    )
    QUERIES["blocked_messages"](spark, small_data)
    assert "log_time:timestamp,recipient:string>" in get_plan_text(sampled_dfs[0])


def test_asof_join_splits_hot_key_with_identical_timestamps_across_partitions(
    spark, set_conf
):
    set_conf(SLICE_ROWS.name, 500)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = spark.range(60_000).selectExpr("'hot' AS k", "5 AS t", "id")
    updates_df = make_df("k string, since int", [("hot", 5)])
    joined_df = asof_join(
        events_df,
        updates_df,
        on=["k"],
        event_order=["t", "id"],
        update_order=["since"],
        into="rule",
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("rule"))
        .collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_join_to_aggregate_supports_aqe_skew_join(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) AS k"
    )
    joined_df = join_groups(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert len(joined_df.toArrow()) == 100_000
    assert "skew=true" in get_plan_text(joined_df)


def test_redelivery_check_scans_only_nearby_offsets_and_only_on_overlap(
    spark, tmp_path
):
    tracker = OffsetTracker(spark, str(tmp_path))
    schema = "topic string, log_partition int, log_offset bigint"
    tracker.remember(make_df(schema, [("a", 0, offset) for offset in range(100)]), 0)
    unseen_df = tracker.unseen(make_df(schema, [("a", 0, 99), ("a", 0, 100)]), 1)
    assert "GreaterThanOrEqual(log_offset,99)" in get_pushed_filters(unseen_df)[0]
    assert unseen_df.count() == 1
    assert (
        get_pushed_filters(
            tracker.unseen(make_df(schema, [("a", 0, 100), ("a", 1, 5)]), 1)
        )
        == []
    )


def test_cached_partition_size_stays_bounded_as_topic_batch_grows(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.shuffle.partitions", 2)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    set_conf("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    batch_partition_sizes, batch_confs = [], []

    def get_aqe_conf(session) -> list[str | None]:
        names = (
            "advisoryPartitionSizeInBytes",
            "coalescePartitions.initialPartitionNum",
        )
        return [session.conf.get(f"spark.sql.adaptive.{name}", None) for name in names]

    class PartitionSizeRecorder(TopicJob):
        def process_new(self, records, batch_id):
            batch_partition_sizes.append(
                [
                    row["count"]
                    for row in records.groupBy(F.spark_partition_id()).count().collect()
                ]
            )
            batch_confs.append(get_aqe_conf(records.sparkSession))

    # Use a synthetic 1 KB payload that does not compress. The second batch partially overlaps the first.
    payload_expr = "binary(array_join(transform(sequence(0, 7), n -> sha2(string(id * 8 + n), 512)), ''))"
    input_dir = str(tmp_path / "in")
    for offsets_df in (spark.range(24_000), spark.range(20_000, 96_000)):
        records = offsets_df.selectExpr(
            "id", "0", "timestamp_seconds(id)", "'a'", "binary('key')", payload_expr
        )
        records.toDF(*TOPIC_RECORDS.columns).write.mode("append").parquet(input_dir)
        PartitionSizeRecorder(spark, str(tmp_path / "out")).run(
            TOPIC_RECORDS.read_stream(spark, input_dir)
        )

    assert [sum(sizes) for sizes in batch_partition_sizes] == [24_000, 72_000]
    assert max(map(max, batch_partition_sizes)) < 20_000
    assert [*batch_confs, get_aqe_conf(spark)] == [["128m", None]] * 3


@pytest.mark.parametrize(("may_merge", "partitions"), [("true", 1), ("false", 3)])
def test_small_batch_is_cached_within_shuffle_partition_count(
    spark, set_conf, may_merge, partitions
):
    set_conf("spark.sql.shuffle.partitions", 3)
    set_conf("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", may_merge)
    with cached_in_parts(
        spark.range(0, 600, 1, 2).selectExpr("id % 300 AS k").distinct()
    ) as cached_df:
        partition_sizes = [
            row["count"]
            for row in cached_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (len(partition_sizes), sum(partition_sizes)) == (partitions, 300)


def test_cross_join_is_reported_as_plan_risk(spark):
    assert find_plan_risks(
        spark.sql("SELECT * FROM range(2) a JOIN range(2) b ON a.id < b.id")
    )


def test_prefix_join_excludes_documents_from_prefix_shuffle(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    catalog_df = materialize(
        make_df("name string, document string", [("Lamp", "{}")] * 2)
    )
    matches_df = prefix_join(
        catalog_df, "name", make_df("term string", zip(["", "La", "x"]))
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)$", get_plan_text(matches_df), re.MULTILINE
    )
    assert not any(
        "document" in columns and "term" in columns for columns in exchange_inputs
    )
    assert matches_df.count() == 4


def test_decode_json_leaves_session_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    decoded_df = decode_json(
        make_df("text string", [('{"a": 1, "a": 2}',)]), "text", Contract("a int")
    )
    assert (decoded_df.first().value.a, spark.conf.getAll) == (2, original_conf)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

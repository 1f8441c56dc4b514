"""Tests for metric bundles, time series, dashboards and alerts. All bundles and samples are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta

from tests.builders import at, deliver, make_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from topicmill.crosscheck import crosscheck_sql
from topicmill.monitoring import alerts, bundles, capacity, dashboards, queries, series
from topicmill.monitoring.alerting import AlertWatch
from topicmill.plans.inspection import get_plan_text
from topicmill.sources.inputs import METRIC_SAMPLES, TOPIC_RECORDS


def make_health_sample(instance: str, minute: float, value: float) -> tuple:
    return (
        "up",
        [("job", "broker"), ("instance", instance)],
        at(minutes=minute),
        float(value),
    )


def make_bundle_record(offset: int, text: str) -> tuple:
    return offset, 0, at(), "metrics", None, text.encode()


def test_later_bundle_upserts_metrics_by_name(spark, tmp_path):
    def make_bundle_json(**values: int) -> str:
        entries = [
            {"Type": "gauge", "Name": name, "Description": "Bytes", "Value": n}
            for name, n in values.items()
        ]
        return json.dumps(dict(enumerate(entries)))

    for offset, text in enumerate(
        [make_bundle_json(Used=24293912, Free=7740977152), make_bundle_json(Used=12)]
    ):
        input_dir = deliver(
            tmp_path / "inbox", TOPIC_RECORDS, [make_bundle_record(offset, text)]
        )
        job = bundles.MetricsExposition(spark, str(tmp_path / "out"), comment="Site 1")
        job.run(TOPIC_RECORDS.read_stream(spark, input_dir))
    page = "".join(
        file.read_text()
        for file in sorted((tmp_path / "out/page/batch=1").glob("part-*"))
    )
    assert page.splitlines() == [
        "# Site 1",
        *["# HELP Free Bytes", "# TYPE Free gauge", "Free 7740977152.000000"],
        *["# HELP Used Bytes", "# TYPE Used gauge", "Used 12.000000"],
    ]


def test_bundle_entries_preserve_position_and_keep_last_duplicate_key(spark):
    text = '{"z": {"Name": "first"}, "k": 7, "a": null, "k": {"Value": "old", "Name": "last", "Value": 1e2}}'
    entries_df = bundles.explode_bundle_entries(
        bundles.validate_bundles(make_df(TOPIC_RECORDS, [make_bundle_record(0, text)]))
    )
    expected = [(1, "first", None), (4, "last", 100.0)]
    assert_same_rows(
        entries_df.select("entry_no", "metric_name", "metric_value"), expected
    )


def test_invalid_entry_quarantines_entire_bundle(spark, tmp_path):
    invalid_record = make_bundle_record(
        0, '{"a": {"Name": "fine"}, "b": {"Value": "n/a"}}'
    )
    assert bundles.flatten_bundles(
        make_df(TOPIC_RECORDS, [invalid_record, invalid_record]), str(tmp_path)
    ).isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("batch"),
        [(*invalid_record, "wrong_type")],
    )


def test_counter_decrease_is_treated_as_reset(spark):
    samples_df = make_df(
        METRIC_SAMPLES,
        [("n_total", [], at(15 * n), float(v)) for n, v in enumerate([0, 30, 60, 15])],
    )
    rates = {
        row[2]: row[3:]
        for row in collect_sorted_rows(series.compute_counter_rates(samples_df))
    }
    assert (rates[at(45)], rates[at(60)]) == ((4, 75.0, 75 / 45), (3, 45.0, 1.5))
    assert (min(rates), max(rates)) == (at(15), at(75))


def test_resample_lookback_window_excludes_start_and_includes_end(spark):
    samples_df = make_df(
        METRIC_SAMPLES, [make_health_sample("a", 0, 1), make_health_sample("a", 11, 2)]
    )
    readings_df = series.resample_readings(
        samples_df, step=timedelta(minutes=2), lookback=timedelta(minutes=4)
    )
    assert_same_rows(
        readings_df.select("tick", "reading"),
        [(at(0), 1.0), (at(120), 1.0), (at(720), 2.0), (at(840), 2.0)],
    )


def test_alert_transitions_from_pending_to_firing_to_resolved(spark, tmp_path):
    states_df = alerts.replay(
        make_df(
            METRIC_SAMPLES,
            [
                make_health_sample("a", n, up)
                for n, up in enumerate([1, 0, 0, 0, 1, 0, 1])
            ],
        )
    )
    state_sequence = [
        state
        for _, state in collect_sorted_rows(states_df.select("tick", "alert_state"))
    ]
    assert state_sequence == [
        "Normal",
        "Pending",
        "Firing",
        "Firing",
        "Normal",
        "Pending",
        "Normal",
    ]
    assert_same_rows(
        alerts.write_digests(states_df, str(tmp_path)),
        [(at(120), 1, 0, 1), (at(240), 0, 1, 0)],
    )
    instances_df = spark.read.parquet(str(tmp_path / "instances")).select(
        "tick", "notice", "instance"
    )
    assert_same_rows(
        instances_df, [(at(120), "FIRING", "a"), (at(240), "RESOLVED", "a")]
    )


def test_monitor_fires_on_missing_data_and_retracts_alerts_invalidated_by_late_samples(
    spark, tmp_path
):
    def run_monitor(*samples: tuple) -> AlertWatch:
        input_dir = deliver(tmp_path / "inbox", METRIC_SAMPLES, samples)
        return AlertWatch(spark, str(tmp_path / "out")).run(
            METRIC_SAMPLES.read_stream(spark, input_dir)
        )

    assert (
        run_monitor(make_health_sample("a", 0, 1), make_health_sample("b", 0, 1))
        .notices()
        .isEmpty()
    )
    job = run_monitor(("cpu_load", [], at(minutes=60), 1.0))
    assert_same_rows(
        job.notices().drop("labels"),
        [(at(360), "a", "FIRING"), (at(360), "b", "FIRING")],
    )
    job = run_monitor(
        make_health_sample("a", 62, 1),
        *[make_health_sample("b", minute, 1) for minute in range(1, 62)],
    )
    assert_same_rows(
        job.notices().drop("labels"),
        [(at(360), "a", "FIRING"), (at(minutes=62), "a", "RESOLVED")],
    )
    assert_same_rows(
        job.notice_table.changed_in(2).select("instance", "notice"),
        [("a", "RESOLVED"), ("b", None)],
    )
    assert_same_rows(
        job.states.read().select("instance", "alert_state"),
        [("a", "Normal"), ("b", "Normal")],
    )


def test_monitor_matches_batch_replay_for_in_order_samples(spark, tmp_path, odd_data):
    rule = replace(
        alerts.SERVICE_DOWN_RULE,
        interval=timedelta(seconds=40),
        hold=timedelta(seconds=150),
    )
    samples_df = METRIC_SAMPLES.load(spark, odd_data)
    sorted_samples = samples_df.orderBy("sampled_at").toArrow()
    batch_size = len(sorted_samples) // 4 + 1
    for start in range(0, len(sorted_samples), batch_size):
        input_dir = deliver(
            tmp_path / "inbox", METRIC_SAMPLES, sorted_samples.slice(start, batch_size)
        )
    job = AlertWatch(spark, str(tmp_path / "out"), rule).run(
        METRIC_SAMPLES.read_stream(spark, input_dir, batch_limit=1)
    )
    replayed_df = alerts.replay(samples_df, rule).filter("notice IS NOT NULL")
    assert_same_rows(job.notices(), replayed_df.select(job.notices().columns))


def test_republishing_dashboard_overwrites_previous_values(spark, tmp_path):
    def publish(env: str):
        samples_df = make_df(
            METRIC_SAMPLES, [("replication_max_lag", [("env", env)], at(), 1.0)]
        )
        return dashboards.publish(dashboards.replication(samples_df), str(tmp_path))

    publish("old")
    long_label = "new/é" * 100
    assert_same_rows(publish(long_label).select("env").distinct(), [(long_label,)])
    cluster_df = dashboards.read_cluster_dashboard(spark, str(tmp_path), long_label)
    assert cluster_df.count() == 5 and "PartitionFilters" in get_plan_text(cluster_df)


def test_approx_lag_percentiles_stay_within_rank_error(spark):
    samples_df = spark.range(1, 50_001).selectExpr(
        "'consumer_records_lag' AS metric_name",
        "map('topic', 't') AS label_map",
        "timestamp_seconds(id) AS sampled_at",
        "explode(array(double(id), -1, double('NaN'))) AS sample_value",
    )
    ((topic, count, max_lag, *estimates),) = collect_sorted_rows(
        capacity.estimate_lag_percentiles(samples_df)
    )
    assert (topic, count, max_lag) == ("t", 50_000, 50_000)
    assert all(
        abs(estimate - exact) <= 50
        for estimate, exact in zip(estimates, [25_000, 37_500, 49_500], strict=True)
    )


def test_lag_percentiles_are_exact_for_small_input(spark, odd_data):
    percentile_exprs = ", ".join(
        f"quantile_disc(sample_value, 0.{rank}) AS lag_p{rank}" for rank in (50, 75, 99)
    )
    exact_sql = f"""SELECT topic, count(*) AS sample_count, max(sample_value) AS max_lag, {percentile_exprs}
                FROM ({crosscheck_sql("finite_samples")}) WHERE metric_name = 'consumer_records_lag' GROUP BY topic"""
    assert_matches_sql(
        queries.consumer_lag_percentiles_approx(spark, odd_data),
        connect_duckdb(odd_data),
        exact_sql,
    )

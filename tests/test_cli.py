"""Test each job through the CLI."""

import shlex

import pytest

from tests.builders import at, deliver, product, make_tagged_payload
from tests.compare import connect_duckdb
from topicmill import cli
from topicmill.crosscheck import crosscheck_sql
from topicmill.sources.inputs import SEARCH_REQUESTS, TOPIC_RECORDS

BLOCK_LIST_ARGS = "--block-lists {data}/block_list_updates.parquet"
MODERATION_RULE_ARGS = BLOCK_LIST_ARGS + " --words {data}/blocked_word_updates.parquet"
MESSAGE_ARGS = "--messages {data}/direct_messages.parquet"
LINE_ARGS = "--lines {data}/chat_lines.parquet"
RECORD_ARGS = "--records {data}/topic_records.parquet"
FILE_ARGS = "--files {data}/product_files.parquet"
BAN_ARGS = "--bans {data}/ban_commands.parquet"
READING_ARGS = (
    "--readings {data}/bean_readings.parquet --rules {data}/exporter_rules.parquet"
)
SAMPLE_ARGS = "--samples {data}/metric_samples.parquet"

# Each case lists the commands to run and the output subdirectory that must contain rows afterwards.
CLI_CASES = [
    (
        [f"moderate {MESSAGE_ARGS} {MODERATION_RULE_ARGS} --output {{out}} --mask '#'"],
        "delivered",
    ),
    (
        [f"moderate-on-arrival {MESSAGE_ARGS} {MODERATION_RULE_ARGS} --output {{out}}"],
        "delivered",
    ),
    (
        [
            f"backfill-moderation {MESSAGE_ARGS} {MODERATION_RULE_ARGS} --output {{out}} --first-day 2026-03-14"
        ],
        "messages",
    ),
    ([f"audit-moderation {MESSAGE_ARGS} {MODERATION_RULE_ARGS} --removed {{out}}"], ""),
    ([f"republish-messages {MESSAGE_ARGS} --output {{out}}"], ""),
    (
        ["keep-block-lists --updates {data}/block_list_updates.parquet --output {out}"],
        "lists/changes",
    ),
    (
        [
            "keep-dictionary --updates {data}/blocked_word_updates.parquet --output {out}"
        ],
        "words/changes",
    ),
    (
        [
            f"train-message-model {MESSAGE_ARGS} {BLOCK_LIST_ARGS} --output {{out}} --test-from 2026-03-12",
            f"score-messages {MESSAGE_ARGS} --model {{out}}/model --output {{out}}/scores",
        ],
        "scores",
    ),
    ([f"estimated-chat-statistics {LINE_ARGS} --output {{out}}"], "senders/changes"),
    ([f"hourly-chat-activity {LINE_ARGS} --output {{out}}"], "hours/changes"),
    ([f"sender-feed {LINE_ARGS} --output {{out}} --batch-limit 1"], "senders/changes"),
    ([f"top-senders {LINE_ARGS} --output {{out}}"], "rankings/changes"),
    ([f"summarize-loads {LINE_ARGS} --summaries {{out}}"], "changes"),
    (["load-products --table {data}/product_files.parquet --output {out}"], "products"),
    (["publish-bans --commands {data}/ban_commands.parquet --output {out}"], ""),
    ([f"audit-products {FILE_ARGS} {BAN_ARGS} --removed {{out}}"], ""),
    (
        [f"keep-product-table {FILE_ARGS} {BAN_ARGS} --output {{out}}"],
        "products/changes",
    ),
    ([f"keep-candidates {RECORD_ARGS} --output {{out}}"], "listings/changes"),
    (
        [
            f"run-marketplace {FILE_ARGS} {BAN_ARGS} --requests {{data}}/search_requests.parquet --output {{out}} --picks 2"
        ],
        "analytics/recommendations",
    ),
    (
        [
            f"train-category-model {FILE_ARGS} --output {{out}}",
            f"predict-categories {FILE_ARGS} --model {{out}}/model --output {{out}}/proposals",
        ],
        "proposals",
    ),
    (
        [f"scan-topics {RECORD_ARGS} --output {{out}} --topics metrics"],
        "partitions/changes",
    ),
    ([f"validate-records {RECORD_ARGS} --output {{out}}"], "batch=0/outcome=rejected"),
    ([f"archive-users {RECORD_ARGS} --archive {{out}}"], "users"),
    (
        [
            "compact-archive --source {data}/topic_records.parquet --archive {out}",
            "list-superseded --table {out}",
        ],
        "_compacted/batch=0",
    ),
    (
        [
            "publish --source {data}/topic_records.parquet --target {out}/broker --state {out}/state"
        ],
        "broker",
    ),
    ([f"profile-topics {RECORD_ARGS} --output {{out}}"], ""),
    (
        [
            "capture-changes --feed {data}/user_changes.parquet --output {out} --topic-prefix db."
        ],
        "records",
    ),
    (
        ["replicate-users --feed {data}/user_changes.parquet --table {out}"],
        "users/changes",
    ),
    (["write-user-history --feed {data}/user_changes.parquet --output {out}"], ""),
    ([f"expose-metrics {RECORD_ARGS} --output {{out}}"], "latest/changes"),
    (
        [
            f"export-metrics {READING_ARGS} --output {{out}}",
            "roll-up-metrics --samples {out}/samples --output {out}/rollup",
        ],
        "rollup/hours/changes",
    ),
    (
        [f"build-dashboards {SAMPLE_ARGS} --output {{out}} --names disk_usage"],
        "disk_usage",
    ),
    (
        [
            f"watch-brokers {SAMPLE_ARGS} --output {{out}} --interval-seconds 30 --hold-seconds 0"
        ],
        "states",
    ),
    ([f"write-alert-digests {SAMPLE_ARGS} --output {{out}}"], "digests"),
    (["query --name top_users --data-dir {data} --output {out} --explain"], ""),
]

# Reference SQL that determines the expected output row count, keyed by the last command of a case.
OUTPUT_SQL = {
    "moderate": crosscheck_sql("chat_moderation_stream"),
    "moderate-on-arrival": crosscheck_sql("chat_moderation_stream"),
    "republish-messages": crosscheck_sql("message_encode"),
    "estimated-chat-statistics": crosscheck_sql("user_statistics"),
    "hourly-chat-activity": crosscheck_sql("chat_hourly_activity_stream"),
    "sender-feed": crosscheck_sql("user_statistics_change_feed"),
    "top-senders": crosscheck_sql("top_users_by_batch"),
    "load-products": crosscheck_sql("file_products"),
    "publish-bans": crosscheck_sql("ban_changelog"),
    "keep-product-table": crosscheck_sql("catalog_upsert"),
    "predict-categories": crosscheck_sql("file_products"),
    "archive-users": crosscheck_sql("user_record_archive"),
    "list-superseded": "FROM topic_records",
    "publish": "SELECT DISTINCT * FROM topic_records",
    "capture-changes": crosscheck_sql("user_change_capture"),
    "write-user-history": crosscheck_sql("user_history"),
    "expose-metrics": crosscheck_sql("metrics_exposition"),
    "build-dashboards": crosscheck_sql("dashboard_disk_usage"),
    "write-alert-digests": crosscheck_sql("alert_digests"),
    "query": crosscheck_sql("top_users"),
}


@pytest.fixture
def run(spark, tmp_path, small_data, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(command: str) -> str:
        cli.main(
            [
                argument.format(data=small_data, out=tmp_path)
                for argument in shlex.split(command)
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "lines, folder", CLI_CASES, ids=[lines[0].split()[0] for lines, _ in CLI_CASES]
)
def test_command_writes_output(spark, run, tmp_path, small_data, lines, folder):
    for command in lines:
        run(command)
    row_count = spark.read.parquet(str(tmp_path / folder)).count()
    assert row_count > 0
    if reference_sql := OUTPUT_SQL.get(lines[-1].split()[0]):
        assert row_count == len(connect_duckdb(small_data).sql(reference_sql))


def test_commands_accept_user_defined_schemas(spark, run, tmp_path):
    records = [
        ("chat", b"bob", b'{"from": "ann"}'),
        ("db.t", b"1", b'{"op": "c"}'),
        ("typed", None, make_tagged_payload(9, "[1]")),
    ]
    deliver(
        tmp_path / "in", TOPIC_RECORDS, [(0, 0, at(), *record) for record in records]
    )
    (tmp_path / "tables.json").write_text(
        '[{"name": "t", "topic": "db.t", "key": ["id"], "row_type": "id int"}]'
    )
    (tmp_path / "typed.json").write_text('{"items": {"type": "string"}}')

    layout_args = "--members '`from` string' --sender from --recipient ''"
    run(
        f"topic-statistics --source {{out}}/in --topic chat --output {{out}}/chat {layout_args}"
    )
    query = "'SELECT * FROM top WHERE recipient_count = 1'"
    assert "ann|" in run(f"ask-chat-statistics --statistics {{out}}/chat --sql {query}")
    run(
        "unwrap-changes --records {out}/in --tables {out}/tables.json --output {out}/flat"
    )
    assert (
        spark.read.parquet(str(tmp_path / "flat/tables/t")).first().payload
        == b'{"id":null,"__deleted":false}'
    )
    assert "/0|" in run(
        "enforce-schemas --records {out}/in --documents typed={out}/typed.json --output {out}/split"
    )


def test_missing_model_path_raises_file_not_found(run):
    with pytest.raises(FileNotFoundError):
        run(
            f"score-messages {MESSAGE_ARGS} --model {{out}}/typo --output {{out}}/scores"
        )


def test_ingested_events_can_be_queried_and_polled_by_table_name(spark, run, tmp_path):
    run(f"ingest-chat {LINE_ARGS} --output {{out}}/typed --table typed_events")
    run(f"chat-statistics {LINE_ARGS} --output {{out}}/statistics")
    run("poll-tables --source default --allow typed_events --output {out}/polls")
    event_count = spark.sql("SELECT count(*) FROM typed_events").first()[0]
    assert f"{event_count}|" in run(
        "ask-chat-statistics --statistics {out}/statistics --sql 'SELECT * FROM totals'"
    )
    assert spark.read.parquet(str(tmp_path / "polls")).count() == event_count > 0


def test_marketplace_pipeline_end_to_end(spark, run, tmp_path):
    shop_dir = tmp_path / "shop"
    shop_dir.mkdir()
    product_categories = {
        "Watch": "tech",
        "Phone": "tech",
        "Pan": "home",
        "Pot 1": "home",
        "Pot 2": "home",
        "Tablet": "tech",
    }
    for i, (name, category) in enumerate(product_categories.items(), 1):
        (shop_dir / f"{i}.json").write_text(product(name, category))

    run("load-products --paths {out}/shop/1.json --output {out}/loaded")
    run("ban --commands {out}/bans --ban-names Watch")
    run("load-products --paths {out}/shop/1.json --output {out}/loaded")
    run("ban --commands {out}/bans --unban-names Watch")
    run("load-products --paths {out}/shop --output {out}/loaded")
    run("publish-bans --commands {out}/bans --output {out}/ban-topic")
    run(
        "filter-products --from-topics --products {out}/loaded/products --bans {out}/ban-topic --output {out}/filtered"
    )
    run("export-catalog --records {out}/filtered/published --catalog {out}/catalog")
    assert spark.read.text(str(tmp_path / "catalog/lines")).count() == 7

    deliver(tmp_path / "asked", SEARCH_REQUESTS, [(1, at(), "Watch")])
    run(
        "search --catalog {out}/catalog --requests {out}/asked --results {out}/found --request-log {out}/requests"
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == 2
    assert (
        run(
            """search-text --lines {out}/catalog/lines --marker '"name": "' --terms Pot"""
        ).count("| Pot|")
        == 2
    )

    run("mirror --source {out}/filtered/published {out}/requests --target {out}/mirror")
    run("archive-marketplace --records {out}/mirror/records --archive {out}/archive")
    run("recommend --archive {out}/archive --output {out}/lists --seed 5")
    stdout = run("serve-recommendation --records {out}/lists")
    assert {name for name in product_categories if name in stdout} == {
        "Watch",
        "Phone",
        "Tablet",
    }

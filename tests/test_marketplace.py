"""Tests for the marketplace pipelines. All products and searches are synthetic."""

import json
from collections import Counter
from random import Random

from tests.builders import at, deliver, make_df, product, make_tagged_payload
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from topicmill.crosscheck import crosscheck_sql
from topicmill.marketplace import (
    bans,
    categories,
    publishing,
    queries,
    recommendations,
    search,
)
from topicmill.marketplace.products import (
    ProductIngest,
    to_product_files,
    get_valid_products,
)
from topicmill.marketplace.refresh import CandidateRefresh
from topicmill.operators.evaluation import accuracy
from topicmill.plans.marketplace_flow import MarketplaceFlow
from topicmill.sources.inputs import (
    BAN_COMMANDS,
    PRODUCT_FILES,
    SEARCH_REQUESTS,
    TOPIC_RECORDS,
)
from topicmill.topics.archive import FilePerRecordArchive


def files(*texts: str | None, first_id: int = 0) -> list[tuple]:
    return [
        (file_id, f"shop/{file_id}.json", at(file_id), text)
        for file_id, text in enumerate(texts, first_id)
    ]


def test_ingest_publishes_full_products_once_and_quarantines_with_reason(
    spark, tmp_path
):
    kettle = product(
        "Чайник", specifications={"b": " x\n ", "a": "2"}, price={"amount": 1.005}
    )
    job = ProductIngest(spark, str(tmp_path))
    for _ in range(2):
        job.load_table(
            make_df(PRODUCT_FILES, files(kettle, "null", product("Lamp", colour="red")))
        )
    ((key, payload),) = collect_sorted_rows(
        job.topic.read().select("record_key", "payload")
    )
    assert (key.decode(), payload[:5], json.loads(payload[5:])) == (
        "Чайник",
        make_tagged_payload(2, ""),
        json.loads(kettle),
    )
    assert_same_rows(
        job.rejects.read().select("file_path", "verdict"),
        [("shop/2.json", "extra_member")],
    )


def test_same_offset_in_different_partitions_yields_distinct_files(spark):
    records = [
        (7, partition, at(), "product", None, make_tagged_payload(2 + partition, "{}"))
        for partition in (0, 1)
    ]
    files_df = to_product_files(make_df(TOPIC_RECORDS, records))
    assert_same_rows(
        files_df.select("log_partition", "file_id", "file_text"),
        [(0, 7, "{}"), (1, 7, None)],
    )


def test_ban_filter_keeps_all_products_after_mixed_path_and_table_loads(
    spark, tmp_path
):
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop" / "_b.json").write_text(product("From a path"))
    job = ProductIngest(spark, str(tmp_path / "loaded"))
    assert_same_rows(
        job.load_paths([str(tmp_path / "shop")]).select("file_id", "status"),
        [(1, "loaded")],
    )
    job.load_table(
        make_df(
            PRODUCT_FILES,
            [(1, "", at(), product("Same id")), (10**15, "", at(), product("Huge id"))],
        )
    )

    no_bans = bans.BanHistory(deliver(tmp_path / "bans", BAN_COMMANDS, []))
    filter_job = publishing.BanFilter(spark, str(tmp_path / "out"), no_bans).run(
        to_product_files(job.topic.read_stream())
    )
    expected = [(1, 1, b"From a path"), (0, 1, b"Same id"), (0, 10**15, b"Huge id")]
    assert_same_rows(
        filter_job.published.read().select("log_partition", "log_offset", "record_key"),
        expected,
    )


def test_ban_publishing_and_request_logging_are_idempotent(spark, tmp_path):
    commands_df = make_df(BAN_COMMANDS, [(1, at(), ["a", None], ["a"])])
    requests_df = make_df(
        SEARCH_REQUESTS,
        [(1, at(), "a"), (1, at(), "a"), (2, at(), "a"), (3, at(), None)],
    )
    topic = bans.BanTopic(spark, str(tmp_path / "bans"))
    for _ in range(2):
        topic.publish(commands_df)
        request_log = search.log_requests(requests_df, str(tmp_path / "requests"))
    topic.publish(make_df(BAN_COMMANDS, [(2, at(), ["a"], None)]))
    updates_df = topic.records.read().select("log_offset", "record_key", "payload")
    assert_same_rows(
        updates_df,
        [
            (0, b"a", make_tagged_payload(3, "true")),
            (1, b"a", make_tagged_payload(3, "false")),
            (2, b"a", make_tagged_payload(3, "true")),
        ],
    )
    assert_same_rows(
        request_log.read().select("record_key", "payload"),
        [(None, make_tagged_payload(4, '"a"'))] * 2 + [(None, None)],
    )


def test_raw_line_search_matches_term_directly_after_marker(spark):
    lines_df = make_df(
        "line string",
        zip(["{id=1,name=Lamp}", "{id=1,name=Lamp}", "{name=Sofa,note=Lamp}"]),
    )
    matches_df = search.search_raw_lines(
        lines_df, make_df("term string", zip(["La", "amp"])), "name="
    )
    assert_same_rows(matches_df, [("La", "{id=1,name=Lamp}")] * 2)


def test_flow_recommends_nothing_without_candidates_and_archives_idempotently(
    spark, tmp_path
):
    commands_dir = deliver(
        tmp_path / "bans", BAN_COMMANDS, [(1, at(1), ["Lamp", "Torch"], None)]
    )
    input_dir = deliver(
        tmp_path / "files",
        PRODUCT_FILES,
        files(product("Lamp", "light"), product("Torch", "light")),
    )

    def run_flow(*terms: str) -> tuple[MarketplaceFlow, list[tuple]]:
        flow = MarketplaceFlow(
            spark, str(tmp_path / "out"), bans.BanHistory(commands_dir)
        )
        requests_df = make_df(
            SEARCH_REQUESTS, [(n, at(n), term) for n, term in enumerate(terms)]
        )
        return flow, collect_sorted_rows(
            flow.run(PRODUCT_FILES.read_stream(spark, input_dir), requests_df)
        )

    flow, recommended = run_flow("La")
    assert recommended == [] and flow.recommender.topic.batches() == []

    deliver(
        tmp_path / "files",
        PRODUCT_FILES,
        files(product("Bulb", "light"), product("Sofa"), "{", first_id=2),
    )
    flow, recommended = run_flow("La", "Lamp")
    assert [row[0] for row in recommended] == [1, 2]
    assert sorted(row[1:] for row in recommended) == [
        ("Bulb", 3, 1, 2),
        ("Lamp", 3, 1, 2),
    ]
    assert_same_rows(
        flow.archive.products().select("name"), [("Bulb",), ("Lamp",), ("Sofa",)]
    )
    assert_same_rows(flow.archive.requests().select("term"), [("La",), ("Lamp",)])
    assert_same_rows(
        flow.ban_filter.removed.read().select("file_id", "stage"),
        [(1, "withheld"), (4, "unusable")],
    )


def test_flow_samples_recommendations_from_published_candidates(spark, odd_data):
    conn = connect_duckdb(odd_data)
    published = conn.sql(
        f"SELECT name, category FROM ({crosscheck_sql('banned_product_filter')})"
    ).fetchall()
    terms = {
        term for (term,) in conn.sql("SELECT term FROM search_requests").fetchall()
    }
    requested_categories = {category for name, category in published if name in terms}
    candidates = {
        name for name, category in published if category in requested_categories
    }
    recommended = collect_sorted_rows(
        queries.marketplace_recommendations(spark, odd_data)
    )
    assert {row[2:] for row in recommended} == {
        (len(published), len(requested_categories), len(candidates))
    }
    assert len({row[1] for row in recommended} & candidates) == len(recommended) == 3


def test_recommends_from_file_per_record_archive(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    contents = {
        "product-1": product("a"),
        "product-2": product("b"),
        "product-3": product("c", "x"),
        "request-1": "a",
    }
    for name, text in contents.items():
        (archive_dir / name).write_text(text)
    source = FilePerRecordArchive(spark, str(archive_dir))
    recommender = recommendations.Recommender(spark, str(tmp_path / "out"))
    recommended = [
        name
        for _, name in collect_sorted_rows(
            recommender.recommend(source.products(), source.requests()).picks
        )
    ]
    assert sorted(recommended) == ["a", "b"]
    published_df = recommender.topic.read().select("record_key", "payload")
    assert_same_rows(
        published_df,
        [
            (
                None,
                make_tagged_payload(5, json.dumps(recommended, separators=(",", ":"))),
            )
        ],
    )


def test_recommends_up_to_three_products_from_each_requested_category(spark, odd_data):
    conn = connect_duckdb(odd_data)
    category_name_pairs = {
        (category, name)
        for name, category, *_ in conn.sql(
            crosscheck_sql("product_properties")
        ).fetchall()
    }
    category_sizes = Counter(category for category, _ in category_name_pairs)
    requested_categories = [
        category
        for category, *_ in conn.sql(crosscheck_sql("requested_categories")).fetchall()
    ]
    recommended_df = queries.category_recommendations(spark, odd_data)
    expected = [
        (category, n + 1, category_sizes[category])
        for category in requested_categories
        for n in range(min(3, category_sizes[category]))
    ]
    assert_same_rows(recommended_df.drop("name"), expected)
    assert len(
        set(collect_sorted_rows(recommended_df.select("category", "name")))
        & category_name_pairs
    ) == len(expected)


def test_late_arriving_search_backdates_all_candidates_in_category(spark, tmp_path):
    def make_product_record(second: int, name: str) -> tuple:
        return (
            second,
            0,
            at(second),
            "public-product",
            None,
            make_tagged_payload(2, product(name)),
        )

    def make_request_record(second: int, term: str) -> tuple:
        return (
            second,
            0,
            at(second),
            "client-request",
            None,
            make_tagged_payload(4, json.dumps(term)),
        )

    for records in (
        [make_product_record(5, "a"), make_request_record(9, "b")],
        [make_product_record(3, "b"), make_product_record(7, "c")],
        [make_request_record(1, "b")],
    ):
        input_dir = deliver(tmp_path / "inbox", TOPIC_RECORDS, records)
    job = CandidateRefresh(spark, str(tmp_path / "out")).run(
        TOPIC_RECORDS.read_stream(spark, input_dir, batch_limit=1)
    )
    assert_same_rows(job.candidates.read(before=2), [(name, at(9)) for name in "abc"])
    assert_same_rows(job.candidates.read(), [("a", at(5)), ("b", at(3)), ("c", at(7))])


def test_frequent_term_estimates_stay_within_error_bounds_when_sketch_overflows(spark):
    counts = {"": 60_000, "clearly": 400, "barely": 301, "too few": 230} | {
        f"rare {n}": 1 for n in range(239_069)
    }
    terms = [*Counter(counts).elements(), None]
    Random(0).shuffle(terms)
    requests_df = make_df("request_id bigint, term string", enumerate(terms))
    frequent_terms = collect_sorted_rows(
        search.find_frequent_terms(
            requests_df.union(requests_df.filter("term = 'too few'"))
        )
    )
    assert [(term, total) for term, _, total in frequent_terms] == [
        ("", 300_000),
        ("barely", 300_000),
        ("clearly", 300_000),
    ]
    assert all(
        0 <= estimate - counts[term] <= 60 for term, estimate, _ in frequent_terms
    )


def test_term_counts_are_exact_at_low_cardinality(spark, odd_data):
    counts = Counter(
        term
        for _, _, term in set(
            collect_sorted_rows(SEARCH_REQUESTS.load(spark, odd_data))
        )
        if term is not None
    )
    expected = [(term, count, counts.total()) for term, count in counts.items()]
    assert_same_rows(queries.frequent_search_terms_approx(spark, odd_data), expected)


def test_audit_stores_each_removed_file_with_its_stage(spark, tmp_path):
    product_files = files(product("Lamp"), product("Sofa"), "null")
    updates_df = bans.commands_to_updates(
        make_df(BAN_COMMANDS, [(1, at(), ["Lamp"], None)])
    )
    publishing.audit_stages(
        make_df(PRODUCT_FILES, product_files), updates_df, str(tmp_path)
    )
    expected = [
        (*product_files[0], "valid", "withheld"),
        (*product_files[2], "json_null", "unusable"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("batch"), expected)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    # The MD5 of "a" starts with 0 (holdout set); the MD5 of "b" starts with 9 (training set).
    product_files = files(
        product("a", "held out", brand="x"), product("b", "trained", brand="y")
    )
    predictions_df = categories.train_and_predict(
        get_valid_products(make_df(PRODUCT_FILES, product_files)), str(tmp_path)
    )
    assert_same_rows(predictions_df, [(0, "a", "held out", "trained")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quality")).drop("batch"), [(1, 0.0)]
    )


def test_predicts_categories_for_holdout_products(spark, medium_data):
    predictions_df = queries.product_category_prediction(spark, medium_data)
    assert (
        accuracy(predictions_df, "category", "predicted_category").first().accuracy
        > 0.45
    )
    non_training_sql = f"FROM ({crosscheck_sql('file_products')}) WHERE category IS NULL OR md5(name) < '3'"
    expected = (
        connect_duckdb(medium_data)
        .sql(f"SELECT file_id, name, category {non_training_sql}")
        .fetchall()
    )
    assert_same_rows(predictions_df.drop("predicted_category"), expected)


def test_saved_category_model_falls_back_to_most_frequent_category(spark, tmp_path):
    def make_features_df(*texts: str):
        return categories.extract_word_features(
            get_valid_products(make_df(PRODUCT_FILES, files(*texts)))
        )

    model = categories.CategoryModel(spark, str(tmp_path))
    unseen_df = make_features_df(product("SOFA bed"), product(""))
    assert_same_rows(
        model.predict(unseen_df).select("predicted_category"), [(None,), (None,)]
    )
    model.train(
        make_features_df(
            product("Red lamp", "light"),
            product("Torch", "light"),
            product("x", "seats", tags=["sofa"]),
        )
    )
    assert_same_rows(
        model.predict(unseen_df).select("name", "predicted_category"),
        [("SOFA bed", "seats"), ("", "light")],
    )

"""Product search by exact prefix match on the product name. Terms are matched literally, with no wildcards."""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.json import json_value
from topicmill.marketplace.publishing import IS_PUBLISHED
from topicmill.operators.joins import join_groups
from topicmill.operators.matching import (
    prefix_join_after_marker,
    prefix_join,
    aggregate_prefix_matches,
    aggregate_substring_matches,
)
from topicmill.operators.ordered import with_running_sum
from topicmill.session import materialize
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.tables import BatchTable, replace_table
from topicmill.topics.registry import REQUEST, build_log_columns

# Minimum share of all requests for a term to count as frequent.
MIN_FREQUENT_SHARE = 0.001
# A sketch that tracks n terms overestimates a count by at most 3.5 / n of all requests.
MAX_TRACKED_TERMS = 40_000


def log_requests(requests: DataFrame, path: str) -> BatchTable:
    """Idempotently append each request, matched or not, to the topic at `path` as a record without a key."""
    topic = BatchTable(requests.sparkSession, path, TOPIC_RECORDS.schema)
    columns = [
        *build_log_columns("request_id", "requested_at"),
        *REQUEST.record_columns(json_value(F.col("term"))),
    ]
    topic.append_missing(requests.distinct().select(columns), ["log_offset"])
    return topic


def get_distinct_terms(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null search terms."""
    return requests.select("term").dropna().distinct()


def compute_term_demand(requests: DataFrame) -> DataFrame:
    """Compute the `request_count` and `last_requested` timestamp for each non-null term."""
    return (
        requests.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.max("requested_at").alias("last_requested"),
        )
    )


def search(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `catalog` rows that match each distinct term, with the term's `request_count`.

    The catalog is read twice, the first time only for its names, so it should be materialized.
    """
    demand = materialize(compute_term_demand(requests).drop("last_requested"))
    return prefix_join(catalog, "name", demand).select(
        "term", *catalog.columns, "request_count"
    )


def process_requests(
    catalog: DataFrame, requests: DataFrame, results_path: str, log_path: str
) -> DataFrame:
    """Log each request, then write and return the search results for all terms."""
    log_requests(requests, log_path)
    return replace_table(search(materialize(catalog), requests), results_path)


def search_raw_lines(lines: DataFrame, requests: DataFrame, marker: str) -> DataFrame:
    """Join each distinct term to every `line` that contains `marker` immediately followed by the term.

    This searches a text catalog of any format without parsing it, using a marker such as `name=`.
    """
    return prefix_join_after_marker(
        lines.select("line"), "line", marker, materialize(get_distinct_terms(requests))
    )


def count_hits(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the hits for each request, including requests with no hits."""
    hits = aggregate_prefix_matches(
        products.groupBy("name").count(),
        "name",
        get_distinct_terms(requests),
        hit_count=F.sum("count"),
    )
    distinct_requests = requests.select("request_id", "term").distinct()
    return join_groups(distinct_requests, hits, ["term"], "left").fillna(
        {"hit_count": 0}
    )


def count_substring_matches(products: DataFrame, requests: DataFrame) -> DataFrame:
    """For each term, count the products whose name contains it and the subset whose name starts with it."""
    return aggregate_substring_matches(
        products.groupBy("name").count(),
        "name",
        get_distinct_terms(requests),
        anywhere_hits=F.sum("count"),
        prefix_hits=F.expr("sum(if(startswith(name, term), count, 0))"),
    )


def count_hits_as_of_request(published: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the hits for each request, both as of the request time and against the current catalog.

    To avoid joining requests to products, each term's hit increments are unioned with its requests into
    one timeline. The running sum of the increments gives the hit count at each request.
    """
    load_counts = materialize(
        published.groupBy("name", F.col("loaded_at").alias("moment")).count()
    )
    increments = prefix_join(
        load_counts, "name", materialize(get_distinct_terms(requests))
    )
    increments = increments.groupBy("term", "moment").agg(
        F.sum("count").alias("gained")
    )
    request_events = requests.selectExpr(
        "request_id", "term", "requested_at AS moment"
    ).distinct()
    timeline = materialize(
        increments.unionByName(request_events, allowMissingColumns=True)
    )

    # Increments have a null request_id, so they sort before requests with the same timestamp.
    running_hits = with_running_sum(
        timeline, ["term"], ["moment", "request_id"], F.col("gained"), "hits_then"
    )
    final_hits = timeline.groupBy("term").agg(F.sum("gained").alias("hits_final"))
    return (
        join_groups(running_hits.filter("request_id IS NOT NULL"), final_hits, ["term"])
        .select("request_id", "term", "hits_then", "hits_final")
        .fillna(0)
    )


def find_unmet_demand(screened: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the terms with no hits, each with the number of withheld products it would have matched."""
    name_counts = (
        screened.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr(f"count_if({IS_PUBLISHED}) AS published"),
            F.expr(f"count_if(NOT {IS_PUBLISHED}) AS withheld"),
        )
    )
    demand = materialize(compute_term_demand(requests))
    match_counts = aggregate_prefix_matches(
        name_counts,
        "name",
        demand,
        hits=F.sum("published"),
        withheld_count=F.sum("withheld"),
    )
    return match_counts.filter("hits = 0").drop("hits")


def find_frequent_terms(
    requests: DataFrame,
    min_share: float = MIN_FREQUENT_SHARE,
    max_tracked: int = MAX_TRACKED_TERMS,
) -> DataFrame:
    """Find the terms with at least `min_share` of all requests, using a bounded, mergeable frequent-items sketch.

    Estimates are upper bounds on the true counts, so no frequent term is missed. Per-partition sketches are
    merged in a two-level tree aggregation, so each task merges about sqrt(partition count) sketches.
    """
    distinct_requests = (
        requests.filter("term IS NOT NULL").select("request_id", "term").distinct()
    )
    num_groups = isqrt(
        int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partial_sketches = distinct_requests.groupBy(
        F.spark_partition_id() % num_groups
    ).agg(
        F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
        F.count("*").alias("requests"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {min(int(2 / min_share), max_tracked)})"
    top_terms = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"{top_k_expr} AS leaders"), F.sum("requests").alias("total_requests")
    )
    return top_terms.selectExpr(
        "inline(leaders) AS (term, request_estimate)", "total_requests"
    ).filter(f"request_estimate >= {min_share}BD * total_requests")

"""Convert raw attributes of monitored processes into named, labelled samples using a table of rules.

Object names have the form `domain:key=value,...`. Allow and deny rules filter objects by name. Rename rules
are regular expressions matched against a reading's subject, `domain<key=value, ...><>attribute`, and the
first match determines the metric name. Subjects repeat across scrapes and hosts, so the rules are evaluated
once per distinct subject and the results are joined back to the readings.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.labels import label_text
from topicmill.monitoring.exporter_rules import (
    unusable_rules,
    with_first_filter_match,
    with_first_rename_match,
)
from topicmill.operators.joins import join_groups
from topicmill.session import materialize
from topicmill.sources.tables import BatchTable, replace_table

SUBJECT_COLUMNS = ["object_name", "attribute_name", "text_value"]


def classify_objects(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct object name with its `verdict`, matching rule and reading count."""
    objects = (
        readings.filter("object_name IS NOT NULL")
        .groupBy("object_name")
        .agg(F.count("*").alias("reading_count"))
    )
    return _with_verdict(objects, rules).select(
        "object_name", "verdict", "listing.rule_no", "reading_count"
    )


def export_samples(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert allowed readings that match a rename rule into samples, dropping those with no value.

    `labels` holds the rule's labels as text. `label_map` also includes `instance`, as a scraper would add
    it, so the samples can be used directly by dashboards and alerts.
    """
    metric_definitions = materialize(
        _build_metric_definitions(_evaluate_subjects(readings, rules))
    )
    labels_with_instance = """if(
        map_contains_key(label_map, 'instance'), label_map, map_concat(label_map, map('instance', instance_name)))"""
    samples = join_groups(readings, metric_definitions, SUBJECT_COLUMNS).selectExpr(
        "reading_id",
        "instance_name",
        "read_at AS sampled_at",
        "metric_name",
        "labels",
        "metric_type",
        "coalesce(fixed_value, number_value) * value_factor AS sample_value",
        f"{labels_with_instance} AS label_map",
    )
    return samples.filter("sample_value IS NOT NULL")


def count_rule_usage(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the readings for which each rule is the first match. Zero means the rule is unused or shadowed."""
    usage = (
        _evaluate_subjects(readings, rules)
        .selectExpr(
            "explode(array(listing.rule_no, renaming.rule_no)) AS rule_no",
            "reading_count",
        )
        .groupBy("rule_no")
        .agg(F.sum("reading_count").alias("reading_count"))
    )
    return (
        rules.select("rule_no", "rule_kind")
        .join(usage, "rule_no", "left")
        .fillna({"reading_count": 0})
    )


def run_export(readings: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """Append samples for new readings and return the full table. Invalid rules are written to a separate table."""
    replace_table(unusable_rules(rules), f"{folder}/unusable_rules")
    samples = export_samples(readings, rules)
    table = BatchTable(readings.sparkSession, f"{folder}/samples", samples.schema)
    table.append_missing(samples, ["reading_id"])
    return table.read()


def _with_verdict(objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse `object_name` and add its filter match (`listing`) and `verdict`: malformed, denied, allowed or unlisted."""
    parsed = objects.selectExpr(
        "*",
        "substring_index(object_name, ':', 1) AS domain",
        "nullif(substr(object_name, length(domain) + 2), '') AS properties",
        "array_distinct(split(properties, ',')) AS items",
    )
    verdict_expr = "if(domain != '' AND items IS NOT NULL, coalesce(listing.verdict, 'unlisted'), 'malformed')"
    return with_first_filter_match(parsed, rules).withColumn(
        "verdict", F.expr(verdict_expr)
    )


def _evaluate_subjects(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct subjects with `reading_count`, filter match (`listing`) and, if allowed, rename match (`renaming`)."""

    def build_subject(attribute_expr: str) -> str:
        base_expr = f"domain || '<' || replace(properties, ',', ', ') || '><>' || {attribute_expr}"
        return f"if(verdict = 'allowed', {base_expr} || coalesce(': ' || text_value, ''), NULL)"

    underscored = "regexp_replace(attribute_name, '(?<=[a-z0-9])(?=[A-Z])', '_')"
    snake_attribute = f"translate({underscored}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    subjects = _with_verdict(
        readings.groupBy(*SUBJECT_COLUMNS).agg(F.count("*").alias("reading_count")),
        rules,
    ).selectExpr(
        "*",
        f"{build_subject('attribute_name')} AS subject",
        f"{build_subject(snake_attribute)} AS snake_subject",
    )
    return with_first_rename_match(subjects, rules)


def _build_metric_definitions(rule_matches: DataFrame) -> DataFrame:
    """Return the metric name, labels, type, fixed value and scale factor for each subject with a rename match."""

    def sanitize(name_expr: str) -> str:
        return f"lower(regexp_replace({name_expr}, '[^A-Za-z0-9]', '_'))"

    non_empty_labels = f"""filter(
        transform(renaming.labels, label -> ({sanitize("label.key")} AS key, label.value AS value)),
        label -> label.key != '' AND label.value != '')"""
    deduplicated_labels = """map_from_entries(filter(
        filled, (label, place) -> NOT array_contains(slice(filled.key, place + 2, size(filled)), label.key)))"""
    return (
        rule_matches.filter("renaming IS NOT NULL")
        .withColumns(
            {
                "metric_name": F.expr(sanitize("renaming.name")),
                "filled": F.expr(non_empty_labels),
            }
        )
        .withColumn("label_map", F.expr(deduplicated_labels))
        .select(
            *SUBJECT_COLUMNS,
            "metric_name",
            "label_map",
            label_text().alias("labels"),
            "renaming.metric_type",
            "renaming.fixed_value",
            "renaming.value_factor",
        )
    )

"""Tests comparing the metric exporter with a row-by-row reference implementation."""

import re
from collections import Counter

import pytest
from pyspark.sql import Row

from tests.compare import assert_same_rows
from topicmill.monitoring import exporter, queries
from topicmill.settings import RULES_PER_PASS
from topicmill.sources.inputs import BEAN_READINGS, EXPORTER_RULES


def matches_object_name(object_name: str | None, pattern: str | None) -> bool:
    name_parts, pattern_parts = (
        re.fullmatch(r"([^:]+):(.+)", text or "") for text in (object_name, pattern)
    )
    if not name_parts or not pattern_parts or name_parts[1] != pattern_parts[1]:
        return False
    actual_props = set(name_parts[2].split(","))
    required_props = set(pattern_parts[2].split(","))
    return (
        actual_props >= required_props - {"*"}
        if "*" in required_props
        else actual_props == required_props
    )


def match_rule(rule: Row, reading: Row) -> re.Match | None:
    attribute = reading.attribute_name
    if rule.rule_kind != "rename" or rule.rule_pattern is None or attribute is None:
        return None
    if rule.snake_case:
        attribute = re.sub("([a-z0-9])([A-Z])", r"\1_\2", attribute)
        attribute = re.sub("[A-Z]", lambda match: match[0].lower(), attribute)
    match_input = (
        reading.object_name.replace(":", "<", 1).replace(",", ", ") + f"><>{attribute}"
    )
    if reading.text_value is not None:
        match_input += f": {reading.text_value}"
    try:
        return re.search(rule.rule_pattern, match_input, re.ASCII)
    except re.error:
        return None


def expected_sample(reading: Row, rule: Row, match: re.Match) -> tuple | None:
    groups = dict(enumerate(match.groups(""), 1))

    def render(template: str | None) -> str:
        return re.sub(
            r"\$([1-9])",
            lambda group_ref: groups.get(int(group_ref[1]), ""),
            template or "",
        )

    def render_name(template: str | None) -> str:
        return re.sub("[^A-Za-z0-9]", "_", render(template)).lower()

    templates = filter(None, rule.label_templates or [])
    labels = {
        render_name(key): render(text)
        for key, text in templates
        if render_name(key) and render(text)
    }
    value = reading.number_value if rule.fixed_value is None else rule.fixed_value
    if value is None:
        return None
    return (
        reading.reading_id,
        render_name(rule.name_template),
        ",".join(f"{key}={text}" for key, text in sorted(labels.items())),
        "UNTYPED" if rule.metric_type is None else rule.metric_type,
        value * (1 if rule.value_factor is None else rule.value_factor),
    )


@pytest.mark.parametrize(
    "data, rules_per_pass", [("medium_data", 200), ("odd_data", 200), ("odd_data", 2)]
)
def test_samples_and_rule_usage_match_reference(
    spark, set_conf, request, data, rules_per_pass
):
    set_conf(RULES_PER_PASS.name, rules_per_pass)
    data_dir = request.getfixturevalue(data)
    rules = sorted(EXPORTER_RULES.load(spark, data_dir).collect())
    samples, usage = [], Counter()
    for reading in BEAN_READINGS.load(spark, data_dir).collect():
        matching_rules = [
            rule
            for rule in rules
            if matches_object_name(reading.object_name, rule.rule_pattern)
        ]
        filter_rules = [
            rule
            for kind in ("deny", "allow")
            for rule in matching_rules
            if rule.rule_kind == kind
        ]
        usage.update(rule.rule_no for rule in filter_rules[:1])
        if filter_rules and filter_rules[0].rule_kind == "allow":
            for rule in [rule for rule in rules if match_rule(rule, reading)][:1]:
                usage[rule.rule_no] += 1
                samples.append(
                    expected_sample(reading, rule, match_rule(rule, reading))
                )

    exported_df = queries.broker_metric_export(spark, data_dir)
    assert_same_rows(
        exported_df.drop("instance_name", "read_at"), filter(None, samples)
    )
    expected_usage = [
        (rule.rule_no, rule.rule_kind, usage[rule.rule_no]) for rule in rules
    ]
    assert_same_rows(queries.exporter_rule_usage(spark, data_dir), expected_usage)


def test_reports_rules_with_invalid_patterns(spark, odd_data):
    assert_same_rows(
        exporter.unusable_rules(EXPORTER_RULES.load(spark, odd_data)).select("rule_no"),
        zip([5, 6, 7, 8]),
    )

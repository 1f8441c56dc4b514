"""Compile exporter rules to Spark SQL. Each valid rule becomes a CASE branch, so the first match takes precedence."""

import re
from collections.abc import Callable
from itertools import batched

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicmill.session import materialize
from topicmill.settings import RULES_PER_PASS

# Metric type used when a rule does not specify one.
DEFAULT_METRIC_TYPE = "UNTYPED"
# Lets an allow or deny pattern match object names that have additional properties.
PROPERTY_WILDCARD = "*"
GROUP_PLACEHOLDER = re.compile(r"\$([1-9])")

_FILTER_MATCH_TYPE = "struct<rule_no:bigint, verdict:string>"
_RENAME_MATCH_TYPE = """struct<
    rule_no:bigint, name:string, labels:array<struct<key:string, value:string>>,
    metric_type:string, fixed_value:double, value_factor:double>"""


def with_first_filter_match(objects: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `listing` from the first rule matching a row's `domain` and property `items`, checking deny rules first."""
    filter_rules = rules.filter("rule_kind IN ('allow', 'deny')").orderBy(
        F.desc("rule_kind"), "rule_no"
    )
    return _with_first_match(
        objects, filter_rules, _build_filter_branch, "listing", _FILTER_MATCH_TYPE
    )


def with_first_rename_match(subjects: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `renaming`, the rendered templates of the first rename rule matching a row's `subject` or `snake_subject`."""
    rename_rules = rules.filter("rule_kind = 'rename'").orderBy("rule_no")
    return _with_first_match(
        subjects, rename_rules, _build_rename_branch, "renaming", _RENAME_MATCH_TYPE
    )


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return rules that can never match because of a null or invalid regex or a malformed object name."""
    branch_builders = {
        "allow": _build_filter_branch,
        "deny": _build_filter_branch,
        "rename": _build_rename_branch,
    }
    supported_rules = rules.filter(
        F.col("rule_kind").isin(*branch_builders)
    ).toLocalIterator()
    invalid_rule_nos = [
        rule.rule_no
        for rule in supported_rules
        if not branch_builders[rule.rule_kind](rule)
    ]
    return rules.filter(F.col("rule_no").isin(invalid_rule_nos)).select(
        "rule_no", "rule_kind", "rule_pattern"
    )


def _with_first_match(
    df: DataFrame,
    ordered_rules: DataFrame,
    build_branch: Callable[[Row], str | None],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Add the result of each row's first matching rule as `output_col`.

    To bound the query plan size, rules are applied in passes of at most `RULES_PER_PASS`. Each pass is
    materialized before the next is planned.
    """
    matched = df.withColumn(output_col, F.lit(None).cast(output_type))
    branches = filter(None, map(build_branch, ordered_rules.toLocalIterator()))
    for pass_no, pass_branches in enumerate(
        batched(branches, RULES_PER_PASS.of(df.sparkSession))
    ):
        # Wrap the expression in a generator so it is evaluated once, not again for each downstream filter.
        match_expr = f"explode(array(coalesce({output_col}, CASE {' '.join(pass_branches)} END))) AS {output_col}"
        matched = (materialize(matched) if pass_no else matched).selectExpr(
            *df.columns, match_expr
        )
    return matched


def _build_filter_branch(rule: Row) -> str | None:
    domain, _, properties = (rule.rule_pattern or "").partition(":")
    if not domain or not properties:
        return None
    items = set(properties.split(","))
    conditions = [
        f"domain = {_text(domain)}",
        (
            "items IS NOT NULL"
            if PROPERTY_WILDCARD in items
            else f"size(items) = {len(items)}"
        ),
        *[
            f"array_contains(items, {_text(item)})"
            for item in sorted(items - {PROPERTY_WILDCARD})
        ],
    ]
    verdict = "denied" if rule.rule_kind == "deny" else "allowed"
    return f"WHEN {' AND '.join(conditions)} THEN CAST(({rule.rule_no}, '{verdict}') AS {_FILTER_MATCH_TYPE})"


def _build_rename_branch(rule: Row) -> str | None:
    group_count = _count_regex_groups(rule.rule_pattern)
    if group_count is None:
        return None
    subject_col = "snake_subject" if rule.snake_case else "subject"
    pattern = _text(rule.rule_pattern)

    def compile_template(template: str | None) -> str:
        prefix, *tokens = GROUP_PLACEHOLDER.split(template or "")
        parts = [_text(prefix)]
        for group, literal in batched(tokens, 2):
            if int(group) <= group_count:
                parts.append(f"regexp_extract({subject_col}, {pattern}, {group})")
            parts.append(_text(literal))
        return f"concat({', '.join(parts)})"

    labels = [
        f"({compile_template(name)}, {compile_template(value)})"
        for name, value in filter(None, rule.label_templates or [])
    ]
    struct_fields = [
        str(rule.rule_no),
        compile_template(rule.name_template),
        f"array({', '.join(labels)})",
        _text(DEFAULT_METRIC_TYPE if rule.metric_type is None else rule.metric_type),
        "NULL" if rule.fixed_value is None else f"'{rule.fixed_value}'",
        "1" if rule.value_factor is None else f"'{rule.value_factor}'",
    ]
    return f"WHEN regexp_like({subject_col}, {pattern}) THEN CAST(({', '.join(struct_fields)}) AS {_RENAME_MATCH_TYPE})"


def _count_regex_groups(pattern: str | None) -> int | None:
    """Return the number of capture groups in a Java regex, or None if the pattern is null or invalid."""
    if pattern is None:
        return None
    try:
        return (
            SparkSession.active()
            ._jvm.java.util.regex.Pattern.compile(pattern)
            .matcher("")
            .groupCount()
        )
    except IllegalArgumentException:
        return None


def _text(value: str) -> str:
    """Return `value` as a SQL string constant, hex-encoded to prevent SQL injection from rule text."""
    return f"string(X'{value.encode().hex()}')"

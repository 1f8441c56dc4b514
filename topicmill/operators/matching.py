"""Literal prefix and substring matching of many terms against many texts.

Comparing every term with every text would require a cross join. Instead, each text is exploded into
only the substrings with the same length as some term, and these are equi-joined to the terms. The join
produces no false positives, and neither side has to be small.

`terms_df` holds distinct, non-null values in a column named `term`. The empty term matches every text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.joins import join_groups

# Blocking key length: a substring is a candidate only if its prefix of this length is also a term's prefix.
LEAD_LENGTH = 3


def prefix_join(texts_df: DataFrame, text_col: str, terms_df: DataFrame) -> DataFrame:
    """Join `texts_df` to the rows of `terms_df` whose term is a prefix of `text_col`.

    Only distinct texts are exploded, and their matches are joined back, so `texts_df` is read twice.
    """
    matches_df = _explode_prefixes(
        texts_df.select(text_col).distinct(), text_col, terms_df
    ).join(terms_df, "term")
    return join_groups(texts_df, matches_df, [text_col]).select(
        "term", *texts_df.columns, *terms_df.drop("term").columns
    )


def prefix_join_after_marker(
    texts_df: DataFrame, text_col: str, marker: str, terms_df: DataFrame
) -> DataFrame:
    """Like `prefix_join`, for terms directly after any occurrence of `marker`. A row matches each term at most once."""
    escaped_marker = "".join(f"\\x{{{ord(character):x}}}" for character in marker)
    suffixes_df = texts_df.withColumn(
        "_tails",
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?={escaped_marker}(.*))"), 1),
    )
    with_lengths_df = _with_term_lengths(
        suffixes_df.withColumn("_longest", F.get("_tails", 0)), "_longest", terms_df
    )
    prefixes_sql = "transform(filter(_tails, tail -> length(tail) >= _length), tail -> left(tail, _length))"
    return with_lengths_df.selectExpr(
        *texts_df.columns, f"explode(array_distinct({prefixes_sql})) AS term"
    ).join(terms_df, "term")


def aggregate_prefix_matches(
    texts_df: DataFrame, text_col: str, terms_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add the named aggregates to each term, computed over the texts that start with it (0 if none match)."""
    return _aggregate_by_term(
        _explode_prefixes(texts_df, text_col, terms_df), terms_df, aggregates
    )


def aggregate_substring_matches(
    texts_df: DataFrame, text_col: str, terms_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Like `aggregate_prefix_matches`, for texts that contain the term anywhere. A text counts once per term."""
    term_prefixes_df = terms_df.groupBy(
        F.left("term", F.lit(LEAD_LENGTH)).alias("_lead")
    ).agg(F.collect_set(F.length("term")).alias("_lengths"))
    # Each text explodes into dozens of substrings, so partitions sized by input bytes would be too large.
    repartitioned_df = texts_df.repartition(
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    candidates_df = (
        _with_term_lengths(
            repartitioned_df, text_col, term_prefixes_df.selectExpr("_lead AS term")
        )
        .selectExpr(
            "*", f"explode(sequence(1, length(`{text_col}`) - _length + 1)) AS _start"
        )
        .selectExpr("*", f"substring(`{text_col}`, _start, _length) AS _lead")
        .transform(join_groups, term_prefixes_df, ["_lead"])
        .selectExpr(
            "*",
            f"explode(filter(_lengths, size -> _start + size - 1 <= length(`{text_col}`))) AS _size",
        )
        .selectExpr("*", f"substring(`{text_col}`, _start, _size) AS term")
        .filter(f"instr(`{text_col}`, term) = _start")
    )
    return _aggregate_by_term(candidates_df, terms_df, aggregates)


def _explode_prefixes(
    texts_df: DataFrame, text_col: str, terms_df: DataFrame
) -> DataFrame:
    return (
        _with_term_lengths(texts_df, text_col, terms_df)
        .withColumn("term", F.left(text_col, "_length"))
        .drop("_length")
    )


def _with_term_lengths(
    texts_df: DataFrame, text_col: str, terms_df: DataFrame
) -> DataFrame:
    # Safe to broadcast: n distinct lengths require about n * n / 2 characters, so a terabyte of terms has
    # fewer than 1.5 million distinct lengths.
    lengths_df = terms_df.select(F.length("term").alias("_length")).distinct()
    return texts_df.withColumn(
        "_length", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).join(F.broadcast(lengths_df), "_length", "left_semi")


def _aggregate_by_term(
    candidates_df: DataFrame, terms_df: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    # Aggregate first so that a substring shared by most texts does not skew the join. If the terms are small
    # enough to broadcast, Spark pushes the semi-join below the aggregation and shuffles only the matches.
    matched_df = (
        candidates_df.groupBy("term")
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
        .join(terms_df, "term", "left_semi")
    )
    return terms_df.join(matched_df, "term", "left").fillna(0, subset=list(aggregates))

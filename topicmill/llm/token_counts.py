"""Count the tokens in each section of a document without encoding the sections separately.

Tokens can span section boundaries, so separately encoded sections would not add up to the document total. Instead,
the document is encoded once, and the character spans of its tokens are joined to those of its sections.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import sizes_to_offsets, text_slices, unflatten_lists
from topicmill.llm.rows import with_derived_columns
from topicmill.llm.tokenization import TokenSpans, encodable_text, distribute_encoder

# Each rule selects the character that determines a token's section. For even lengths, "middle" rounds down.
ATTRIBUTION_RULES = {
    "first": lambda spans: spans.starts,
    "middle": lambda spans: spans.starts
    + (spans.stops - spans.starts - 1).clip(0) // 2,
    "last": lambda spans: np.maximum(spans.stops - 1, spans.starts),
}

COUNTS_SCHEMA = "n_tokens long, n_crossing long, section_tokens array<long>"


def attribute_tokens(
    docs: DataFrame,
    section_lengths: Column,
    rule: str = "first",
    tokenizer_path: str | None = None,
    parse_special_tokens: bool = False,
) -> DataFrame:
    """Add `n_tokens`, `section_tokens` (a count per section) and `n_crossing` (tokens spanning a section boundary).

    `section_lengths` is an array of the lengths, in code points, of consecutive sections from the start of the text.
    A token belongs to the section that contains its `first`, `middle` or `last` character, depending on `rule`. The
    counts sum to `n_tokens` if the sections cover the text; tokens after the last section are not attributed to any.

    A null or empty text has no tokens. A null array means no sections, a null or negative length is an empty section,
    and sections are truncated at the end of the text. See the package docstring for shared rules. Requires no shuffle.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = distribute_encoder(
        docs.sparkSession, tokenizer_path, parse_special_tokens
    )

    @F.arrow_udf(COUNTS_SCHEMA)
    def count_tokens(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        chunks = [
            _join_tokens_to_sections(
                get_encoder().spans(texts[rows]), lengths[rows], rule
            )
            for rows in text_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    counts = count_tokens(
        encodable_text(), F.coalesce(section_lengths.cast("array<int>"), F.array())
    )
    output_cols = ("n_tokens", "section_tokens", "n_crossing")
    return with_derived_columns(
        docs, counts, lambda result: {name: result[name] for name in output_cols}
    )


def line_lengths() -> Column:
    """Return the length of each line, including its trailing line feed, as sections for `attribute_tokens`."""
    return F.transform(F.split(encodable_text(), "\n"), lambda line: F.length(line) + 1)


def attribute_to_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n", **options
) -> DataFrame:
    """Concatenate the `fields` of each record into `text`, and add `field_tokens`, a map from field to token count.

    A null field is treated as empty, and each separator counts toward the preceding field. See `attribute_tokens`
    for the other output columns and the `options`.
    """
    values = [
        F.make_valid_utf8(F.coalesce(F.col(field).cast("string"), F.lit("")))
        for field in fields
    ]
    lengths = F.array(*(F.length(value) + len(separator) for value in values))
    rendered = records.withColumns(
        {"text": F.concat_ws(separator, *values), "section_tokens": lengths}
    )
    with_counts = attribute_tokens(rendered, F.col("section_tokens"), **options)
    return with_counts.withColumn(
        "field_tokens", F.map_from_arrays(F.lit(list(fields)), "section_tokens")
    )


def _join_tokens_to_sections(
    spans: TokenSpans, section_lengths: pa.Array, rule: str
) -> pa.Array:
    """Merge-join tokens to sections and return the counts per text. Both inputs are sorted by text position."""
    lengths = section_lengths.flatten().fill_null(0).to_numpy().clip(0)
    section_bounds = sizes_to_offsets(section_lengths.value_lengths().to_numpy())
    text_indices = np.repeat(np.arange(len(section_lengths)), np.diff(section_bounds))
    offsets = sizes_to_offsets(lengths)
    shift = (spans.text_bounds - offsets[section_bounds])[text_indices]
    text_stops = spans.text_bounds[text_indices + 1]
    starts = np.minimum(offsets[:-1] + shift, text_stops)
    stops = np.minimum(offsets[1:] + shift, text_stops)

    token_positions = np.maximum.accumulate(ATTRIBUTION_RULES[rule](spans)).astype(
        np.int64
    )
    counts = np.searchsorted(token_positions, stops) - np.searchsorted(
        token_positions, starts
    )
    # Only the last token that starts before a boundary can cross it.
    last_tokens = np.searchsorted(spans.starts, stops) - 1
    last_tokens, boundaries = last_tokens[last_tokens >= 0], stops[last_tokens >= 0]
    crossing_tokens = np.unique(last_tokens[spans.stops[last_tokens] > boundaries])
    columns = {
        "n_tokens": np.diff(spans.token_bounds),
        "n_crossing": np.diff(np.searchsorted(crossing_tokens, spans.token_bounds)),
        "section_tokens": unflatten_lists(counts, section_bounds),
    }
    return pa.record_batch(columns).to_struct_array()

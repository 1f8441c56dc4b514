"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "found",
    "value",
    "bucket",
    "plan",
    "part",
    "size",
    "score",
    "kept",
    "shard",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, some containing two- and three-byte UTF-8 characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeEfghijklmnoé日", k=rng.randint(1, 7)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in `text`."""
    return text.encode().lower().decode()


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Build document rows from `texts`, assigning three sources round-robin."""
    return [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)]


# Covers nulls in every column; empty, blank and very long texts; a duplicate row; a duplicate id; and extreme ids.
EDGE_CASE_ROWS = [
    (-1, None, "odd"),
    (-2, "", None),
    (-3, " \t\r\n\v\f", ""),
    (-4, "word", None),
    (-5, "no\u00a0break\u2003wide \x00 😀 <|endoftext|> it's\n\n  12345 ", "odd"),
    (-6, random_text(-6, 30_000), "odd"),
    (-7, random_text(7_000, 120), "odd"),
    (-7, random_text(7_000, 120), "odd"),
    (-8, random_text(8_000, 90), "odd"),
    (-8, random_text(8_001, 90), None),
    (None, random_text(9_000, 100), "odd"),
    (None, None, None),
    (2**63 - 1, random_text(9_001, 20), "odd"),
    (-(2**63), random_text(9_002, 20), "odd"),
]


def documents(rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with extra columns whose names collide with operator columns."""
    return (
        make_df(SCHEMA, rows)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def assert_preserves_other_columns(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that the conflicting columns, except `replaced_columns`, pass through unchanged."""
    row = result.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )
    assert len(set(result.columns)) == len(result.columns)

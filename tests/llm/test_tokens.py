"""Test sequence packing and token counts against a reference tokenizer run on each full text."""

import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    documents,
    make_document_rows,
    random_text,
)
from topicmill.llm import rows as row_helpers
from topicmill.llm import tokenization
from topicmill.llm.packing import assemble_sequences, pack
from topicmill.llm.token_counts import (
    attribute_to_fields,
    attribute_tokens,
    line_lengths,
)
from topicmill.llm.tokenization import DEFAULT_TOKENIZER, Encoder

FRAGMENTS = [
    *" \n\t\r\x1f\x85\u00a0\u2003\u3000'.aé日😀1",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    reference = Tokenizer.from_file(str(tokenizer_file()))
    reference.encode_special_tokens = True
    return reference


@pytest.mark.parametrize(
    "name, special",
    [
        (DEFAULT_TOKENIZER, False),
        (DEFAULT_TOKENIZER, True),
        ("word_bpe_49k.json", False),
    ],
)
def test_encoder_ids_and_spans_match_reference_tokenizer(monkeypatch, name, special):
    monkeypatch.setattr(tokenization, "MEMORY_BYTES", 5_000)
    encoder = Encoder(tokenizer_file(name).read_text(), special)
    reference = Tokenizer.from_file(str(tokenizer_file(name)))
    reference.encode_special_tokens = not special

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        (ids, bounds), spans = encoder.ids(pa.array(texts)), encoder.spans(
            pa.array(texts)
        )
        for i, text in enumerate(texts):
            expected = reference.encode(text, add_special_tokens=False)
            token_slice = slice(*bounds[i : i + 2])
            assert list(ids[token_slice]) == expected.ids
            text_start = spans.text_bounds[i]
            assert (
                list(
                    zip(
                        spans.starts[token_slice] - text_start,
                        spans.stops[token_slice] - text_start,
                    )
                )
                == expected.offsets
            )

    check()


@pytest.mark.parametrize("broadcast_parts", [0, 100])
def test_pack_fills_sequences_and_round_trips_documents(
    spark, monkeypatch, tokenizer, broadcast_parts
):
    monkeypatch.setattr(row_helpers, "BROADCAST_ROWS", broadcast_parts)
    monkeypatch.setattr(row_helpers, "PARTS_PER_GROUP", 2)
    rows = (
        make_document_rows([random_text(seed, 7 * seed) for seed in range(30)])
        + EDGE_CASE_ROWS
    )
    chunks = sorted(
        pack(documents(rows), 1, 500).collect(),
        key=lambda chunk: (chunk.sequence_id, chunk.offset),
    )

    positions = [0, *accumulate(chunk.length for chunk in chunks)]
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        divmod(position, 500) for position in positions[:-1]
    ]
    assert all(0 < chunk.length <= 500 - chunk.offset for chunk in chunks)
    reconstructed = []
    for chunk in chunks:
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text, _ in rows
    ]
    assert reconstructed == [(doc_id, len(ids), ids) for doc_id, ids in expected]


@pytest.mark.parametrize(
    "count, last", [(10, [1, 1, 1, 1]), (9, [1, 1, 1, 200, 200, 200])]
)
def test_pads_last_sequence_only_if_length_is_not_power_of_two(spark, count, last):
    sequences = (
        assemble_sequences(
            pack(documents(make_document_rows([""] * count)), 1, 6), 200, 6
        )
        .sort("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [1] * 6,
        last,
    ]
    assert [
        boundary.doc_id for row in sequences for boundary in row.boundaries
    ] == list(range(count))


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_attributes_tokens_to_sections_by_rule(spark, tokenizer, rule):
    lengths = [3, 0, None, -2, 1, 7, 11, 5, 40]
    result = attribute_tokens(
        documents(make_document_rows(["unbelievable wordsmithing"]) + EDGE_CASE_ROWS),
        F.lit(lengths),
        rule,
    )
    section_by_position = [
        i for i, length in enumerate(lengths) for _ in range(length or 0)
    ]

    def get_section(position: int) -> int | None:
        return (
            section_by_position[position]
            if position < len(section_by_position)
            else None
        )

    for row in result.collect():
        spans = tokenizer.encode(row.text or "").offsets
        anchor_positions = [
            {"first": start, "middle": (start + end - 1) // 2, "last": end - 1}[rule]
            for start, end in spans
        ]
        counts = Counter(map(get_section, anchor_positions))
        assert row.n_tokens == len(spans)
        assert row.section_tokens == [counts[i] for i in range(len(lengths))]
        assert row.n_crossing == sum(
            get_section(start) != get_section(end - 1) for start, end in spans
        )
    assert_preserves_other_columns(result)


def test_line_and_field_token_counts_sum_to_document_total(spark):
    for row in attribute_tokens(documents(EDGE_CASE_ROWS), line_lengths()).collect():
        assert (len(row.section_tokens), sum(row.section_tokens)) == (
            (row.text or "").count("\n") + 1,
            row.n_tokens,
        )

    records_df = make_df(
        "title string, note string, text string",
        [("Hello world", None, "again and again")],
    )
    result = attribute_to_fields(
        records_df, ["title", "note", "text"], separator=" ", rule="last"
    ).first()
    assert result.text == "Hello world  again and again"
    assert (result.field_tokens, result.n_crossing) == (
        {"title": 3, "note": 0, "text": 3},
        1,
    )


def test_handles_empty_input_and_null_sections(spark):
    assert pack(documents([]), 1).collect() == []
    assert attribute_tokens(documents([]), line_lengths()).collect() == []
    result = attribute_tokens(
        documents(make_document_rows(["two words"])), F.lit(None)
    ).first()
    assert (result.n_tokens, result.section_tokens) == (2, [])

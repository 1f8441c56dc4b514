"""Compute token ids and their character spans using a tokenizer file from the `tokenizers` library."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicmill.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    flatten_lists,
    concat_ranges,
    flatten_texts,
    unflatten_lists,
)
from topicmill.llm.rows import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker memory budget for caching the token ids of words.
MEMORY_BYTES = 64 * 1024 * 1024
WORDS_PER_CALL = 1024


class TokenSpans(NamedTuple):
    """Character offsets of the tokens in a batch of concatenated texts."""

    starts: np.ndarray
    stops: np.ndarray
    # Token and character offsets of the start of each text, followed by the totals.
    token_bounds: np.ndarray
    text_bounds: np.ndarray


class Encoder:
    """Produces the same tokens as encoding each whole text, without added special tokens, truncation or padding.

    A plain byte-level tokenizer never merges whitespace into the preceding word, so texts are split at those points
    and each distinct word is encoded once. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, definition: str, parse_special_tokens: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special_tokens
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts`, as little-endian uint32, and the per-text offsets."""
        if self._token_bytes is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_bounds = flatten_texts(texts)
        word_bounds = _find_word_boundaries(data, text_bounds)
        words = split_bytes(data, word_bounds).dictionary_encode()
        (ids, id_bounds), codes = (
            flatten_lists(self._look_up(words.dictionary)),
            words.indices.to_numpy(),
        )
        counts = np.diff(id_bounds)[codes]
        return (
            ids[concat_ranges(id_bounds[codes], counts)],
            sizes_to_offsets(counts)[np.searchsorted(word_bounds, text_bounds)],
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return the character span of each token in non-null `texts`, including partially covered characters."""
        text_bounds = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        if self._token_bytes is None:
            offsets = [
                self._tokenizer.encode(text, add_special_tokens=False).offsets
                for text in texts.to_pylist()
            ]
            counts = [len(text_offsets) for text_offsets in offsets]
            spans = np.array([*chain.from_iterable(offsets)], np.int64).reshape(-1, 2)
            return TokenSpans(
                *(spans.T + np.repeat(text_bounds[:-1], counts)),
                sizes_to_offsets(counts),
                text_bounds
            )
        ids, token_bounds = self.ids(texts)
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(
            flatten_texts(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        return TokenSpans(
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            token_bounds,
            text_bounds,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`, encoding and caching any cache misses."""
        if self._known.nbytes > MEMORY_BYTES:
            # Evict the newer half: the words seen first tend to be the most frequent.
            self._known = self._known[: len(self._known) // 2]
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
        new_entries = pa.table({"word": misses, "ids": self._encode_words(misses)})
        self._known, lookup = pa.concat_tables(
            [self._known, new_entries]
        ), pa.concat_tables([hits, new_entries])
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup["word"].combine_chunks()))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            texts[start : start + WORDS_PER_CALL]
            for start in range(0, len(texts), WORDS_PER_CALL)
        ]
        encoded = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return unflatten_lists(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), flatten_texts(words)[1]
            ),
        )


def encodable_text() -> Column:
    """Return the document text sanitized for tokenization: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def distribute_encoder(
    spark: SparkSession, path: str | None, parse_special_tokens: bool
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker-local encoder. Only the driver needs the file.

    `path` defaults to `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": tokenizer_file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], parse_special_tokens)
        return state["encoder"]

    return get_encoder


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed after a known non-whitespace character."""
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace; 0xC3 to 0xDF are the UTF-8 lead bytes of that range.
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)

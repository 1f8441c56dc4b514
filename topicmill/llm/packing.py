"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import split_bytes, rebatch_by_bytes
from topicmill.llm.rows import with_partition_offsets
from topicmill.llm.scratch import store
from topicmill.llm.tokenization import Encoder, encodable_text, distribute_encoder

ID_BYTES = 4


def pack(
    docs: DataFrame,
    end_id: int,
    sequence_length: int = 2048,
    tokenizer_path: str | None = None,
    parse_special_tokens: bool = False,
) -> DataFrame:
    """Concatenate the documents' token IDs, appending `end_id` to each document, and split them into sequences.

    Returns one boundary record per document piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `ids` (little-endian unsigned 32-bit integers).
    Other input columns are ignored. Every sequence except the last is full. With `parse_special_tokens`, special token
    strings in the text are encoded as special tokens.

    Input order is preserved. A null or empty text produces only `end_id`, and duplicate rows are packed separately.
    See the package docstring for shared conventions.

    The first pass encodes and materializes each partition with running token counts. Prefix sums over the partition
    totals then give each document its global offset, and the second pass splits. No text or tokens are shuffled.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = distribute_encoder(
        docs.sparkSession, tokenizer_path, parse_special_tokens
    )
    encoded = store(
        docs.select(
            F.col("doc_id").cast("long"), encodable_text().alias("text")
        ).mapInArrow(
            partial(_encode_partition, encoder=encoder, end_id=end_id),
            "doc_id long, part int, part_offset long, doc_tokens long, ids binary",
        )
    )
    return (
        with_partition_offsets(encoded, F.col("doc_tokens"))
        .selectExpr("doc_id", "doc_tokens", "ids", "before + part_offset AS first")
        .withColumn(
            "sequence_id",
            # Using length(ids) here makes Spark load the IDs once per document instead of once per piece.
            F.explode(
                F.sequence(
                    F.expr(f"first div {sequence_length}"),
                    F.expr(
                        f"(first + length(ids) div {ID_BYTES} - 1) div {sequence_length}"
                    ),
                )
            ),
        )
        .withColumn("lead", F.col("sequence_id") * sequence_length - F.col("first"))
        .withColumn("start", F.expr("greatest(lead, 0)"))
        .withColumn(
            "length", F.expr(f"least(lead + {sequence_length}, doc_tokens) - start")
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "start - lead AS offset",
            f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * length)) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble the pieces from `pack` into rows of `sequence_id`, `ids`, `n_tokens` and `boundaries`.

    A short sequence is padded with `pad_id`, unless its length is a power of two. `n_tokens` excludes padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.array_repeat(
        F.lit(pad_id.to_bytes(ID_BYTES, "little")), pad_length.cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.array_join(F.concat("pieces.ids", padding).cast("array<string>"), "")
            .cast("binary")
            .alias("ids"),
            "n_tokens",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    total_tokens = 0
    for batch in rebatch_by_bytes(batches):
        ids, offsets = encoder().ids(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "part_offset": total_tokens + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": split_bytes(ids.view(np.uint8), ID_BYTES * offsets).cast(
                    pa.binary()
                ),
            }
        )
        total_tokens += len(ids)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including columns whose
names collide with an operator's own. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import queries
from topicmill.llm.line_dedup import drop_common_lines
from topicmill.llm.mixing import materialize_mix
from topicmill.llm.near_dedup import drop_near_duplicates
from topicmill.llm.scratch import ScratchDir, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, fitted to the folder's labels, scores below the quality threshold.

    Only the text counts, so nulls elsewhere change nothing and repeated rows stay or go together. A score just at the
    threshold stays. A null or empty text has the score of the model's bias.
    """
    scored = queries.with_quality_scores(
        _rename_passthrough_columns(docs), queries.read_table(spark, sf_dir, "labels")
    )
    return _restore_input_columns(
        docs, scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD)
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in five or more documents, and update `n_chars` for modified texts.

    The document with the largest id keeps the line. No rows are dropped, even if all their lines are removed, and null
    and empty texts are unchanged. Rows with the same id, including a null id, count as one document.
    """
    stripped = drop_common_lines(_rename_passthrough_columns(docs))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        stripped = stripped.withColumn(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("n_chars")),
        )
    return _restore_input_columns(docs, stripped)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each connected component.

    Documents are linked if they share at least 80% of their five-word shingles. Null ids rank last, and only one of
    several linked texts with the same id is kept. Texts that are null or have no words never match and are kept. Rows
    with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, returning zero, one or two copies of each.

    A null source is treated as a separate source, and null or empty texts count as zero words. Duplicate rows are
    sampled individually. Sampling is seeded, so reruns select the same texts.
    """
    return _restore_input_columns(
        docs,
        materialize_mix(queries.with_standard_mix(_rename_passthrough_columns(docs))),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into the pieces that make up training sequences, with their token ids.

    A null or empty text becomes a single end token, null ids are preserved, and every duplicate row is packed.
    """
    return queries.standard_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Null and empty texts are scored like any other and, if kept, become a single end token. The third stage removes
    duplicate rows, and an empty table produces no pieces.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchDir(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename the columns that no stage reads, so that columns added by an operator cannot overwrite them."""
    used_columns = ("doc_id", "text", "source", "n_chars")
    return docs.toDF(
        *(
            name if name in used_columns else f"other_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Select the columns of `docs` from an operator's `result`, restoring the original passthrough column names."""
    return result.select(*_rename_passthrough_columns(docs).columns).toDF(*docs.columns)

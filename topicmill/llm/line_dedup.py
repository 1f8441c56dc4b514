"""Line-level deduplication: remove long boilerplate lines that appear in many documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import let
from topicmill.llm.rows import row_key, text_or_empty, join_document_results
from topicmill.llm.scratch import ScratchDir, store
from topicmill.llm.words import WHITE_SPACE
from topicmill.operators.joins import join_groups


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least `min_length` code points that appears under at least `min_documents` distinct ids is kept
    only in the document with the largest id. All other lines keep their order and their exact bytes.

    A null or empty text counts as one empty line, and a null text stays null. Rows with the same `doc_id` count as one
    document, as do all rows with a null id, which sorts lowest. See the package docstring for shared conventions.

    Only 128-bit line hashes are aggregated; the texts are shuffled once, to join them with the positions to drop.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        lines_df = scratch.store(_hash_lines(docs, min_length))
        common_lines_df = (
            lines_df.select("line_hash", "key.doc_id")
            .distinct()
            .groupBy("line_hash")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .filter(F.col("documents") >= min_documents)
        )
        dropped_positions_df = store(
            join_groups(lines_df, common_lines_df, ["line_hash"])
            .filter("NOT key.doc_id <=> keeper")
            .groupBy("key")
            .agg(F.collect_set("position").alias("positions"))
        )
    return join_document_results(docs, dropped_positions_df, _build_output_columns)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(row_key().alias("key"), _split_lines().alias("lines"))
        .select("key", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn(
            "line_hash",
            F.unhex(F.md5(F.translate("line", ascii_uppercase, ascii_lowercase))),
        )
        .drop("line")
    )


def _build_output_columns(dropped: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped.positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: F.get(lines, position)), "\n"
        )

    return {
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped.positions), F.lit(0)).cast("long"),
        "text": F.when(dropped.isNull() | F.isnull("text"), F.col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
    }

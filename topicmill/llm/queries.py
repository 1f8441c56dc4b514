"""Predefined queries over a directory containing `documents`, `labels` and `embeddings` as NAME.parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.approximate_search import approximate_top_k
from topicmill.llm.exact_search import exact_top_k
from topicmill.llm.line_dedup import drop_common_lines
from topicmill.llm.mixing import plan_mix, assign_cyclic_weights
from topicmill.llm.near_dedup import group_near_duplicates
from topicmill.llm.packing import pack
from topicmill.llm.quality import fit_quality_model, score_quality
from topicmill.llm.rows import text_or_empty
from topicmill.llm.sharding import shuffle_into_shards, write_shards
from topicmill.llm.suffix_dedup import remove_duplicate_substrings
from topicmill.llm.token_counts import attribute_tokens, line_lengths
from topicmill.session import new_work_folder

# Minimum score for a document to be classified as good.
QUALITY_THRESHOLD = 0.7
# Token ID appended to every document in a training sequence.
EOS_TOKEN_ID = 1
NUM_SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `score` using a model fitted to the `quality` labels of the `docs` outside the holdout split."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(docs, fit_quality_model(docs, train_labels))


def with_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, cyclic source weights of 3, 1, 2 and at most two epochs per source."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, [3, 1, 2]), budget=1.5, max_repeats=2
    )


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with a checksum of their token IDs."""
    return pack(docs, EOS_TOKEN_ID, 2048, parse_special_tokens=True).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 400+ bytes, with a hash of the remaining text."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    pieces = standard_pieces(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% Jaccard similarity over four-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=80
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    mix_plan = with_standard_mix(read_table(spark, data_dir, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and list the written records."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return write_shards(sharded, new_work_folder(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `QUALITY_THRESHOLD`."""
    scored = with_quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts: total, first line, remaining lines and per line."""
    token_counts = attribute_tokens(
        read_table(spark, data_dir, "documents"), line_lengths(), rule="first"
    )
    return token_counts.selectExpr(
        "doc_id",
        "n_tokens",
        "section_tokens[0] AS lead_tokens",
        "n_tokens - section_tokens[0] AS body_tokens",
        "n_crossing",
        "section_tokens AS line_tokens",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's long lines that occur in at least five documents, and hash the remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=5, min_length=40
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by integer inner product for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20, recall=0.96
    )

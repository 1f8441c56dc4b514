"""Entry points for the corpus operators. Each command reads Parquet and writes a new Parquet directory."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    suffix_dedup,
    token_counts,
)
from topicmill.llm.approximate_search import approximate_top_k
from topicmill.llm.exact_search import exact_top_k


def train_quality(
    spark: SparkSession, documents: str, labels: str, model: str, label: str = "quality"
) -> None:
    """Train the quality classifier on a table of doc_id and binary (0/1) labels, and save the model."""
    labels_df = spark.read.parquet(labels).select("doc_id", F.col(label).alias("label"))
    quality.fit_quality_model(spark.read.parquet(documents), labels_df).save(
        spark, model
    )


def filter_quality(
    spark: SparkSession, documents: str, model: str, output: str, min_score: float = 0.7
) -> None:
    """Score documents with a saved classifier and write those that meet the minimum score, with their scores."""
    scored_df = quality.score_quality(
        spark.read.parquet(documents), quality.QualityModel.load(spark, model)
    )
    scored_df.filter(F.col("score") >= min_score).write.parquet(output)


def strip_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = 5,
    min_length: int = 40,
) -> None:
    """Remove long boilerplate lines that appear in many documents."""
    line_dedup.drop_common_lines(
        spark.read.parquet(documents), min_documents, min_length
    ).write.parquet(output)


def strip_passages(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 400
) -> None:
    """Remove long substrings that occur more than once."""
    suffix_dedup.remove_duplicate_substrings(
        spark.read.parquet(documents), min_bytes
    ).drop("kept_bytes").write.parquet(output)


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    near_dedup.drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, percent
    ).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> None:
    """Downsample or upsample documents so that word counts per source match a table of source weights."""
    plan_df = mixing.plan_mix(
        spark.read.parquet(documents),
        spark.read.parquet(weights),
        budget,
        max_repeats,
        seed,
    )
    mixing.materialize_mix(plan_df).write.parquet(output)


def shard(
    spark: SparkSession, documents: str, output: str, shards: int, seed: int = 0
) -> None:
    """Shuffle the documents into shards with equal row counts."""
    sharding.write_shards(
        sharding.shuffle_into_shards(spark.read.parquet(documents), shards, seed),
        output,
    )


def count_tokens(
    spark: SparkSession, documents: str, output: str, tokenizer: str | None = None
) -> None:
    """Count tokens per document and per line."""
    docs = spark.read.parquet(documents)
    counts_df = token_counts.attribute_tokens(
        docs, token_counts.line_lengths(), tokenizer_path=tokenizer
    )
    counts_df.drop("text").write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    end_id: int,
    pad_id: int = 0,
    length: int = 2048,
    tokenizer: str | None = None,
) -> None:
    """Pack token ids into training sequences and write them with their document boundaries."""
    segments_df = packing.pack(spark.read.parquet(documents), end_id, length, tokenizer)
    packing.assemble_sequences(segments_df, pad_id, length).write.parquet(output)


def neighbours(
    spark: SparkSession,
    vectors: str,
    queries: str,
    output: str,
    k: int,
    recall: float | None = None,
) -> None:
    """Run a top-k inner product search: exact on integer-quantized vectors, or approximate if --recall is set."""
    input_dfs = spark.read.parquet(vectors), spark.read.parquet(queries)
    (
        exact_top_k(*input_dfs, k)
        if recall is None
        else approximate_top_k(*input_dfs, k, recall)
    ).write.parquet(output)

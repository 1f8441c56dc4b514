"""Text classifier for unwanted messages, trained on labels derived from recipients' block lists.

The model is naive Bayes over word presence. Feature hashing maps words to a fixed number of
buckets, so model size is bounded regardless of vocabulary, training is a single aggregation, and
scoring needs no shuffle and works on streams.
"""

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import distinct_words
from topicmill.functions.time import utc_date
from topicmill.moderation.delivery import IS_BLOCKED, IS_MESSAGE
from topicmill.operators.evaluation import area_under_roc
from topicmill.session import materialize
from topicmill.sources.inputs import LOG_ORDER, POSITION_COLUMNS
from topicmill.sources.tables import VersionedTable, replace_table

NUM_BUCKETS = 1 << 17
# Bucket reserved for the bias term: the log-odds of a message with no known words.
BIAS_BUCKET = NUM_BUCKETS
# Additive smoothing: pseudo-observations at the average block rate are added to each bucket, which
# shrinks the weights of rare words toward zero.
PRIOR_PSEUDO_COUNT = 30


def label_messages(screened: DataFrame) -> DataFrame:
    """Return the valid messages with a boolean `blocked` label."""
    return screened.filter(IS_MESSAGE).selectExpr(
        *LOG_ORDER, "message", f"{IS_BLOCKED} AS blocked"
    )


class UnwantedTextModel:
    """Naive Bayes model persisted as a table of log-odds weights, with at most `NUM_BUCKETS` + 1 rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.weights = VersionedTable(spark, path, "bucket int, weight double")

    def train(self, labelled: DataFrame) -> None:
        """Fit the model on the `message` and `blocked` columns and overwrite the stored weights."""
        bucket_counts = materialize(
            labelled.select("blocked", F.explode(_hash_features()).alias("bucket"))
            .groupBy("bucket")
            .agg(
                F.count_if("blocked").alias("unwanted"),
                F.expr("count_if(NOT blocked) AS wanted"),
            )
        )
        word_counts = bucket_counts.filter(f"bucket != {BIAS_BUCKET}")
        block_rate = (
            word_counts.selectExpr(
                "(sum(unwanted) + 1) / (sum(unwanted + wanted) + 2)"
            ).first()[0]
            or 0.5
        )
        log_ratio_sql = f"ln((unwanted / {block_rate}D + {PRIOR_PSEUDO_COUNT}) / (wanted / {1 - block_rate}D + {PRIOR_PSEUDO_COUNT}))"
        weight_sql = f"if(bucket = {BIAS_BUCKET}, ln((unwanted + 1) / (wanted + 1)), {log_ratio_sql})"
        self.weights.replace(
            bucket_counts.selectExpr("bucket", f"{weight_sql} AS weight")
        )

    def score(self, messages: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1. Higher means the `message` is more likely to be blocked."""
        weights = [0] * (NUM_BUCKETS + 1)
        for bucket, weight in self.weights.read().collect():
            weights[bucket] = weight
        weight_array = F.from_json(
            F.lit(json.dumps(weights, separators=(",", ":"))), "array<double>"
        )
        log_odds = F.aggregate(
            _hash_features(), F.lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
        )
        return messages.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _hash_features() -> Column:
    word_buckets = F.transform(
        distinct_words("message"), lambda word: F.pmod(F.hash(word), NUM_BUCKETS)
    )
    return F.array_append(word_buckets, BIAS_BUCKET)


def train_and_score(labelled: DataFrame, test_from: date, output_dir: str) -> DataFrame:
    """Train on messages before `test_from` (UTC) and score the rest. Save the model, scores and ROC AUC."""
    is_training = utc_date("log_time") < test_from
    labelled = materialize(labelled)
    model = UnwantedTextModel(labelled.sparkSession, f"{output_dir}/model")
    model.train(labelled.filter(is_training))
    scores = model.score(labelled.filter(~is_training)).select(
        *POSITION_COLUMNS, "blocked", "score"
    )
    scores = replace_table(scores, f"{output_dir}/scores")
    replace_table(area_under_roc(scores, "blocked", "score"), f"{output_dir}/quality")
    return scores

"""Predict a product's category from its text fields, so that uncategorized products can be recommended sensibly.

Each word casts a weighted vote for the categories in which it is common. The model is a sparse table that is
trained by aggregation and applied by a join, so neither the vocabulary nor the set of categories has to fit
in one machine's memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import distinct_words
from topicmill.operators.evaluation import accuracy
from topicmill.operators.joins import join_groups
from topicmill.session import materialize
from topicmill.sources.tables import VersionedTable, replace_table

# A word votes for a category only if at least this share of the product names that use it are in that category.
MIN_CATEGORY_SHARE = 0.1
# Added to a word's total count to down-weight rare words, such as those seen with a single product name.
VOTE_SMOOTHING = 3
# Votes are scaled to integers so that their sum does not depend on row order.
VOTE_SCALE = 1_000_000


def extract_word_features(products: DataFrame) -> DataFrame:
    """Return the model input: the `words` feature column plus `file_id`, `name` and `category`."""
    words = distinct_words("name", "description", "brand", "tags")
    return products.select("file_id", "name", "category", words.alias("words"))


def is_holdout() -> Column:
    """Return a predicate that holds out 3/16 of product names, including all their loads, for evaluation."""
    return F.expr("left(md5(name), 1) IN ('0', '1', '2')")


class CategoryModel:
    """A persisted table of votes. The null-word row holds the fallback category for products with no known word."""

    def __init__(self, spark: SparkSession, path: str):
        self.votes = VersionedTable(
            spark, path, "word string, voted_category string, vote bigint"
        )

    def train(self, products: DataFrame) -> None:
        """Train and overwrite the stored model. A product name counts once per word, however often it was loaded."""
        products = products.withColumnRenamed("category", "voted_category")
        word_category_counts = materialize(
            products.select("name", "voted_category", F.explode("words").alias("word"))
            .groupBy("word", "voted_category")
            .agg(F.count_distinct("name").alias("names"))
        )
        word_totals = word_category_counts.groupBy("word").agg(
            F.sum("names").alias("all_names")
        )
        votes = (
            join_groups(word_category_counts, word_totals, ["word"])
            .filter(f"names >= {MIN_CATEGORY_SHARE} * all_names")
            .selectExpr(
                "word",
                "voted_category",
                f"ceil({VOTE_SCALE} * pow(names / (all_names + {VOTE_SMOOTHING}), 2)) AS vote",
            )
        )
        fallback_category = (
            products.groupBy("voted_category")
            .count()
            .orderBy(F.desc("count"), "voted_category")
            .limit(1)
        )
        self.votes.replace(
            votes.unionByName(fallback_category, allowMissingColumns=True)
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Replace `words` with `predicted_category`, which is null only if the training set was empty."""
        votes = self.votes.read()
        top_categories = (
            products.select("file_id", F.explode("words").alias("word"))
            .join(votes, "word")
            .groupBy("file_id", "voted_category")
            .agg(F.sum("vote").alias("total"))
            .groupBy("file_id")
            .agg(F.expr("max((total, voted_category)).voted_category AS winner"))
        )
        fallback_category = (
            votes.filter("word IS NULL").select("voted_category").scalar()
        )
        return (
            products.join(top_categories, "file_id", "left")
            .withColumn("predicted_category", F.coalesce("winner", fallback_category))
            .drop("words", "winner")
        )


def train_and_predict(products: DataFrame, folder: str) -> DataFrame:
    """Predict uncategorized and holdout products after training on the rest. Saves model, predictions and accuracy."""
    products = materialize(extract_word_features(products))
    is_training = F.col("category").isNotNull() & ~is_holdout()
    model = CategoryModel(products.sparkSession, f"{folder}/model")
    model.train(products.filter(is_training))
    predictions = replace_table(
        model.predict(products.filter(~is_training)), f"{folder}/predictions"
    )
    replace_table(
        accuracy(predictions, "category", "predicted_category"), f"{folder}/quality"
    )
    return predictions

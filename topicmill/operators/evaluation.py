"""Model evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_STEPS = 100_000


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the class counts and the ROC AUC, which is null unless both classes are present.

    Scores must be between 0 and 1. They are quantized to bins of width `1 / SCORE_STEPS`, which bounds the
    size of the curve aggregated in a single task. Tied pairs get half weight.
    """
    bins_df = df.groupBy(F.floor(F.col(score_col) * SCORE_STEPS).alias("step")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    concordant_pairs_sql = """aggregate(
        sort_array(collect_list(struct(step, positives, negatives))),
        struct(0D AS below, 0D AS pairs),
        (so_far, step) -> struct(
            so_far.below + step.negatives AS below,
            so_far.pairs + step.positives * (so_far.below + step.negatives / 2) AS pairs)
    ).pairs"""
    return bins_df.selectExpr(
        "sum(positives) AS positive_count",
        "sum(negatives) AS negative_count",
        f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives)) AS area_under_roc",
    )


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with the number of labelled rows and the fraction of them predicted correctly."""
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col))
    return df.dropna(subset=[label_col]).agg(
        F.count("*").alias("labelled_count"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )

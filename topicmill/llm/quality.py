"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of hashed n-grams. Word n-grams capture topic. Word shape n-grams capture writing style
and generalize to words and languages missing from the training data. Each indicator is scaled by its log-count ratio
between the two classes, and a linear model with hinge loss is fitted by dual coordinate descent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.batches import (
    sizes_to_offsets,
    distinct,
    text_slices,
    unflatten_lists,
)
from topicmill.llm.rows import text_or_empty
from topicmill.llm.scratch import ScratchDir
from topicmill.llm.words import TokenizedTexts, ngram_hashes, splitmix64_mix, tokenize

WORD_NGRAMS, WORD_FEATURES = (1, 2), 1 << 19
SHAPE_NGRAMS = (1, 2, 3, 4)
SHAPE_FEATURES = 1 << 17
NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES
# (Maximum L2 norm, damping) per feature family. Damping keeps a few n-grams from weighing as much as many.
WORD_SCALE, SHAPE_SCALE = (1, 400), (2, 10)

# A word's shape records which of these byte classes it contains. All other ASCII characters form one extra class.
NON_ASCII = bytes(range(128, 256))
BYTE_CLASSES = (
    ascii_lowercase.encode() + NON_ASCII,
    ascii_uppercase.encode(),
    digits.encode(),
    b".,",
    b"!?",
)
SHORT_WORD_BYTES = 4

CALIBRATION_FOLDS = 3
MAX_EPOCHS, TOLERANCE = 30, 0.05

MODEL_SCHEMA = "ratios binary, weights binary, bias double"


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier of fixed size: two 32-bit floats for each of the `NUM_FEATURES` features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Return the linear score for one text."""
        return (
            float(
                self.weights[features]
                @ _scale_features(features, self.ratios).astype(float)
            )
            + self.bias
        )

    def as_table(self) -> pa.Table:
        """Serialize the model to a single-row table matching `MODEL_SCHEMA`."""
        return pa.table(
            {
                "ratios": [self.ratios.tobytes()],
                "weights": [self.weights.tobytes()],
                "bias": [self.bias],
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        spark.createDataFrame(self.as_table()).write.parquet(path)

    @classmethod
    def of_row(cls, row: Row) -> "QualityModel":
        """Deserialize a model from a row produced by `as_table`."""
        return cls(
            np.frombuffer(row.ratios, np.float32),
            np.frombuffer(row.weights, np.float32),
            row.bias,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        return cls.of_row(spark.read.parquet(path).first())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_indicators: int = 8_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a model to the texts in `docs` that `labels(doc_id, label)` marks as good (1) or bad (0).

    Training runs in a single task on a deterministic random sample of whole texts, limited to `max_rows` rows and
    `max_indicators` n-grams in total. `cost` is the SVM's C parameter, which trades hinge loss against regularization.
    Margins are calibrated to log-odds on held-out folds of the sample.

    Labels other than 0 and 1, null IDs and IDs with conflicting labels are ignored. If either class is missing, every
    text is scored with the smoothed positive class prior, which is 0.5 when there are no labels.
    """
    sample_key = F.xxhash64(F.col("doc_id").cast("long")).alias("draw")
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .orderBy(sample_key)
        .limit(max_rows)
    )

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = list(_extract_features(texts))
        return unflatten_lists(
            np.concatenate(features),
            sizes_to_offsets([len(indices) for indices in features]),
        )

    with ScratchDir(docs.sparkSession) as scratch:
        labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = scratch.store(
            labelled.select(
                sample_key, "label", featurize("text").alias("features")
            ).distinct()
        )
        sizes = (
            sample.groupBy("draw")
            .agg(F.sum(F.size("features") + 1).alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        cutoff = np.searchsorted(np.cumsum(sizes["size"]), max_indicators, "right")
        if cutoff < len(sizes):
            sample = sample.filter(F.col("draw") < sizes["draw"][cutoff].as_py())
        single_group = sample.withColumn("tie", F.xxhash64("features")).groupBy(
            F.lit("sample")
        )
        model_rows = single_group.applyInArrow(
            lambda table: _fit_sample(table, cost).as_table(), MODEL_SCHEMA
        ).collect()
    return (
        QualityModel.of_row(model_rows[0])
        if model_rows
        else _fit_class_prior(np.empty(0, bool))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is good, computed from its full text and no other column.

    Null texts and texts without words have no n-grams and are scored by the bias alone. Identical texts get identical
    scores. See the package docstring for shared conventions. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                np.fromiter(
                    map(
                        QualityModel(*broadcast_model.value).margin,
                        _extract_features(texts),
                    ),
                    float,
                )
            )
        )

    return docs.withColumn("score", score(text_or_empty()))


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct feature indices of each text."""
    for text_slice in text_slices(texts):
        words = tokenize(texts[text_slice])
        families = (
            (words.hashes(), WORD_NGRAMS, 0, WORD_FEATURES),
            (_hash_word_shapes(words), SHAPE_NGRAMS, WORD_FEATURES, SHAPE_FEATURES),
        )
        ngrams = [
            (n, (ngram_hashes(hashes, n) % num_buckets + offset).astype(np.int32))
            for hashes, ngram_sizes, offset, num_buckets in families
            for n in ngram_sizes
        ]
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            yield distinct(
                np.concatenate(
                    [indices[start : max(stop - n + 1, start)] for n, indices in ngrams]
                )
            )


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape: its byte classes, whether it is short, and whether it repeats the previous word."""
    class_bits = np.full(256, 1 << len(BYTE_CLASSES), np.uint8)
    for class_index, class_bytes in enumerate(BYTE_CLASSES):
        class_bits[list(class_bytes)] = 1 << class_index
    sizes = np.fromiter(map(len, words.vocabulary), np.int64)
    masks = np.bitwise_or.reduceat(
        class_bits[np.frombuffer(b"".join(words.vocabulary), np.uint8)],
        sizes_to_offsets(sizes)[:-1],
    )
    is_repeat = np.zeros(len(words.codes) + 1, bool)
    is_repeat[1:-1] = words.codes[1:] == words.codes[:-1]
    is_repeat[words.bounds] = False
    return splitmix64_mix(
        ((masks.astype(np.uint64) * 2 + (sizes <= SHORT_WORD_BYTES)) * 2)[words.codes]
        + is_repeat[:-1]
    )


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale indicators by their log-count ratios, bounding the word and shape norms regardless of text length."""
    values = ratios[features]
    shape_start = np.searchsorted(features, WORD_FEATURES)
    for family, (max_norm, damping) in zip(
        (values[:shape_start], values[shape_start:]), (WORD_SCALE, SHAPE_SCALE)
    ):
        family *= max_norm / np.sqrt(family @ family + damping)
    return values


def _fit_sample(sample: pa.Table, cost: float) -> QualityModel:
    examples = [features.values.to_numpy() for features in sample["features"]]
    order = np.lexsort((sample["tie"], sample["draw"]))
    labels = sample["label"].to_numpy()[order] == 1
    if labels.all() or not labels.any():
        return _fit_class_prior(labels)
    return _fit_calibrated([examples[row] for row in order], labels, cost)


def _fit_class_prior(labels: np.ndarray) -> QualityModel:
    return QualityModel(
        *np.zeros((2, NUM_FEATURES), np.float32),
        float(np.log((labels.sum() + 1) / ((~labels).sum() + 1))),
    )


def _fit_calibrated(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )
    margins = np.empty(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        train_rows, holdout_rows = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        model = _fit_nbsvm(
            [examples[row] for row in train_rows], labels[train_rows], cost
        )
        margins[holdout_rows] = [model.margin(examples[row]) for row in holdout_rows]
    slope, intercept = _platt_scaling(margins, labels).tolist()
    model = _fit_nbsvm(examples, labels, cost)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def _fit_nbsvm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Compute log-count ratios, then minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for features, label in zip(examples, labels.astype(int)):
        counts[label, features] += 1
    # Smooth in proportion to the class priors so that unseen features get a log-count ratio of zero.
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    neg_log_counts, pos_log_counts = np.log1p(counts / class_priors.astype(np.float32))
    ratios = pos_log_counts - neg_log_counts

    values = [_scale_features(features, ratios) for features in examples]
    signs = np.where(labels, 1.0, -1.0).tolist()
    # Fix the bias at the mean label so that texts with little evidence fall back to the class priors.
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = float(np.mean(signs))
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)).tolist():
            gradient = (
                signs[row] * (weights.take(examples[row]) @ values[row] + bias) - 1
            )
            if (gradient < 0 and duals[row] < cost) or (
                gradient > 0 and duals[row] > 0
            ):
                dual = min(
                    max(duals[row] - gradient / (values[row] @ values[row] or 1), 0.0),
                    cost,
                )
                delta, duals[row] = (dual - duals[row]) * signs[row], dual
                weights[examples[row]] += delta * values[row]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept mapping margins to log-odds. A weak prior keeps them near 1 and 0 with few labels."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    l2_penalty = 0.1
    coefs = prior
    for _ in range(100):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + l2_penalty * (coefs - prior)
        )
        coefs = coefs - step / max(1.0, np.abs(step).max())
    return coefs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""NBSVM quality classifier: a support vector machine on binary n-gram features scaled by naive Bayes log-count ratios.

The model follows Wang and Manning (2012) and is trained with dual coordinate descent (Hsieh et al., 2008).
"""

import string
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import select_id_and_text, make_text_udf
from touchline.llm.words import Words, run_start_mask, mix64, sorted_distinct
from touchline.sources.folders import materialize

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
# Maps margins of +1 and -1 to scores of 0.95 and 0.05.
_SCORE_SLOPE = np.log(19)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:")
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                n
                for n, chars in enumerate(_CHAR_CLASSES)
                if byte > 127 or chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHAPE_HASHES = mix64(np.arange(1, 129, dtype=np.uint64) << 32)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract each text's distinct hashed n-grams as sorted pairs of text index and feature index.

    Features are word unigrams and bigrams, two-byte suffixes, and word-shape bigrams and 4-grams. A shape encodes the
    classes of a word's first and last characters and whether it repeats the previous word, so it generalises to unseen
    words.
    """
    words = Words.scan(texts)
    hashes, data = words.hashes(), words.data
    last_bytes = data[words.ends - 1]
    suffixes = data[words.ends - 2].astype(np.uint64) << 8 | last_bytes
    shapes = _SHAPE_HASHES[
        _BYTE_TO_CHAR_CLASS[data[words.starts]] << 4
        | _BYTE_TO_CHAR_CLASS[last_bytes] << 1
        | run_start_mask(hashes)
    ]
    pair_arrays = []
    for tokens, size in (
        (hashes, 1),
        (hashes, 2),
        (suffixes, 1),
        (shapes, 2),
        (shapes, 4),
    ):
        ngrams, text_idx = words.ngrams(tokens, size)
        pair_arrays.append(
            text_idx << FEATURE_BITS | (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
        )
    pairs = sorted_distinct(
        np.concatenate(pair_arrays).astype(
            np.min_scalar_type(len(texts) * NUM_FEATURES - 1)
        )
    )
    return (pairs >> FEATURE_BITS).astype(np.int32), (
        pairs & (NUM_FEATURES - 1)
    ).astype(np.int32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_idx, features = extract_ngram_features(texts)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), features
    )


def log_count_ratios(
    examples: Sequence[np.ndarray], targets: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in positive versus negative examples."""
    counts = np.full((2, NUM_FEATURES), smoothing)
    for features, target in zip(examples, targets, strict=True):
        counts[int(target > 0), features] += 1
    negative, positive = np.log(counts / counts.sum(axis=1, keepdims=True))
    return positive - negative


def fit_linear_svm(
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 1000,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge)`` by dual coordinate descent.

    Each example is an array of feature indices, with values taken from ``scales``. A shrinking heuristic skips
    examples whose dual variables stay at a bound until the active set converges. Warns if the projected gradient
    still exceeds ``tolerance`` after ``max_epochs``.
    """
    weights, bias = np.zeros(len(scales)), 0.0
    hessian_diag = [
        float(np.square(scales[features]).sum()) + 1 for features in examples
    ]
    duals = [0.0] * len(examples)
    all_rows = list(range(len(examples)))
    active_rows = all_rows
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            features, target = examples[row].astype(np.intp), targets[row]
            values = scales[features]
            current_weights = weights[features]
            gradient = target * (current_weights @ values + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step, duals[row] = target * (dual - duals[row]), dual
                weights[features] = current_weights + step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient <= tolerance and len(active_rows) == len(all_rows):
            return weights, bias
        active_rows = updated_rows if max_gradient > tolerance else all_rows
    warnings.warn(
        f"The classifier has not converged in {max_epochs} epochs.",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights, bias


@dataclass(frozen=True)
class QualityModel:
    """A linear model with a bias and one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the sigmoid of each text's scaled margin."""
        text_idx, features = extract_ngram_features(texts)
        margins = np.bincount(text_idx, self.weights[features], len(texts)) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins))

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1], where 0.5 or more is the positive class. Null and empty texts use only the bias."""
        return make_text_udf(self.scores, "double")(text)

    def classify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the full text's ``score`` and ``predicted`` (1 if ``score >= 0.5``) to every row, including duplicates.

        Existing columns with those names are replaced. Requires no shuffle. Empty input produces empty output.
        """
        scored = docs.withColumn("score", self.score(text_column))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    cost: float = 0.1,
    max_examples: int = 10_000,
    max_indicators: int = 20_000_000,
) -> QualityModel:
    """Train a binary classifier on the documents whose ids appear in ``labels``.

    Training uses a sample selected by id hash, limited to ``max_examples`` full documents and ``max_indicators``
    n-grams in total. Null ids, labels other than 0 or 1 and ids with conflicting labels are excluded; duplicate ids
    count once. Null texts are treated as empty. With no training examples, every score is 0.5.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    sampled_labels = (
        labels.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(label_column).cast("int").alias("label"),
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("label") + F.max("label") - 1).alias("sign"))
        .where(F.col("sign") != 0)
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    sample = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("draw"), "sign")
        .agg(F.min("text").alias("text"))
        .select(
            "draw",
            "sign",
            make_text_udf(_extract_feature_lists, "array<int>")("text").alias(
                "features"
            ),
        )
    )
    sizes = (
        sample.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_indicators
    ]
    rows = (
        (
            sample.where(F.col("draw") < int(over_limit[0]))
            if len(over_limit)
            else sample
        )
        .toArrow()
        .sort_by("draw")
    )
    examples = [features.values.to_numpy() for features in rows["features"]]
    targets = rows["sign"].to_numpy().astype(float)
    ratios = log_count_ratios(examples, targets)
    weights, bias = fit_linear_svm(examples, targets, ratios, cost)
    return QualityModel((weights * ratios).astype(np.float32), float(bias))

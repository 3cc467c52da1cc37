"""Score text quality with regularised quadratic discriminant analysis (QDA).

Each text is represented by a small feature vector of transformed statistics. High- and low-quality
texts are each modelled as a multivariate Gaussian, with the covariance shrunk towards a diagonal
matrix. The score is the difference between the two log densities, converted to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm import arrays
from tillwise.llm.batches import map_slices, sanitize_text

# Byte classes used for character counts. Any ASCII byte not listed here counts as a symbol.
_BYTE_CLASSES = {
    "symbol": b"",
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "letter": bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]),
    "digit": b"0123456789",
    "stop": b".,",
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
}
SIZE_STATISTICS = ("words", "word_length", "line_length")
RATIO_STATISTICS = (
    "symbols",
    "capitals",
    "digits",
    "stops",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
)
# To stabilise variance, sizes are log-transformed and ratios are arcsine-square-root-transformed.
STATISTICS = SIZE_STATISTICS + RATIO_STATISTICS


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``statistics`` column with each full text's :data:`STATISTICS`, treating null as empty."""
    features = map_slices(
        sanitize_text(text), lambda: _compute_statistics, "array<double>", 2 << 20
    )
    return docs.withColumn("statistics", features)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    ``whitener`` is the inverse Cholesky factor of the covariance. ``log_weight`` is the unnormalised
    log prior minus half the log determinant of the covariance.
    """

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, n_rows: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            np.log(n_rows) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_distances = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_weight - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary QDA classifier. Falls back to the smoothed ``prior`` of label 1 if a class was unseen."""

    classes: tuple[Gaussian, Gaussian] | None
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        if self.classes is None:
            return np.full(len(features), self.prior)
        negative, positive = self.classes
        return arrays.sigmoid(
            positive.log_density(features) - negative.log_density(features)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] to each row from :func:`with_statistics`, including empty texts."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_matrix(statistics)))

        scores = map_slices(F.col("statistics"), lambda: score_batch, "double")
        return features_df.withColumn("score", scores)


def fit_quality(
    features_df: DataFrame, label: str, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on the rows from :func:`with_statistics` whose label is 0 or 1.

    Other rows are ignored, and rows are not deduplicated. ``shrinkage`` is the weight given to the
    overall feature variances in each class covariance. Tasks emit only aggregated moments.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1")
    labelled_df = features_df.select(
        column(label).cast("int").alias("label"), "statistics"
    )
    moments_df = (
        labelled_df.filter(F.col("label").isin(0, 1))
        .mapInArrow(_sum_moments, "cell bigint, moment double")
        .groupBy("cell")
        .agg(F.sum("moment"))
    )
    moments = _zero_moments()
    for flat_index, moment in moments_df.collect():
        moments.flat[flat_index] = moment
    n_negative, n_positive = moments[:, 0, 0]
    prior = (n_positive + 1) / (n_negative + n_positive + 2)
    if not (n_negative and n_positive):
        return QualityModel(None, prior)

    shrinkage_target = np.diag(
        np.maximum(_mean_and_covariance(moments.sum(axis=0))[1].diagonal(), 1e-3)
    )
    classes = []
    for class_moments in moments:
        mean, covariance = _mean_and_covariance(class_moments)
        shrunk_covariance = (1 - shrinkage) * covariance + shrinkage * shrinkage_target
        classes.append(Gaussian.of(class_moments[0, 0], mean, shrunk_covariance))
    return QualityModel(tuple(classes), prior)


def _zero_moments() -> np.ndarray:
    """Return a zeroed per-label accumulator for ``outer(x, x)``, where ``x = [1, *statistics]``."""
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in batches:
        features = np.insert(_to_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return arrays.flat(statistics).reshape(-1, len(STATISTICS))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    byte_counts = _count_byte_classes(texts)
    non_space_chars = (
        arrays.byte_lengths(texts) - byte_counts["space"] - byte_counts["continuation"]
    )

    codes, n_words, vocabulary = arrays.split_words(pc.ascii_lower(texts))
    text_indices = arrays.row_indices(n_words)
    distinct_words, top_word_count = _distinct_and_top_counts(
        text_indices, codes, len(texts)
    )
    short_words = arrays.row_sums(
        (arrays.byte_lengths(vocabulary) <= 3)[codes], n_words
    )

    same_text = text_indices[1:] == text_indices[:-1]
    left = codes[:-1][same_text]
    right = codes[1:][same_text]
    n_bigrams = np.maximum(n_words - 1, 0)
    bigram_hashes = (arrays.hash_keys(left, right) >> np.uint64(32)).astype(np.int64)
    distinct_bigrams, _ = _distinct_and_top_counts(
        text_indices[1:][same_text], bigram_hashes, len(texts)
    )

    lines = pc.split_pattern(texts, "\n")
    is_non_empty = arrays.byte_lengths(lines.flatten()) > 0
    n_lines = arrays.row_sums(is_non_empty, arrays.list_lengths(lines))
    line_codes = pc.dictionary_encode(lines.flatten()).indices.to_numpy()[is_non_empty]
    distinct_lines, _ = _distinct_and_top_counts(
        arrays.row_indices(n_lines), line_codes, len(texts)
    )

    ratios = {
        "words": (n_words, 1),
        "word_length": (non_space_chars, n_words),
        "line_length": (n_words, n_lines),
        "symbols": (byte_counts["symbol"], non_space_chars),
        "capitals": (
            byte_counts["capital"],
            byte_counts["capital"] + byte_counts["letter"],
        ),
        "digits": (byte_counts["digit"], non_space_chars),
        "stops": (byte_counts["stop"], non_space_chars),
        "short_words": (short_words, n_words),
        "distinct_words": (distinct_words, n_words),
        "top_word": (top_word_count, n_words),
        "doubled_words": (arrays.row_sums(left == right, n_bigrams), n_bigrams),
        "repeated_pairs": (n_bigrams - distinct_bigrams, n_bigrams),
        "repeated_lines": (n_lines - distinct_lines, n_lines),
    }
    values = {
        name: numer / np.maximum(denom, 1) for name, (numer, denom) in ratios.items()
    }
    transformed = [np.log1p(values[name]) for name in SIZE_STATISTICS]
    transformed += [np.arcsin(np.sqrt(values[name])) for name in RATIO_STATISTICS]
    return arrays.matrix_to_lists(np.column_stack(transformed))


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    n_classes = len(_BYTE_CLASSES)
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, arrays.byte_lengths(texts)
    )
    flat_indices += byte_to_class[arrays.flatten_bytes(texts)]
    counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T, strict=True))


def _distinct_and_top_counts(
    rows: np.ndarray, codes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct 32-bit codes and the count of its most frequent code."""
    composite_keys, counts = np.unique(rows << 32 | codes, return_counts=True)
    max_counts = np.zeros(size, np.int64)
    np.maximum.at(max_counts, composite_keys >> 32, counts)
    return np.bincount(composite_keys >> 32, minlength=size), max_counts

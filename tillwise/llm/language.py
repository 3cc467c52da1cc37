"""Language identification by hierarchical classification.

Each text is represented by a feature vector (profile) of hashed byte trigrams. A one-vs-one linear
SVM classifier predicts the language family. A second classifier, trained only on the languages in
that family, then predicts the language.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import column
from tillwise.llm import arrays
from tillwise.llm.batches import map_slices, sanitize_text, with_struct_fields
from tillwise.llm.workspace import Workspace

UNDETERMINED = "und"
# ISO 639-1 codes by family. Unlisted languages share one fallback family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_PROFILE_BITS = 11
_PROFILE_SIZE = 1 << _PROFILE_BITS
_SLICE_ROWS = 512


@dataclass(frozen=True)
class Panel:
    """One-vs-one classifier: a row of ``weights`` per label pair, positive for the first label."""

    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, profiles: np.ndarray, labels: np.ndarray) -> "Panel":
        """Train one binary SVM per pair of labels, using only the rows with those labels."""
        classes = np.unique(labels)
        svm_weights = [
            _fit_linear_svm(profiles, (labels == positive) * 1.0 - (labels == negative))
            for positive, negative in combinations(classes, 2)
        ]
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, _PROFILE_SIZE)
        )

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the label with the most pairwise votes and a confidence from its minimum margin.

        The confidence is 0.5 on the decision boundary and 0.98 on the SVM margin. It breaks ties.
        """
        votes = np.zeros((len(profiles), len(self.labels)))
        min_margins = np.full(votes.shape, np.inf)
        pairs = combinations(range(len(self.labels)), 2)
        for (positive, negative), margins in zip(
            pairs, self.weights @ profiles.T, strict=True
        ):
            for label, label_margins in ((positive, margins), (negative, -margins)):
                votes[:, label] += label_margins > 0
                min_margins[:, label] = np.minimum(min_margins[:, label], label_margins)
        confidence = arrays.sigmoid(4 * min_margins)
        best_indices = (votes + confidence / 2).argmax(axis=1)
        return (
            self.labels[best_indices],
            confidence[np.arange(len(profiles)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (None without training data) and one language classifier per family."""

    families: Panel | None
    languages: Mapping[str, Panel]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and confidence for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families is not None:
            profiles = _build_trigram_profiles(texts)
            has_letter = _has_letter(texts)
            families, family_scores = self.families.decide(profiles)
            for family, classifier in self.languages.items():
                mask = has_letter & (families == family)
                predictions[mask], language_scores = classifier.decide(profiles[mask])
                scores[mask] = family_scores[mask] * language_scores
        fields = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score`` (0 to 1), computed from each row's full text.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model had no training data. Rows are classified independently, without a shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._plain())

        def make_predict_fn():
            family_params, language_params = broadcast_model.value
            classifiers = {
                family: Panel(*params) for family, params in language_params.items()
            }
            return LanguageModel(
                family_params and Panel(*family_params), classifiers
            ).classify

        schema = "lang_pred string, score double"
        predictions = map_slices(
            sanitize_text(text), make_predict_fn, schema, max_rows=_SLICE_ROWS
        )
        return with_struct_fields(docs, predictions, "lang_pred", "score")

    def keep_identified(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
        wrapped_df = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= min_score
        )
        return self.predict(wrapped_df).filter(is_identified).select("row.*")

    def _plain(self) -> tuple:
        """Return the model as plain arrays, which executors can unpickle without this package."""
        language_params = {
            name: (clf.labels, clf.weights) for name, clf in self.languages.items()
        }
        return (
            self.families and (self.families.labels, self.families.weights),
            language_params,
        )


def fit_languages(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_rows: int = 6000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit the model on a sample of at most ``max_rows`` labelled rows, balanced across languages.

    The sample depends only on the texts and labels. Rows with no label or no letters are ignored,
    and duplicate rows count once. Only the fitted weights are collected to the driver.
    """
    labelled_df = docs.select(
        column(label).alias("label"), sanitize_text(text).alias("text")
    ).dropna()
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    family_map = F.from_json(F.lit(json.dumps(family_by_code)), "map<string, string>")
    family = F.coalesce(F.try_element_at(family_map, F.col("label")), F.lit(""))
    # Each row trains both the family classifier (null "panel") and its family's language classifier.
    training_targets = F.array(
        F.struct(F.lit(None).cast("string").alias("panel"), family.alias("label")),
        F.struct(family.alias("panel"), "label"),
    )
    with Workspace() as workspace:
        model_rows = (
            _sample_profiles(labelled_df, max_rows, workspace)
            .select("place", "packed", F.inline(training_targets))
            .groupBy("panel")
            .applyInArrow(
                _fit_classifier, "panel string, labels array<string>, weights binary"
            )
            .collect()
        )
    classifiers = {
        name: Panel(
            np.array(labels),
            np.frombuffer(weights, np.float32).reshape(-1, _PROFILE_SIZE),
        )
        for name, labels, weights in model_rows
    }
    return LanguageModel(classifiers.pop(None, None), classifiers)


def _sample_profiles(
    labelled_df: DataFrame, max_rows: int, workspace: Workspace
) -> DataFrame:
    """Return the ``label`` and ``packed`` profile of each language's lowest-hash distinct texts."""
    # Materialize the counts so Spark knows their size and broadcasts them if small.
    label_counts = workspace.store(
        labelled_df.groupBy("label").agg(F.count("*").alias("rows"))
    )
    # Estimate the row's rank by hash within its language, without sorting.
    approx_rank = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52) * F.col("rows")
    packed = map_slices(
        F.col("text"), lambda: _pack_profiles, "binary", max_rows=_SLICE_ROWS
    )
    return (
        labelled_df.join(label_counts, "label")
        .withColumn("place", approx_rank)
        .filter(F.col("place") < max_rows / max(label_counts.count(), 1))
        .distinct()
        .select("place", "label", packed.alias("packed"))
        .dropna()
        .orderBy("place", "label")
        .limit(max_rows)
    )


def _fit_classifier(lessons: pa.Table) -> pa.Table:
    lessons = lessons.sort_by([("place", "ascending"), ("label", "ascending")])
    packed = arrays.flatten_bytes(lessons["packed"].combine_chunks())
    profiles = packed.view(np.float16).reshape(-1, _PROFILE_SIZE).astype(np.float32)
    classifier = Panel.fit(profiles, lessons["label"].to_numpy())
    fields = {
        "labels": [list(classifier.labels)],
        "weights": [classifier.weights.tobytes()],
    }
    return pa.table({"panel": lessons["panel"][:1], **fields})


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008).

    Rows with target 0 are ignored, and class weights are balanced. There is no intercept, since it
    would dominate the weak signal from a short text.
    """
    indices = np.flatnonzero(targets)
    rng = np.random.default_rng(0)
    upper_bounds = {
        sign: cost * len(indices) / (2 * (targets == sign).sum()) for sign in (-1, 1)
    }
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    for _ in range(30):
        max_step = 0.0
        for i in rng.permutation(indices):
            # Profiles have unit norm, so the gradient gives the exact step without scaling.
            gradient = targets[i] * (features[i] @ weights) - 1
            step = (
                min(max(duals[i] - gradient, 0.0), upper_bounds[targets[i]]) - duals[i]
            )
            if step:
                duals[i] += step
                weights += np.float32(step * targets[i]) * features[i]
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _pack_profiles(texts: pa.Array) -> pa.Array:
    profiles = [
        profile.tobytes()
        for profile in _build_trigram_profiles(texts).astype(np.float16)
    ]
    return pa.array(profiles, pa.binary(), mask=~_has_letter(texts))


def _build_trigram_profiles(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized square roots of trigram counts, treating ASCII non-letters as spaces."""
    padded = pc.binary_join_element_wise(
        "  ", pc.utf8_lower(texts).cast(pa.string()), "  ", ""
    )
    symbol_by_byte = np.arange(256, dtype=np.uint32)
    symbol_by_byte[: ord("a")] = symbol_by_byte[ord("z") + 1 : 128] = 0
    symbols = symbol_by_byte[arrays.flatten_bytes(padded)]
    trigrams = symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]
    bins = np.repeat(
        np.arange(len(texts)) << _PROFILE_BITS, arrays.byte_lengths(padded)
    )[1:-1]
    bins += trigrams * np.uint32(0x9E3779B1) >> (32 - _PROFILE_BITS)
    counts = np.bincount(bins, minlength=len(texts) * _PROFILE_SIZE).reshape(
        -1, _PROFILE_SIZE
    )
    counts[:, 0] = 0  # The all-space trigram hashes to this bin.
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )

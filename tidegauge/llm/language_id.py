"""Two-stage language identification: predict the language family, then the language within it.

Each stage uses voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. An SVM for two similar languages is trained only on that pair, so its weights focus on the
features that distinguish them. Training uses a bounded sample; inference uses each full text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    when,
    xxhash64,
)

from tidegauge.llm.arrays import map_slices
from tidegauge.llm.frames import text_or_empty

UNDETERMINED = "und"

# Language families, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# Training set limits: labelled texts per language, and number of languages.
MAX_ROWS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256

# Texts scoring below this are too close to a decision boundary; the filter treats them as unknown.
MIN_SCORE = 0.05

FEATURE_BITS = 14

# The penalty for margin violations (C), and the number of training epochs.
SVM_COST = 10.0
SVM_EPOCHS = 12

# Masks for the first 1 to 4 bytes of a window, and an odd hash multiplier for each n-gram length.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)

_WINDOWS_PER_STEP = 1 << 16
_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Training features are stored as sparse vectors: the indices and values of the nonzero entries.
_SPARSE_ENTRY_DTYPE = np.dtype([("index", "<u2"), ("value", "<f4")])
SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one linear SVMs, with one row of ``weights`` per pair of ``classes``, in order."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[SparseFeatures]]
    ) -> OneVsOneClassifier:
        """Fit a binary SVM for each pair of classes."""
        classes = sorted(examples)
        pairs = combinations([examples[name] for name in classes], 2)
        weights = [_fit_svm(positive, negative) for positive, negative in pairs]
        return cls(classes, np.array(weights, np.float32))

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its minimum margin, which also breaks ties."""
        num_classes = len(self.classes)
        if num_classes == 1:
            return self.classes[0], 1.0
        margins: list[list[float]] = [[] for _ in range(num_classes)]
        pair_margins = zip(
            combinations(range(num_classes), 2), (self.weights @ features).tolist()
        )
        for (i, j), margin in pair_margins:
            margins[i].append(margin)
            margins[j].append(-margin)
        class_scores = [
            (sum(margin > 0 for margin in row), min(row)) for row in margins
        ]
        best = max(class_scores)
        return self.classes[class_scores.index(best)], best[1]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: Column | str) -> Column:
        """Classify the full text and return a struct of ``lang_pred``, ``score`` and ``family``.

        The score is the minimum margin across both stages, clipped to [0, 1]. A text that is null
        or has no letters gets ``und`` with score 0, as does every text if the model is empty. Rows
        are classified independently, so duplicates and other columns do not affect the result.
        """
        fields = [
            ("lang_pred", pa.string()),
            ("score", pa.float64()),
            ("family", pa.string()),
        ]

        def classify_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._classify, texts.to_pylist()), pa.struct(fields))

        return_type = "lang_pred string, score double, family string"
        return map_slices(
            _null_if_no_letters(text), lambda: classify_batch, return_type
        )

    def _classify(self, text: str | None) -> tuple[str, float, str | None]:
        if text is None or not self.languages:
            return UNDETERMINED, 0.0, None
        features = _extract_features(text)
        family, family_margin = self.families.winner(features)
        language, language_margin = self.languages[family].winner(features)
        return language, max(0.0, min(family_margin, language_margin, 1.0)), family


def train_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = MAX_ROWS_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on up to ``rows_per_language`` distinct labelled texts with letters per language.

    The texts with the smallest hashes are selected, so the sample is independent of ids and
    partitioning, and duplicate texts count only once.
    """
    examples: dict[str, dict[str, list[SparseFeatures]]] = {}
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    for language, _, serialized in sorted(
        _sample_per_language(docs, text_col, lang_col, rows_per_language)
    ):
        language_examples = examples.setdefault(
            family_by_language.get(language, language), {}
        ).setdefault(language, [])
        if len(language_examples) < rows_per_language:
            entries = np.frombuffer(serialized, _SPARSE_ENTRY_DTYPE)
            language_examples.append((entries["index"], entries["value"]))
    family_examples = {
        family: sum(members.values(), []) for family, members in examples.items()
    }
    language_classifiers = {
        family: OneVsOneClassifier.fit(members) for family, members in examples.items()
    }
    return LanguageIdentifier(
        OneVsOneClassifier.fit(family_examples), language_classifiers
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    languages: Sequence[str] | None = None,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``least_score``.

    ``languages`` defaults to all languages seen in training. An empty model cannot classify
    anything, so in that case every text that contains a letter is kept.
    """
    if not identifier.languages:
        return docs.filter(_null_if_no_letters(text_col).isNotNull())
    prediction = identifier.predict(text_col)
    is_allowed = (
        prediction["lang_pred"].isin(*languages)
        if languages
        else prediction["family"].isNotNull()
    )
    return docs.filter(is_allowed & (prediction["score"] >= least_score))


def _sample_per_language(
    docs: DataFrame, text_col: str, lang_col: str, sample_size: int
) -> list[Row]:
    """Collect (language, hash, features) for just over ``sample_size`` distinct texts per language.

    Each language's hash cutoff comes from an approximate distinct count, which avoids shuffling
    all of a language's rows to a single task.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string"), _null_if_no_letters(text_col)
    )
    labelled_df = (
        labelled_df.toDF("lang", "text").dropna().withColumn("hash", xxhash64("text"))
    )
    counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("hash"))
    counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES} values, more than can be learned"
        )
    if not counts:
        return []
    fractions = lit([(1.2 * sample_size + 20) / count for count in counts.values()])
    fraction = map_from_arrays(lit(list(counts)), fractions)[col("lang")]
    sample_df = labelled_df.filter(
        col("hash") / float(2**64) + 0.5 < fraction
    ).distinct()
    features = map_slices(col("text"), lambda: _extract_sparse_features, "binary")
    return sample_df.select("lang", "hash", features).collect()


def _null_if_no_letters(text: Column | str) -> Column:
    valid_text = make_valid_utf8(text_or_empty(text))
    return when(valid_text.rlike(r"\p{L}"), valid_text)


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed n-grams (a unit vector)."""
    words = text.lower().encode().translate(_BLANK_NON_LETTERS).split()
    data = b" ".join([b"", *words, b"\0\0\0"])
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    counts = 0
    for start in range(0, len(windows), _WINDOWS_PER_STEP):
        ngrams = windows[start : start + _WINDOWS_PER_STEP].copy() & _NGRAM_MASKS
        buckets = ngrams * _NGRAM_MULTIPLIERS >> (32 - FEATURE_BITS)
        counts += np.bincount(buckets.ravel(), minlength=1 << FEATURE_BITS).astype(
            np.float32
        )
    return np.sqrt(counts / np.float32(len(_NGRAM_MASKS) * len(windows)))


def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    serialized = []
    for features in map(_extract_features, texts.to_pylist()):
        indices = np.flatnonzero(features)
        serialized.append(
            np.rec.fromarrays(
                [indices, features[indices]], _SPARSE_ENTRY_DTYPE
            ).tobytes()
        )
    return pa.array(serialized, pa.binary())


def _fit_svm(
    positive: Sequence[SparseFeatures], negative: Sequence[SparseFeatures]
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [*positive, *negative]
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(examples))
    diagonal_term = 0.5 / SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for i in rng.permutation(len(examples)):
            (indices, values), label = examples[i], 1 if i < len(positive) else -1
            gradient = (
                label * (weights[indices] @ values) - 1 + diagonal_term * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + diagonal_term)):
                duals[i] += step
                weights[indices] += step * label * values
    return weights

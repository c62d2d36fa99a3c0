"""Hierarchical language identification: predict the family first, then the language within it.

Each text is represented as a vector of hashed character n-gram frequencies. Both levels use one-vs-one linear
support vector machines (SVMs) with voting. An SVM that separates only two closely related languages can use all
its weights for their differences, and no SVM is needed between languages from different families.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manyfit.llm.arrays import from_list_array, sums, to_list_array
from manyfit.llm.frames import map_texts
from manyfit.llm.text import code_points, append_suffix, map_characters

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

# Limits the number of pairwise SVMs, and therefore the model size.
MAX_LANGUAGES = 128

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 3
_SPACE = 0x20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One SVM per pair of `classes`, in `combinations` order. A positive margin is a vote for the first class."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and a confidence based on its minimum margin, which also breaks ties."""
        n_classes = len(self.classes)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf, np.float32)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(2 * margins.min(axis=2).astype(np.float64))) / 2
        predicted_idx = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return (
            np.array(self.classes, object)[predicted_idx],
            confidence[np.arange(len(features)), predicted_idx],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-level model with a family classifier and one language classifier per family."""

    families: _OneVsOneClassifier
    languages: dict[str, _OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        max_examples: int = 1_000,
        penalty: float = 1.0,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null `lang` and a `text` containing at least one letter.

        Each SVM is fitted in its own task, on a sample of at most `max_examples` distinct texts per class. `penalty`
        is the cost of a margin violation (the SVM's C). With no usable training rows, the model always predicts 'und'.
        """
        labelled = docs.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        ).select("lang", "text")
        labelled = labelled.withColumn("draw", F.xxhash64("text"))
        text_counts = dict(
            labelled.groupBy("lang")
            .agg(F.count_distinct("draw"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        hierarchy: dict[str, list[str]] = {}
        for language in sorted(text_counts):
            hierarchy.setdefault(family_by_language.get(language, language), []).append(
                language
            )

        # Each entry is (family, positive languages, negative languages). The family is None at the top level.
        class_pairs = [
            (None, hierarchy[first], hierarchy[second])
            for first, second in combinations(hierarchy, 2)
        ]
        class_pairs += [
            (family, [a], [b])
            for family, members in hierarchy.items()
            for a, b in combinations(members, 2)
        ]
        weights = _fit_pairwise_svms(
            _sample_per_language(labelled, text_counts, max_examples),
            class_pairs,
            max_examples,
            penalty,
        )

        def build_classifier(
            family: str | None, classes: Sequence[str]
        ) -> _OneVsOneClassifier:
            return _OneVsOneClassifier(
                list(classes), weights[[pair[0] == family for pair in class_pairs]]
            )

        return cls(
            build_classifier(None, hierarchy),
            {
                family: build_classifier(family, members)
                for family, members in hierarchy.items()
            },
        )

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns, `lang_pred`, a confidence `score` from 0 to 1, and `family` for each row.

        A text that is null or has no letters gets 'und', a score of 0 and a null family. Each row is classified
        independently using only its full text. A result column replaces any `keep` column with the same name.
        """
        return map_texts(
            docs, self._predict, "lang_pred string, score double, family string", keep
        )

    def _predict(self, texts: pa.StringArray) -> list:
        features = _extract_features(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        has_letter = features.any(axis=1)
        if self.languages:
            families[has_letter], scores[has_letter] = self.families.decide(
                features[has_letter]
            )
        for family, classifier in self.languages.items():
            in_family = families == family
            languages[in_family], confidence = classifier.decide(features[in_family])
            scores[in_family] *= confidence
        return [
            pa.array(languages, pa.string()),
            scores,
            pa.array(families, pa.string()),
        ]


def _extract_features(texts: pa.StringArray) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies.

    Each row is a unit vector, or all zeros if the text has no letters.
    """
    codes, offsets = code_points(append_suffix(texts, " " * _MAX_NGRAM_LENGTH))
    letters = map_characters(
        codes, lambda c: ord(c.lower()[0]) if c.isalpha() else _SPACE, np.uint32
    )
    is_letter = letters != _SPACE
    is_ngram_end = is_letter | np.roll(is_letter, 1)
    row_offsets = np.repeat(
        np.arange(len(texts)) << _FEATURE_BITS, sums(is_ngram_end, offsets)
    )

    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    ngram_hashes = np.zeros(len(letters), np.uint32)
    for lag in range(_MAX_NGRAM_LENGTH):
        ngram_hashes ^= (ngram_hashes >> 15) + np.roll(letters, lag)
        ngram_hashes *= _HASH_MULTIPLIER
        counts += np.bincount(
            row_offsets + (ngram_hashes[is_ngram_end] >> 32 - _FEATURE_BITS),
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sample_per_language(
    labelled: DataFrame, text_counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts per language and extract their features.

    The texts with the lowest hash (`draw`) are selected, and `place` is their rank within the language.
    """
    # Prefilter to about twice the required sample size, so the window below processes a bounded number of rows.
    cutoffs = [
        (language, 2**64 * (2 * max_examples / n_texts - 0.5))
        for language, n_texts in text_counts.items()
    ]
    cutoffs = F.broadcast(
        labelled.sparkSession.createDataFrame(cutoffs, "lang string, cut double")
    )
    sample = (
        labelled.join(cutoffs, "lang")
        .filter("draw <= cut")
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= max_examples)
    )

    def featurize(texts: pa.StringArray) -> list:
        return [
            to_list_array(
                _extract_features(texts).ravel(),
                np.arange(len(texts) + 1) << _FEATURE_BITS,
            )
        ]

    return map_texts(
        sample, featurize, "features array<float>", ["lang", "draw", "place"]
    )


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: Sequence[tuple], max_examples: int, penalty: float
) -> np.ndarray:
    """Fit one row of SVM weights per class pair. Each class's sample quota is split evenly among its languages."""
    assignments = [
        (svm_id, language, label, max(max_examples // len(languages), 1))
        for svm_id, (_, positive, negative) in enumerate(class_pairs)
        for label, languages in ((1, positive), (-1, negative))
        for language in languages
    ]
    assignments = F.broadcast(
        sample.sparkSession.createDataFrame(
            assignments, "machine int, lang string, sign int, places int"
        )
    )

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
        features = (
            from_list_array(examples["features"])[0]
            .to_numpy()
            .reshape(len(examples), -1)
        )
        weights = _fit_svm(features, examples["sign"].to_numpy(), penalty)
        return pa.table({"machine": examples["machine"][:1], "weights": [weights]})

    examples = sample.join(assignments, "lang").filter("place <= places")
    svms = examples.groupBy("machine").applyInArrow(
        fit, "machine int, weights array<float>"
    )
    weights = from_list_array(svms.toArrow().sort_by("machine")["weights"])[
        0
    ].to_numpy()
    return weights.reshape(len(class_pairs), 1 << _FEATURE_BITS)


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float, max_epochs: int = 50
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    dual_coefs = [0.0] * len(labels)
    diagonal_term = 1 / (2 * penalty)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            label = int(labels[i])
            gradient = (
                label * float(features[i] @ weights) - 1 + diagonal_term * dual_coefs[i]
            )
            step = max(-gradient / (1 + diagonal_term), -dual_coefs[i])
            if step:
                dual_coefs[i] += step
                weights += step * label * features[i]
                max_step = max(max_step, abs(step))
        if max_step < 1e-3:
            break
    return weights

"""Toxicity scoring for texts that may be obfuscated with leetspeak, spacing or repetition.

Texts are first normalised by `deobfuscation`. Their features (`cues`), which are words and word prefixes, then feed a
noisy-OR model: each feature occurrence has an independent probability of making a document toxic. A few abusive words
therefore count as much in a long text as in a short one. The probabilities are fitted to document labels by
expectation-maximisation, which explains away harmless words that merely co-occur with abusive ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sort_and_limit_duplicates,
    sort_and_deduplicate,
    sums,
    to_list_array,
)
from manyfit.llm.deobfuscation import CharacterModel
from manyfit.llm.frames import map_texts
from manyfit.llm.text import binary_array, hash_spans, split_words, utf8_bytes
from manyfit.operators.partitioning import build_lookup_table

# Word prefixes of these byte lengths are also features, so that inflected forms share weights.
_STEM_BYTES = range(3, 9)

# Cap each feature's count per text, so that repetition cannot make a weak feature decisive.
_MAX_REPEATS = 8

# Minimum number of toxic examples containing a feature. Almost every example has rare words the model would overfit to.
_MIN_EXAMPLES = 2

# Minimum fraction of a feature's occurrences that must be in toxic examples.
_MIN_SHARE = 0.3

# The probability that a document with no known features is toxic.
_LEAK_PROBABILITY = 0.005

# Smoothing pseudo-count added to each feature's count in clean documents.
_CLEAN_PRIOR = 2.0

# Maximum discount on each feature's expected count, which favours one stem over its many inflected forms.
# The discount is phased in, because features that always co-occur each start with a small expected count.
_DISCOUNT = 0.25

# Each toxic example contributes at most this many of its top-ranked features to the fit.
_FEATURES_PER_EXAMPLE = 48

_BATCH_BYTES = 2**20
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier holding the deobfuscation model, the feature hashes and their activation probabilities."""

    characters: CharacterModel
    cues: pd.Index
    strengths: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_features: int = 50_000,
    ) -> "ToxicityModel":
        """Fit the character model on all `docs`, and the features on those marked 0 or 1 in `labels` (`doc_id`, `toxic`).

        Samples at most `max_examples` labelled ids; an id with conflicting labels counts as toxic. At most
        `max_features` features are fitted. With fewer than two toxic examples, every text gets the same low score.
        """
        char_model = CharacterModel.fit(docs)
        valid_labels = labels.where(
            "doc_id IS NOT NULL AND CAST(toxic AS double) IN (0, 1)"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
        )
        sample = build_lookup_table(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        examples = docs.select("doc_id", "text").join(sample, "doc_id")
        toxic_docs = examples.where("toxic")
        clean_docs = examples.where("NOT toxic")

        def featurize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
            return sort_and_limit_duplicates(
                *_extract_features(char_model.restore(texts)), _MAX_REPEATS
            )

        def count_clean_features(texts: pa.StringArray) -> tuple:
            return np.unique(featurize(texts)[0], return_counts=True)

        def count_toxic_features(texts: pa.StringArray) -> tuple:
            hashes, offsets = featurize(texts)
            _, n_examples = np.unique(
                sort_and_deduplicate(hashes, offsets)[0], return_counts=True
            )
            return *np.unique(hashes, return_counts=True), n_examples

        batch_bytes = 4 * _BATCH_BYTES
        clean_counts = map_texts(
            clean_docs,
            count_clean_features,
            "cue long, n_clean long",
            piece_bytes=batch_bytes,
        )
        toxic_counts = map_texts(
            toxic_docs,
            count_toxic_features,
            "cue long, n_toxic long, n_examples long",
            piece_bytes=batch_bytes,
        )
        totals = examples.agg(F.count_if("toxic"), F.count("*")).first()
        candidates = _select_toxic_features(
            toxic_counts, clean_counts, (totals[0] + 1) / (totals[1] + 2), max_features
        )
        vocabulary = pd.Index(candidates["cue"])

        def encode_top_features(texts: pa.StringArray) -> list:
            indices, offsets = _lookup_features(char_model.restore(texts), vocabulary)
            lengths = np.minimum(np.diff(offsets), _FEATURES_PER_EXAMPLE)
            return [
                to_list_array(
                    indices[concat_ranges(offsets[:-1], lengths)].astype(np.int32),
                    lengths_to_offsets(lengths),
                )
            ]

        encoded = map_texts(
            toxic_docs,
            encode_top_features,
            "places array<int>",
            piece_bytes=_BATCH_BYTES,
        )
        encoded = (
            encoded.groupBy("places")
            .count()
            .orderBy(F.xxhash64("places"))
            .limit(max_examples)
            .toArrow()
        )
        weights = _fit_noisy_or(
            encoded["places"],
            encoded["count"].to_numpy(),
            candidates["n_clean"].to_numpy(),
        )
        return cls(
            char_model,
            vocabulary[weights > _LEAK_PROBABILITY],
            weights[weights > _LEAK_PROBABILITY],
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `keep` columns, toxicity probability (`score`) and matched feature count (`n_cues`).

        A null or empty text has no features and gets the minimum score. Each row is scored independently, using only
        its full text. Result columns overwrite `keep` columns of the same name.
        """

        def score_texts(texts: pa.StringArray) -> list:
            indices, offsets = _lookup_features(
                self.characters.restore(texts), self.cues
            )
            return [_noisy_or(self.strengths[indices], offsets), np.diff(offsets)]

        return map_texts(
            docs, score_texts, "score double, n_cues long", keep, _BATCH_BYTES
        )


def _extract_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and prefix hashes of deobfuscated texts, and the per-text offsets."""
    data, offsets = utf8_bytes(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words = split_words(binary_array(cleaned, offsets).view(pa.string()))
    n_features = 1 + np.clip(
        words.ends - words.starts - _STEM_BYTES.start + 1, 0, len(_STEM_BYTES)
    )
    word_offsets = lengths_to_offsets(n_features)
    ends = concat_ranges(words.starts + _STEM_BYTES.start, n_features)
    # Include the trailing space to distinguish a whole word from an identical prefix of a longer word.
    ends[word_offsets[1:] - 1] = words.ends + 1
    return (
        hash_spans(words.data, np.repeat(words.starts, n_features), ends).view(
            np.int64
        ),
        word_offsets[words.offsets],
    )


def _lookup_features(
    texts: pa.StringArray, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each deobfuscated text's sorted `vocabulary` indices, with repeats capped, and the per-text offsets."""
    hashes, offsets = _extract_features(texts)
    indices = vocabulary.get_indexer(hashes)
    return sort_and_limit_duplicates(
        indices[indices >= 0],
        lengths_to_offsets(sums(indices >= 0, offsets)),
        _MAX_REPEATS,
    )


def _select_toxic_features(
    toxic_counts: DataFrame,
    clean_counts: DataFrame,
    base_rate: float,
    max_features: int,
) -> pd.DataFrame:
    """Select features associated with toxic documents, by descending likelihood ratio against the base rate."""
    counts = toxic_counts.unionByName(clean_counts, allowMissingColumns=True).fillna(0)
    counts = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_examples", "n_clean"))
    )
    counts = counts.where(F.col("n_examples") >= _MIN_EXAMPLES)
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    toxic_rate = n_toxic / (n_toxic + n_clean + _CLEAN_PRIOR)
    log_ratio = n_toxic * F.log(toxic_rate / base_rate) + n_clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    top_features = (
        counts.where(toxic_rate > max(base_rate, _MIN_SHARE))
        .orderBy(log_ratio.desc(), "cue")
        .limit(max_features)
    )
    return top_features.toArrow().to_pandas()


def _noisy_or(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return -np.expm1(np.log1p(-_LEAK_PROBABILITY) + sums(np.log1p(-weights), offsets))


def _fit_noisy_or(
    toxic_features: pa.ChunkedArray,
    n_toxic: np.ndarray,
    n_clean: np.ndarray,
    n_iter: int = 60,
) -> np.ndarray:
    """Estimate activation probabilities from the feature lists of toxic documents and feature counts in clean ones."""
    indices, offsets = from_list_array(toxic_features)
    indices = indices.to_numpy()
    doc_indices = parent_indices(offsets)
    n_trials = (
        np.bincount(indices, n_toxic[doc_indices], len(n_clean))
        + n_clean
        + _CLEAN_PRIOR
    )
    weights = np.full(len(n_clean), 0.5)
    for iteration in range(n_iter):
        posterior_scale = n_toxic / _noisy_or(weights[indices], offsets)
        expected_counts = weights * np.bincount(
            indices, posterior_scale[doc_indices], len(n_clean)
        )
        weights = (
            expected_counts**2
            / (expected_counts + _DISCOUNT * (iteration + 1) / n_iter)
            / n_trials
        )
    return weights

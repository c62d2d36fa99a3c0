"""Quality filtering by weak supervision.

Each rule is a labelling function that thresholds one text metric and votes good, votes bad or abstains. No labels are
needed: expectation-maximisation estimates each rule's accuracy on good and bad documents from the agreement between
rules across the corpus (Dawid and Skene, 1979). Documents are filtered on their posterior probability of being good,
so a single unreliable rule cannot reject a document, but several reliable ones can.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    sort_and_deduplicate,
    sums,
)
from manyfit.llm.frames import PassthroughColumns, map_texts, row_key
from manyfit.llm.text import code_points, hash_windows, map_characters, split_words
from manyfit.operators.partitioning import build_lookup_table
from manyfit.storage import materialize

SIGNALS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters that are one of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of eight that occurs more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_echoed_words": "words that equal the word before",
    "n_symbol_words": "words that begin or end with a symbol",
    "n_exclaimed_words": "words that end with an exclamation mark",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
}

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8
_OTHER, _SMALL, _CAPITAL, _DIGIT, _SYMBOL = range(5)

# Votes are aggregated by pattern, so limiting the rules bounds the number of distinct patterns.
MAX_RULES = 12


class QualityRule(NamedTuple):
    """Votes good if `measure`, a SQL expression over the signals, is <= `good_up_to`, and bad if > `bad_above`."""

    name: str
    measure: str
    good_up_to: float
    bad_above: float

    def vote(self) -> Column:
        metric = F.expr(self.measure)
        return (
            F.when(metric <= self.good_up_to, 1)
            .when(metric > self.bad_above, -1)
            .otherwise(0)
            .cast("byte")
        )


DEFAULT_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03, 0.1),
    QualityRule("symbol_words", "try_divide(n_symbol_words, n_words)", 0.03, 0.15),
    QualityRule("few_letters", "1 - try_divide(n_letters, word_chars)", 0.1, 0.25),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.05, 0.25),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", 0.15, 0.5),
    QualityRule("exclamations", "try_divide(n_exclaimed_words, n_words)", 0.05, 0.25),
    QualityRule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3, 4),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    QualityRule("echoed_words", "try_divide(n_echoed_words, n_words)", 0.05, 0.2),
    QualityRule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.2,
        0.3,
    ),
)

# Documents matching this condition are rejected regardless of the votes.
HARD_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Priors: most documents are good, and a rule rarely flags a good document but detects only some kinds of bad ones.
# The prior strength (pseudo-count) is a fraction of the corpus size plus a fixed number of documents.
_ASSUMED_GOOD_SHARE = 0.85
_ASSUMED_ON_GOOD = 0.995
_ASSUMED_ON_BAD = 0.25
_ASSUMPTION_SHARE, _ASSUMPTION_DOCUMENTS = 0.02, 5


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit the model to vote patterns (1 good, -1 bad, 0 abstain) and their document counts."""
        n_rules = patterns.shape[1]
        prior_weight = _ASSUMPTION_SHARE * counts.sum() + _ASSUMPTION_DOCUMENTS

        def estimate_accuracy(
            weights: np.ndarray, label: int, prior: float
        ) -> np.ndarray:
            return (weights @ (patterns == label) + prior_weight * prior) / (
                weights @ (patterns != 0) + prior_weight
            )

        model = cls(
            _ASSUMED_GOOD_SHARE,
            np.full(n_rules, _ASSUMED_ON_GOOD),
            np.full(n_rules, _ASSUMED_ON_BAD),
        )
        posterior = model.posterior(patterns)
        for _ in range(max_iter):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            acc_good = estimate_accuracy(n_good, 1, _ASSUMED_ON_GOOD)
            # A rule may be uninformative, but a bad vote must never increase the posterior.
            acc_bad = np.maximum(
                estimate_accuracy(n_bad, -1, _ASSUMED_ON_BAD), 1 - acc_good
            )
            model = cls(
                (n_good.sum() + prior_weight * _ASSUMED_GOOD_SHARE)
                / (counts.sum() + prior_weight),
                acc_good,
                acc_bad,
            )
            prev_posterior = posterior
            posterior = model.posterior(patterns)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        prior, good_weights, bad_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(
                    prior
                    + (patterns == 1) @ good_weights
                    + (patterns == -1) @ bad_weights
                )
            )
        )

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        prior, good_weights, bad_weights = self._log_odds()
        evidence = zip(votes, good_weights.tolist(), bad_weights.tolist())
        total = sum(
            F.when(vote == 1, w_good).when(vote == -1, w_bad).otherwise(0.0)
            for vote, w_good, w_bad in evidence
        )
        return 1 / (1 + F.exp(-(total + prior)))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-likelihood ratios of each rule's good and bad votes."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row, returning the `keep` columns, `SIGNALS`, `base_failed`, `kept`, `quality` and `objections`.

    `quality` is the posterior probability of being good, and `objections` lists the rules that voted bad. A row is kept
    if `quality` is at least `min_probability`, unless it matches `HARD_FAILURE_CONDITION`, as null and empty texts do.
    Texts are not truncated, duplicate rows each count in the fit, and ids are ignored. Result columns overwrite `keep`
    columns of the same name. Empty input returns an empty DataFrame.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    passthrough = PassthroughColumns(keep)
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    signals = materialize(
        map_texts(
            docs.select(*passthrough.columns(), "text"),
            _compute_signals,
            schema,
            passthrough.aliases,
        )
    )

    vote_cols = [f"vote_{i}" for i in range(len(rules))]
    votes = signals.withColumns(
        {name: rule.vote() for name, rule in zip(vote_cols, rules)}
    )
    patterns = (
        votes.groupBy(*vote_cols).count().toArrow().to_pandas().sort_values(vote_cols)
    )
    model = LabelModel.fit(patterns[vote_cols].to_numpy(), patterns["count"].to_numpy())

    failed_rules = [
        F.when(F.col(name) == -1, rule.name) for name, rule in zip(vote_cols, rules)
    ]
    scored = votes.withColumns(
        {
            "base_failed": F.expr(HARD_FAILURE_CONDITION),
            "quality": model.posterior_column([F.col(name) for name in vote_cols]),
            "objections": F.array_compact(F.array(*failed_rules)),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))
    return passthrough.restore(
        scored, *SIGNALS, "base_failed", "kept", "quality", "objections"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as kept, unchanged."""
    scored = score_quality(
        docs.select(row_key().alias("key"), "text"),
        rules,
        min_probability,
        keep=["key"],
    )
    rejected_keys = build_lookup_table(
        scored.where("NOT kept").select("key").distinct()
    )
    passthrough = PassthroughColumns(docs.columns)
    return passthrough.restore(
        docs.select(*passthrough.columns(), row_key().alias("key")).join(
            rejected_keys, "key", "left_anti"
        )
    )


def _compute_signals(texts: pa.StringArray) -> list[np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes()
    doc_indices = parent_indices(words.offsets)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS.encode()))
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    codes, offsets = code_points(texts)
    char_classes = map_characters(codes, _classify_character, np.uint8)
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    n_capitals = sums(char_classes == _CAPITAL, offsets)
    signals = {
        "n_words": np.diff(words.offsets),
        "word_chars": sums((codes != 0x20) & (codes - 0x09 > 0x0D - 0x09), offsets),
        "n_symbols": sums(char_classes == _SYMBOL, offsets),
        "n_dup_lines": np.array(
            [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines]
        ),
        "n_repeat_words": sums(_in_repeated_window(hashes, doc_indices), words.offsets),
        "n_lines": np.array([len(doc_lines) for doc_lines in lines]),
        "n_distinct_words": np.diff(sort_and_deduplicate(hashes, words.offsets)[1]),
        "n_echoed_words": sums(
            ~(run_start_mask(hashes) | run_start_mask(doc_indices)), words.offsets
        ),
        "n_symbol_words": sums(
            is_symbol[first_bytes] | is_symbol[last_bytes], words.offsets
        ),
        "n_exclaimed_words": sums(last_bytes == ord("!"), words.offsets),
        "n_letters": n_capitals + sums(char_classes == _SMALL, offsets),
        "n_capitals": n_capitals,
        "n_digits": sums(char_classes == _DIGIT, offsets),
    }
    return [signals[name] for name in SIGNALS]


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    return (
        _DIGIT if character.isdigit() else _SYMBOL if character in _SYMBOLS else _OTHER
    )


def _in_repeated_window(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        doc_indices[: 1 - _REPEAT_WINDOW] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    window_hashes = hash_windows(hashes, _REPEAT_WINDOW)[starts] + mix64(
        doc_indices[starts].view(np.uint64)
    )
    sorted_hashes = np.sort(window_hashes)
    duplicates = np.unique(sorted_hashes[~run_start_mask(sorted_hashes)])
    is_repeated = np.zeros(len(hashes), bool)
    if len(duplicates):
        starts = starts[
            duplicates.take(np.searchsorted(duplicates, window_hashes), mode="clip")
            == window_hashes
        ]
        is_repeated[concat_ranges(starts, np.full(len(starts), _REPEAT_WINDOW))] = True
    return is_repeated

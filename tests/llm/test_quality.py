import random
from collections import Counter

import numpy as np
import pytest

from manyfit.llm.quality import LabelModel, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, words

RNG = random.Random(2)
CLEAN_TEXTS = [
    "\n".join(
        random_text(RNG, RNG.randint(10, 60)).capitalize() + "." for _ in range(4)
    )
    for _ in range(120)
]

# Several kinds of synthetic low-quality text.
LOW_QUALITY_TEXTS = [
    text
    for base in (random_text(RNG, 80) for _ in range(5))
    for text in (
        base.replace(" ", "$$$ "),
        base.replace(" ", " | "),
        base.upper().replace(" ", "!! "),
        base[:40] * 30,
    )
]

# Otherwise clean text that is flagged by exactly one rule.
REPEATED_LINE_TEXT = "\nLa la.\n".join(random_text(RNG, 60) for _ in range(6))
BORDERLINE_TEXTS = [
    random_text(RNG, 19),
    random_text(RNG, 20),
    "a b c d e f g h x a b c d e f g h",
]
BORDERLINE_TEXTS += ["a b c d", "e f g h", "a\n \n \na\na\r"]


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


@pytest.fixture(scope="module")
def judged(spark) -> list:
    texts = [
        *CLEAN_TEXTS,
        *LOW_QUALITY_TEXTS,
        *EDGE_CASE_TEXTS,
        *BORDERLINE_TEXTS,
        REPEATED_LINE_TEXT,
        *[CLEAN_TEXTS[0]] * 60,
    ]
    rows = score_quality(
        table(spark, [(None, text) for text in texts]), keep=["text", "kept"]
    ).collect()
    assert len(rows) == len(texts)
    return rows


def test_metrics_match_brute_force(judged):
    for row in judged:
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == brute_force(row.text)
        assert 0 <= row.quality <= 1 and row.kept == (
            row.quality >= 0.5 and not row.base_failed
        )


def test_drops_low_quality_text_but_keeps_text_flagged_by_one_rule(judged):
    by_text = {row.text: row for row in judged}
    assert all(by_text[text].kept for text in CLEAN_TEXTS) and not any(
        by_text[text].kept for text in LOW_QUALITY_TEXTS
    )
    assert (
        by_text[REPEATED_LINE_TEXT].objections == ["repeated_lines"]
        and by_text[REPEATED_LINE_TEXT].kept
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.9, 0.8, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.05)
    assert model.good_share == pytest.approx(0.7, abs=0.05)
    is_good = labels[:, 0] == 1
    assert (
        ((model.posterior(votes) > 0.5) == is_good).mean()
        > 0.94
        > ((votes >= 0).all(axis=1) == is_good).mean()
    )


def test_label_model_classifies_entire_clean_corpus_as_good():
    patterns = np.array([[1, 1, 1, 1], [1, 0, 0, 1], [0, 0, 0, 0]])
    assert (
        LabelModel.fit(patterns, np.array([600, 390, 10])).posterior(patterns).min()
        > 0.9
    )

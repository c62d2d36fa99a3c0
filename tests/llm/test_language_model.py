import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest

from manyfit.llm import language_model
from manyfit.llm.language_model import LanguageModel, TrainingConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, random_text, table, words


def random_sentence(rng: random.Random) -> str:
    """Generate text in which each verb is determined by its subject, and each object by the word two positions back."""
    subject_ids = (rng.randrange(12) for _ in range(15))
    return " ".join(
        f"Subject{n} verb{n} {random_text(rng, 1)} object{n}" for n in subject_ids
    )


RNG = random.Random(0)
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "same " * 20_000,
    *(random_sentence(RNG) for _ in range(700)),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    # A small head vocabulary and small shards exercise the rare-word join and mixing across shards.
    config = TrainingConfig(steps=2, shard_tokens=5_000, max_head=500)
    return LanguageModel.fit(table(spark, enumerate(TRAINING_TEXTS)), config)


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*words(ascii_lower(text)), ""]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.predictor.head) < len(counts) / 10

    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "never seen before",
        *(random_sentence(RNG) for _ in range(20)),
    ]
    rows = model.score(
        table(spark, [(None, text) for text in texts]), keep=["text", "score", "row"]
    ).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        token_counts = [counts[token] for token in [*words(ascii_lower(row.text)), ""]]
        assert (row.n_tokens, row.n_known, row.row) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            "extra",
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert isfinite(row.score) and row.score < 0


def test_held_out_text_scores_much_higher_than_shuffled_text(spark, model):
    text = random_sentence(random.Random(99))
    shuffled = " ".join(random.Random(1).sample(text.split(), 60))
    original_row, shuffled_row = (
        model.score(table(spark, [(0, text), (1, shuffled)]))
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        original_row.score > original_row.base_score + 20
        and original_row.score > shuffled_row.score + 20
    )


def test_outcome_probabilities_sum_to_one_for_each_context(model):
    predictor = model.predictor
    rows = predictor.examples(
        language_model._tokenize(pa.array(["subject1 verb1 unheard"]))
    )[2]
    outcomes = np.flatnonzero(predictor.masses)
    for position in range(rows.shape[2]):
        scores = predictor.log10_outcome(
            outcomes, rows[..., [position] * len(outcomes)]
        )
        assert (10**scores).sum() == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = LanguageModel.fit(table(spark, []))
    assert model.score(table(spark, [])).count() == 0
    row = model.score(table(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and isfinite(
        row.score
    )

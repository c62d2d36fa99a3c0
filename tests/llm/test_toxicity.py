"""All insults and obfuscated spellings in this module are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from manyfit.llm import deobfuscation
from manyfit.llm.deobfuscation import deobfuscate_texts
from manyfit.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "1oser": "loser",
    "s t u p i d": "stupid",
    "i.d.1.o.t": "idiot",
    "stuuuupiiid": "stupid",
    "w0rthlessssss": "worthless",
}


def generate_document(rng: random.Random, *keywords: str) -> str:
    return " ".join(
        [
            random_text(rng, rng.randint(5, 80)),
            *(f"{word} {random_text(rng, 9)}" for word in keywords),
        ]
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(3)
    docs = [
        (
            n,
            generate_document(
                rng, *rng.sample(INSULTS, rng.randint(1, 2) * (n % 5 == 0))
            ),
        )
        for n in range(500)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(450)),
        (450, None),
        (None, 1),
        (451, 7),
        (9_999, 1),
        (0, 1),
    ]
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS]
    return ToxicityModel.fit(
        table(spark, docs + edge_cases), table(spark, labels, "doc_id long, toxic int")
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain = ["", "kalo paid 1500 for 3.14 mi!", random_text(random.Random(8), 300)]
    expected = {
        f"Mi {obfuscated} ba": f"mi {word} ba"
        for obfuscated, word in OBFUSCATIONS.items()
    }
    expected |= {None: ""} | dict(zip(plain, plain))
    restored = deobfuscate_texts(
        table(spark, enumerate(expected)), model.characters, keep=["text"]
    )
    assert dict(restored.collect()) == expected


@pytest.mark.parametrize("text", ["1d10t", "l 0 s e r", "stuuup1d!", "ka1000"])
def test_viterbi_finds_highest_scoring_path(model, text):
    codes, symbols, _ = deobfuscation._encode_characters(pa.array([text]))
    positions, candidates, costs = lattice = deobfuscation._build_lattice(
        codes, symbols, model.characters
    )

    def score_path(path) -> float:
        decoded = symbols.astype(int)
        decoded[positions] = candidates[np.arange(len(positions)), path]
        ngrams = deobfuscation._ngram_view(
            decoded[decoded >= 0].astype(np.uint8)
        ) & deobfuscation._ngram_mask(deobfuscation.ORDER)
        return (
            model.characters.log_probability(ngrams).sum()
            - costs[np.arange(len(positions)), path].sum()
        )

    best_score = max(
        map(score_path, map(list, product(*map(np.flatnonzero, np.isfinite(costs)))))
    )
    assert score_path(
        deobfuscation._viterbi(symbols, *lattice, model.characters)
    ) == pytest.approx(best_score)


def test_deobfuscation_is_independent_of_other_texts_in_the_batch(model):
    texts = ["1d", "10t", "a " * 500, "$" * 300 + "a", "i d", "i o t"]
    unbatched = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == unbatched


def test_detects_held_out_toxicity_even_when_obfuscated_or_at_end_of_long_text(
    spark, model
):
    rng = random.Random(11)
    toxic = [generate_document(rng, word) for word in [*INSULTS, *OBFUSCATIONS]] + [
        f"{random_text(rng, 50_000)} 1d10t."
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *(generate_document(rng) for _ in range(60)),
    ]
    rows = model.score(
        table(spark, [(None, text) for text in toxic + clean]), keep=["score"]
    ).collect()
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 < row.score <= 1 for row in rows)


def test_score_generalizes_to_unseen_word_forms_and_saturates_with_repetition(spark):
    rng = random.Random(5)
    # The synthetic stem occurs once in some clean documents, and several times in the toxic ones.
    stem_counts = [3 if n % 5 == 0 else int(n % 5 in (1, 2)) for n in range(300)]
    docs = [
        (n, generate_document(rng, *(f"grubbl{random_text(rng, 1)}" for _ in range(k))))
        for n, k in enumerate(stem_counts)
    ]
    labels = table(
        spark,
        [(n, int(k > 1)) for n, k in enumerate(stem_counts)],
        "doc_id long, toxic int",
    )
    unseen = table(
        spark, [(k, " mi ".join(["grubblest"] * k)) for k in (0, 1, 3, 8, 90)]
    )
    scores = (
        ToxicityModel.fit(table(spark, docs), labels).score(unseen).orderBy("doc_id")
    )
    score_0x, score_1x, score_3x, score_8x, score_90x = (
        row.score for row in scores.collect()
    )
    assert score_0x < score_1x < 0.5 < score_3x < score_8x == score_90x


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        table(spark, []), table(spark, [], "doc_id long, toxic int")
    )
    assert model.score(table(spark, [(1, "1d10t")])).first().score < 0.5
    assert model.score(table(spark, [])).count() == 0

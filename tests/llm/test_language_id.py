import random

from manyfit.llm.language_id import LanguageIdentifier
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

SCHEMA = "text string, lang string"

# Synthetic languages. Languages in the same family share all but one or two syllables.
NORTH = ["sk", "or", "en", "vi", "ha", "ut", "jo"]
SOUTH = ["la", "ri", "co", "me", "za", "pu"]
LANGUAGES = {
    "da": [*NORTH, "æg"],
    "nb": [*NORTH, "øy"],
    "sv": [*NORTH, "äck"],
    "es": [*SOUTH, "ñe"],
    "pt": [*SOUTH, "ão"],
    "isolate": ["ми", "ро", "жа"],
}


def test_distinguishes_closely_related_languages_on_held_out_text(spark):
    rng = random.Random(5)

    def generate_examples(count: int) -> list[tuple]:
        return [
            (random_text(rng, 40, syllables), lang)
            for lang, syllables in LANGUAGES.items()
            for _ in range(count)
        ]

    training = [
        *generate_examples(50),
        *[(random_text(rng, 40, LANGUAGES["da"]), "da")] * 200,
        ("123", "digits"),
        ("abc", None),
    ]
    model = LanguageIdentifier.fit(
        table(spark, [*training, (None, "sv")], SCHEMA), max_examples=30
    )
    assert (
        model.languages["Germanic"].classes == ["da", "nb", "sv"]
        and len(model.families.weights) == 3
    )

    mixed_language = (
        f"{random_text(rng, 200, LANGUAGES['es'])} {random_text(rng, 30_000, LANGUAGES['sv'])}",
        "sv",
    )
    held_out = [
        *generate_examples(25),
        mixed_language,
        (random_text(rng, 40, LANGUAGES["pt"]).upper(), "pt"),
    ]
    edge_cases = [(text, None) for text in [*EDGE_CASE_TEXTS, "12 + 3 = ½"]]
    rows = model.predict(
        table(spark, held_out + edge_cases, SCHEMA), keep=["text", "lang", "score"]
    ).collect()
    assert [row.lang_pred for row in rows[: len(held_out)]] == [
        lang for _, lang in held_out
    ]
    for row in rows:
        assert 0 <= row.score <= 1
        assert (
            row.lang_pred in LANGUAGES
            if any(map(str.isalpha, row.text or ""))
            else row.lang_pred == "und"
        )


def test_single_language_model_predicts_that_language_and_empty_model_predicts_und(
    spark,
):
    for training, expected in (([("abc", "xx")], "xx"), ([], "und")):
        model = LanguageIdentifier.fit(table(spark, training, SCHEMA))
        assert model.predict(table(spark, [(1, "words")])).first().lang_pred == expected
    assert model.predict(table(spark, [])).count() == 0

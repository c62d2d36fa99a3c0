import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from manyfit.llm.bpe import Vocabulary, decode, decode_ids, encode, encode_texts
from manyfit.llm.plans import VOCABULARY_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

FRAGMENTS = [
    *"'stdaé1²!= \n\t\u00a0\u3000\x85\x1c\x00\U0001f600",
    "  ",
    "re",
    "ll",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def expected_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_reference_tokenizer_and_round_trip(vocabulary, library, texts):
    ids = encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == expected_ids(library, texts)
    assert decode_ids(ids, vocabulary).to_pylist() == texts


def test_unicode_character_classes_match_reference_tokenizer(vocabulary, library):
    texts = [
        f"{chr(code)}'s 1{chr(code)}  a"
        for code in [*range(0, 0xD800, 23), *range(0xE000, 0x110000, 251)]
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == expected_ids(
        library, texts
    )


def test_document_encode_decode_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "=" * 1001 + " " * 77 + "0" * 33,
        random_text(random.Random(1), 20_000),
    ]
    encoded = encode(
        table(spark, [(None, text) for text in texts]), vocabulary, keep=["text", "a.b"]
    )
    rows = decode(encoded, vocabulary, keep=encoded.columns).collect()
    assert [row.token_ids for row in rows] == expected_ids(library, texts)
    assert [(row.decoded, row["a.b"]) for row in rows] == [
        (text or "", "extra") for text in texts
    ]


def test_decoding_malformed_ids_matches_reference_tokenizer(vocabulary, library):
    truncated = library.encode("a\U0001f600").ids[:-1]
    ids = pa.array([truncated, [10**6, 64], [None, -1, 64], None])
    assert decode_ids(ids, vocabulary).to_pylist() == [
        library.decode(truncated),
        library.decode([10**6, 64]),
        "a",
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

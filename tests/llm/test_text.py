import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from manyfit.llm.frames import map_texts, split_text_batches
from manyfit.llm.text import split_words
from tests.llm.corpus import words


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é \t\n\x0b\x1c\u00a0", max_size=40), min_size=2, max_size=6)
)
def test_splits_words_and_hashes_match_iff_words_are_equal(texts):
    actual = split_words(pa.array(texts)[1:])
    expected = [word for text in texts[1:] for word in words(text)]
    assert [
        actual.data[start:end].tobytes().decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert list(np.diff(actual.offsets)) == [len(words(text)) for text in texts[1:]]
    assert (
        len(set(actual.hashes()))
        == len(set(expected))
        == len(set(zip(expected, actual.hashes())))
    )


def test_long_word_hashes_depend_on_every_byte_and_on_block_order():
    variants = ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    variants += ["a" * n + "b" + "a" * (40 - n) for n in range(41)]
    assert len(set(split_words(pa.array([" ".join(variants)])).hashes())) == len(
        variants
    )


def test_batches_are_bounded_and_never_split_a_text():
    texts = ["a" * 100] * 50 + ["b" * 10_000] + [""] * 50
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(batches, []) == texts and max(map(len, batches)) <= 4


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        map_texts(docs, lambda texts: [texts], "seen string").first().seen == "a\ufffdb"
    )

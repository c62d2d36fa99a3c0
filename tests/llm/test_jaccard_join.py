import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from manyfit.llm.jaccard_join import optimize_prefix_lengths, find_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    perturb_text,
    components,
    ascii_lower,
    random_text,
    table,
    words,
)


def shingles(text: str | None, width: int) -> set:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(texts: list, percent: int, width: int) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component_ids = components(range(len(sets)), links)
    n_links = Counter(doc_id for link in links for doc_id in link)
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id], n_links[doc_id])
        for doc_id in range(len(sets))
    ]


def build_corpus() -> list:
    rng = random.Random(4)
    template = random_text(rng, 150)
    passage = random_text(rng, 70)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b a",
        "É",
        "é",
        long_text,
        perturb_text(rng, long_text, 300),
    ]
    texts += [perturb_text(rng, template, rng.randint(0, 5)) for _ in range(90)]
    texts += [f"{random_text(rng, rng.randint(1, 40))} {passage}" for _ in range(50)]
    for _ in range(25):
        texts.append(random_text(rng, rng.randint(8, 120)))
        texts += [perturb_text(rng, texts[-1], 1), texts[-1].rpartition(" ")[0]]
    # A chain in which only adjacent documents are similar, and pairs at and just below the threshold.
    texts += [
        " ".join(f"c{n}" for n in range(start, start + 104))
        for start in range(0, 100, 10)
    ]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ppqq", (104, 84, 104, 83))
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, width, options",
    [(80, 5, {"block_shingles": 6_000}), (55, 2, {"max_matches": 3})],
)
def test_links_and_components_match_brute_force(spark, percent, width, options):
    texts = build_corpus()
    expected = brute_force(texts, percent, width)
    duplicate_rows = list(enumerate(texts))[:40]
    docs = table(spark, [*enumerate(texts), *duplicate_rows, (None, "one")])
    actual = find_similar_documents(docs, percent / 100, width, **options).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, *expected[:40], (None, 1, None, 0)]
    )


def test_prefix_extends_over_short_posting_lists_but_not_long_ones():
    rare = [2] * 20
    frequent = [2] * 6 + [100_000] * 14
    lengths, matches = optimize_prefix_lengths(
        np.array(rare + frequent), np.array([0, 20, 40]), np.array([16, 16]), 8
    )
    assert list(matches) == [5, 2] and list(lengths) == [9, 6]

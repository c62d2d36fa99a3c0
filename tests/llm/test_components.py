import random

import numpy as np

from manyfit.llm.components import connected_components, label_components
from manyfit.llm.frames import scratch_tables
from tests.llm.corpus import components


def test_local_components_match_brute_force():
    rng = np.random.default_rng(0)
    for n_edges in (0, 30, 100, 400):
        left, right = rng.integers(150, size=(2, n_edges))
        assert dict(enumerate(label_components(150, left, right))) == components(
            range(150), zip(left, right)
        )


def test_resolves_chain_and_star_components_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 4,
        }
    )
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    random.Random(2).shuffle(edges)
    with scratch_tables(spark, "test") as store:
        actual = connected_components(
            spark.createDataFrame([*edges, (None, 3)], "a long, b long"), store
        ).collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )

import random

import pytest
from pyspark.sql import functions as F

from manyfit.llm.mixing import mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

SCHEMA = "doc_id long, text string, source string"


def redistributed_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped


def test_sources_meet_redistributed_targets_regardless_of_partitioning(spark):
    rng = random.Random(6)
    counts = {"": 150, "Z": 90, "a": 900, "a10": 20, "a2": 60, "é": 200, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randint(0, 20), source) for n, source in enumerate(sources)]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + rows[:3]
    docs = table(spark, rows, SCHEMA)
    actual, repartitioned = (
        sorted(
            mix_sources(
                df, (5, 2, 1), 1.5, 2, keep=["doc_id", "text", "source", "size"]
            ).collect(),
            key=repr,
        )
        for df in (docs, docs.repartition(5))
    )
    assert actual == repartitioned and len(actual) == len(rows)

    sizes = {
        source: sum(
            len(words(text)) for _, text, row_source in rows if row_source == source
        )
        for source in counts
    }
    targets = redistributed_targets(
        sizes, dict(zip(counts, (5, 2, 1) * 3)), 1.5 * sum(sizes.values()), 2
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        for row in source_rows:
            assert (row.size, row.source_size) == (len(words(row.text)), sizes[source])
            assert row.target == pytest.approx(target)
            assert row.taken == row.size * row.copies and row.copies <= 2
            assert row.copies - target // sizes[source] in (0, 1)


def test_document_sampling_is_weighted_by_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "IF(id < 24000, 'web', 'other') AS source"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 1 WHEN 1 THEN 3 END")
    mixed = mix_sources(docs, {"web": 1}, budget=0.2, quality=quality)
    rates = dict(
        mixed.groupBy(F.expr("IF(doc_id < 24000, doc_id % 3, -1)"))
        .agg(F.avg("copies"))
        .collect()
    )
    assert rates[-1] == rates[2] == 0 and 8_000 * (
        rates[0] + rates[1]
    ) == pytest.approx(6_000)
    # A document of weight w is excluded with probability exp(-w * cutoff).
    assert 1 - rates[1] == pytest.approx((1 - rates[0]) ** 3, abs=0.03)

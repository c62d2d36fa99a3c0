import hashlib
import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, perturb_text, random_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean_texts = ["\n".join(random_text(rng, 30) for _ in range(4)) for _ in range(40)]
    shared_block = "\n".join(random_text(rng, 6) for _ in range(30))
    single_line = random_text(rng, 300)
    injected_docs = {
        100: clean_texts[1].replace(" ", "### "),
        101: clean_texts[0],
        102: f"{random_text(rng, 200)}\n{shared_block}",
        103: f"{random_text(rng, 200)}\n{shared_block}",
        104: single_line,
        105: perturb_text(rng, single_line, 2),
        None: random_text(rng, 50),
    }
    texts = [
        *enumerate(clean_texts),
        (7, clean_texts[7]),
        *injected_docs.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs, results = table(spark, rows, SCHEMA), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, trimmed, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert filtered == Counter([*range(40), 7, 101, 102, 103, 104, 105, None])
    assert filtered - trimmed == Counter([101]) and trimmed - deduplicated == Counter(
        [7, 105]
    )
    assert {
        row.doc_id for row in results[1] if row.text != dict(texts)[row.doc_id]
    } == {103}
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == row["size"] == "extra"
        for row in results[3]
    )
    assert (
        set(mixed) <= set(deduplicated)
        and set(mixed.values()) == {1, 2}
        and encoded == mixed
    )

    digests = {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in results[3]
    }
    for row in results[4]:
        assert row.decoded_sha256 == digests[row.doc_id] and row.n_tokens == len(
            row.token_ids
        )
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, row.token_ids)).encode()).hexdigest()
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql import functions as F

from manyfit.llm import line_dedup
from manyfit.llm.line_dedup import split_into_chunks, deduplicate_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

RNG = random.Random(7)


def lines(count: int) -> list[str]:
    return [random_text(RNG, 8) for _ in range(count)]


BLOCK, FOOTER = lines(40), "the same single line"
TEXTS = ["\n".join([*lines(offset), *BLOCK, *lines(3)]) for offset in range(12)]
TEXTS += ["\n".join([*lines(5), FOOTER]) for _ in range(5)]
TEXTS += [TEXTS[12]] * 8 + ["again\n" * 100, "a\nb", "a\nb ", "a\nb", *EDGE_CASE_TEXTS]


def brute_force(line_hashes: dict) -> list:
    first_contexts, cleaned = {}, []
    for text in TEXTS:
        doc_lines = (text or "").split("\n")
        unsigned = [line_hashes[line] % 2**64 for line in doc_lines]
        rolling = [
            (curr ^ (prev << 1 | prev >> 63) ^ 2**63) % 2**64
            for prev, curr in zip([0, *unsigned], unsigned)
        ]
        bounds = [
            0,
            *(
                i + 1
                for i in range(1, len(doc_lines) - 2)
                if rolling[i - 1] > rolling[i] <= rolling[i + 1]
            ),
            len(doc_lines),
        ]
        extensions = {}
        for start, end in (
            (s, min(s + 16, b))
            for a, b in zip(bounds, bounds[1:])
            for s in range(a, b, 16)
        ):
            context = doc_lines[:start][::-1][:16], doc_lines[end : end + 16]
            first_context = first_contexts.setdefault(
                tuple(doc_lines[start:end]), context
            )
            if end - start > 1 and first_context is not context:
                extensions[start, end] = [
                    len(commonprefix(pair)) for pair in zip(context, first_context)
                ]
        removed, starts, ends = (
            set(),
            {start for start, _ in extensions},
            {end for _, end in extensions},
        )
        for (start, end), (before, after) in extensions.items():
            removed.update(
                range(
                    start - before * (start not in ends),
                    end + after * (end not in starts),
                )
            )
        cleaned.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(doc_lines) if line_no not in removed
            )
        )
    return cleaned


def test_removes_later_duplicate_chunks_at_any_offset(spark):
    docs = table(
        spark, [*enumerate(TEXTS), (0, TEXTS[0]), (5, TEXTS[5]), (None, "no\nid")]
    )
    line_hashes = dict(
        docs.selectExpr(r"explode(split(text, '\n')) AS l")
        .selectExpr("l", "xxhash64(l)")
        .collect()
    )
    expected = brute_force(line_hashes)
    rows = deduplicate_chunks(docs, keep=["doc_id", "key", "text"]).collect()
    extra_rows = [(0, expected[0]), (5, expected[5]), (None, "no\nid")]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*enumerate(expected), *extra_rows]
    )

    by_id = {row.doc_id: row for row in rows}
    assert by_id[0].text == TEXTS[0] and all(
        by_id[offset].removed == [(offset, offset + 40)] for offset in range(1, 12)
    )
    assert [by_id[n].text for n in range(12, 25)] == TEXTS[12:17] + [""] * 8


def test_removes_entire_duplicate_block_with_broadcast_disabled(spark, settings):
    settings({"spark.manyfit.broadcastBytes": 0})
    blocks = [lines(RNG.randint(16, 30)) for _ in range(30)]
    parts = [
        (lines(RNG.randint(0, 5)), block, lines(RNG.randint(0, 5)))
        for block in blocks * 2
    ]
    texts = ["\n".join([*head, *block, *tail]) for head, block, tail in parts]
    rows = (
        deduplicate_chunks(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == texts[:30] + [
        "\n".join(head + tail) for head, _, tail in parts[30:]
    ]


def test_removes_long_duplicate_line_regardless_of_context(spark):
    passage = random_text(RNG, 50)
    sentence = random_text(RNG, 49)
    lines_per_doc = [
        [*lines(offset), passage, *lines(3), sentence] for offset in range(6)
    ]
    texts = [*map("\n".join, lines_per_doc), passage, "\n".join(lines_per_doc[3])]
    rows = (
        deduplicate_chunks(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        *(text.replace(f"{passage}\n", "") for text in texts[1:6]),
        "",
        "",
    ]
    assert [row.removed for row in rows] == [
        [],
        *([(n, n + 1)] for n in range(1, 6)),
        [(0, 1)],
        [(0, 8)],
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup.F, "xxhash64", lambda column: F.length(column).cast("long")
    )
    rows = (
        deduplicate_chunks(table(spark, enumerate(["a\nb", "c\nd", "a\nb"])))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a\nb", "c\nd", ""]


def test_chunks_cover_every_line_of_a_very_long_text(spark):
    docs = spark.range(1).selectExpr(
        "id AS key", r"array_join(sequence(id, 199999), '\n') AS text"
    )
    n_lines, n_chunks = (
        split_into_chunks(docs).selectExpr("sum(end - start)", "count(content)").first()
    )
    assert n_lines == 200_000 and 2.9 < n_lines / n_chunks < 3.1

"""Deduplicate blocks of lines across the corpus, using only DataFrame operations.

Texts are split by content-defined chunking: a chunk ends at each local minimum of a rolling hash over the line hashes.
Boundaries therefore depend only on nearby lines, so a block is split the same way wherever it appears. Chunks have at
least two lines and about three on average. A passage-length line, such as an unwrapped paragraph, is also emitted as a
chunk of its own.

Only hashes are shuffled to find candidate duplicates. Candidates are then compared byte by byte, and all but the first
occurrence are removed. Counts and first occurrences are partially aggregated within each task, so even very frequent
chunks do not skew the aggregation.

A duplicate block rarely aligns with chunk boundaries, so its outer lines share a chunk with the surrounding text. Each
span of removed chunks is therefore extended outwards while its adjacent lines match those of the first occurrence.
These boundary lines are also matched by hash first, then fetched and compared byte by byte.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.frames import PassthroughColumns, Materializer, row_key, scratch_tables
from manyfit.operators.partitioning import build_lookup_table


def deduplicate_chunks(
    docs: DataFrame,
    window: int = 2,
    max_lines: int = 16,
    passage_words: int = 50,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, deduplicated `text`, `n_lines`, `n_removed_lines` and `removed`.

    Lines are split on U+000A. `window` is the rolling hash window in lines. A span with no boundary, such as a run of
    identical lines, is split every `max_lines` lines. A single line is a chunk only if it has at least `passage_words`
    words. Among identical chunks, the one with the smallest id (nulls first) and then the earliest line is kept. The
    others are removed, along with up to `max_lines` lines on each side that match the lines around the kept chunk.
    `removed` lists the zero-based `start` and exclusive `end` of each span of removed lines.

    Null text stays null and has no lines; text with every line removed becomes empty. Rows with the same id and text
    count as one document and get the same result. Result columns overwrite `keep` columns with the same name.
    """
    passthrough = PassthroughColumns(keep)
    cleaned = _with_cleaned_text(docs, passthrough, window, max_lines, passage_words)
    return passthrough.restore(cleaned, "text", "n_lines", "n_removed_lines", "removed")


def drop_duplicate_chunks(
    docs: DataFrame, window: int = 2, max_lines: int = 16, passage_words: int = 50
) -> DataFrame:
    """Return `docs` with `text` cleaned as in `deduplicate_chunks`, dropping rows where removal leaves no words."""
    passthrough = PassthroughColumns(docs.columns)
    cleaned = _with_cleaned_text(docs, passthrough, window, max_lines, passage_words)
    cleaned = cleaned.filter(r"size(removed) = 0 OR text RLIKE '\\S'")
    return passthrough.restore(
        cleaned.withColumn(
            passthrough.aliases[docs.columns.index("text")], F.col("text")
        )
    )


def split_into_chunks(
    texts: DataFrame, window: int = 2, max_lines: int = 16, passage_words: int = 50
) -> DataFrame:
    """Split rows of `key` and `text` into one row per chunk, with `key`, `start` and `end` lines, and `content`.

    `before` and `after` hold the hashes of up to `max_lines` lines on either side, nearest first.
    """
    if window < 1 or max_lines < 2 or passage_words < 1:
        raise ValueError(
            "window and passage_words must be at least 1, and max_lines at least 2"
        )
    # Pair adjacent lines by zipping shifted arrays to keep the work linear in the number of lines.
    rolling = "line_hashes"
    for lag in range(1, window):
        lagged = (
            f"slice(concat(array_repeat(0L, {lag}), line_hashes), 1, size(line_hashes))"
        )
        rotated = f"shiftleft(b, {lag}) | shiftrightunsigned(b, {64 - lag})"
        rolling = f"zip_with({rolling}, {lagged}, (a, b) -> a ^ ({rotated}))"
    neighbours = ", ".join(
        f"slice(rolling, {start}, greatest(size(rolling) - 3, 0))"
        for start in (1, 2, 3)
    )
    minima = f"transform(arrays_zip({neighbours}), (h, i) -> if(h.`1` < h.`0` AND h.`1` <= h.`2`, i + 2, NULL))"
    parts = f"transform(sequence(a, b - 1, {max_lines}), s -> struct(s AS start, least(s + {max_lines}, b) AS end))"
    spans = f"flatten(zip_with(array_prepend(cuts, 0), array_append(cuts, size(lines)), (a, b) -> {parts}))"
    is_passage = rf"octet_length(line) >= {2 * passage_words - 1} AND line RLIKE '^(?:\\s*+\\S++){{{passage_words}}}'"
    passages = f"transform(lines, (line, i) -> if({is_passage}, struct(i AS start, i + 1 AS end), NULL))"
    spans = (
        f"concat(filter({spans}, s -> s.end - s.start > 1), array_compact({passages}))"
    )
    content = r"array_join(slice(lines, s.start + 1, s.end - s.start), '\n')"
    before = f"reverse(slice(line_hashes, greatest(s.start - {max_lines}, 0) + 1, least(s.start, {max_lines})))"
    after = f"slice(line_hashes, s.end + 1, {max_lines})"
    chunk = f"struct(s.start, s.end, {content} AS content, {before} AS before, {after} AS after)"
    return (
        texts.selectExpr("key", r"split(text, '\n') AS lines")
        .selectExpr("*", "transform(lines, line -> xxhash64(line)) AS line_hashes")
        .selectExpr("*", f"{rolling} AS rolling")
        .selectExpr("*", f"array_compact({minima}) AS cuts")
        .selectExpr("key", f"inline(transform({spans}, s -> {chunk}))")
    )


def _with_cleaned_text(
    docs: DataFrame,
    passthrough: PassthroughColumns,
    window: int,
    max_lines: int,
    passage_words: int,
) -> DataFrame:
    keyed = docs.select(*passthrough.columns(), row_key().alias("key"), "text")
    with scratch_tables(docs.sparkSession, "line-dedup") as materialize:
        duplicates = materialize(
            _find_duplicate_chunks(
                split_into_chunks(keyed, window, max_lines, passage_words), materialize
            )
        )
        boundaries = materialize(_find_candidate_boundaries(duplicates))
        boundary_spans = _match_boundaries(
            boundaries, materialize(_get_boundary_lines(keyed, boundaries))
        )
        removals = build_lookup_table(
            _merge_spans(
                duplicates.select(*boundary_spans.columns).union(boundary_spans)
            )
        )
    gaps = "zip_with(array_prepend(removed.end, 0), array_append(removed.start, size(lines)), (a, b) -> {})"
    remaining_text = (
        rf"array_join(flatten({gaps.format('slice(lines, a + 1, b - a)')}), '\n')"
    )
    return (
        keyed.join(removals, "key", "left")
        .withColumns(
            {
                "lines": F.split("text", "\n"),
                "removed": F.coalesce("removed", F.array()),
            }
        )
        .selectExpr(
            *passthrough.aliases,
            f"if(size(removed) = 0, text, {remaining_text}) AS text",
            "CAST(nvl(array_size(lines), 0) AS long) AS n_lines",
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed_lines",
            "removed",
        )
    )


def _find_duplicate_chunks(chunks: DataFrame, materialize: Materializer) -> DataFrame:
    """Return duplicate chunks without their content, each with its first occurrence as `original`."""
    chunks = chunks.withColumn("hash", F.xxhash64("content"))
    duplicate_hashes = build_lookup_table(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(chunks.join(duplicate_hashes, "hash"))
    first_occurrence = F.expr("min(struct(key, start, before, after)) AS original")
    originals = materialize(candidates.groupBy("hash", "content").agg(first_occurrence))
    return (
        candidates.join(originals.hint("merge"), ["hash", "content"])
        .filter("key != original.key OR start != original.start")
        .drop("hash", "content")
    )


def _find_candidate_boundaries(duplicates: DataFrame) -> DataFrame:
    """Find spans next to a duplicate (`edge`) whose line hashes match those next to its original (`original_edge`).

    Each span is a struct of `key`, `start` and `end`. Boundaries between two adjacent duplicates are skipped.
    """
    n_before, n_after = (
        f"int(array_position(array_append(zip_with({side}, original.{side}, (a, b) -> a <=> b), false), false)) - 1"
        for side in ("before", "after")
    )
    sides = f"stack(2, start, false, -({n_before}), end, true, {n_after}) AS (cut, forward, reach)"
    return (
        duplicates.selectExpr(
            "key",
            "original.key AS original_key",
            "original.start - start AS shift",
            sides,
        )
        .groupBy("key", "cut")
        .agg(
            F.expr(
                "max(struct(abs(reach) AS n_lines, reach, original_key, shift)) AS longest"
            ),
            F.expr("min(forward) = max(forward) AS is_open"),
        )
        .filter("is_open AND longest.n_lines > 0")
        .selectExpr("key", "longest.*", "least(cut, cut + longest.reach) AS start")
        .selectExpr(
            "struct(key, start, start + n_lines AS end) AS edge",
            "struct(original_key AS key, start + shift AS start, start + shift + n_lines AS end) AS original_edge",
        )
    )


def _get_boundary_lines(texts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Fetch the lines (`fringe`) of each boundary span (`edge`), for both duplicates and originals."""
    spans = boundaries.selectExpr("explode(array(edge, original_edge)) AS edge")
    spans = build_lookup_table(
        spans.groupBy(F.col("edge.key").alias("key")).agg(
            F.collect_set("edge").alias("edges")
        )
    )
    return (
        texts.join(spans, "key")
        .select("edges", F.split("text", "\n").alias("lines"))
        .selectExpr(
            "inline(transform(edges, e -> struct(e, slice(lines, e.start + 1, e.end - e.start))))"
        )
        .toDF("edge", "fringe")
        .distinct()
    )


def _match_boundaries(boundaries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `key`, `start` and `end` of the boundary spans whose lines exactly match the original's."""
    original_lines = lines.toDF("original_edge", "original_fringe")
    joined = boundaries.join(lines.hint("merge"), "edge").join(
        original_lines.hint("merge"), "original_edge"
    )
    return joined.filter("fringe = original_fringe").select("edge.*")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted `removed` array per `key`."""
    removed_lines = F.expr(
        "sort_array(array_distinct(flatten(collect_set(sequence(start, end - 1))))) AS gone"
    )
    starts, ends = (
        f"filter(gone, (n, i) -> NOT get(gone, i {step}) <=> n {step})"
        for step in ("- 1", "+ 1")
    )
    merged_spans = f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b + 1 AS end)) AS removed"
    return spans.groupBy("key").agg(removed_lines).selectExpr("key", merged_spans)

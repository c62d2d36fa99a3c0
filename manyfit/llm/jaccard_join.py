"""Exact Jaccard similarity self-join on documents' word shingles, using adaptive prefix filtering.

A set of `n` shingles shares at least `ceil(threshold * n)` with any similar set. Under a global shingle ordering,
the first `k` shared shingles therefore fall within its first `n - ceil(threshold * n) + k`. A longer prefix needs
more index entries, but lets the join require `k` matches instead of one before verifying a pair (Wang, Li and
Feng, 2012).

1. Deduplicate identical sets, keeping one representative (`leader`) per group.
2. Prefilter with a fixed `k` in hash order to prune the many sets that cannot have a match.
3. Sort each remaining set's shingles by ascending frequency, and choose its `k` from its posting list lengths.
4. Pack similar sets into bounded blocks and build the inverted index over blocks. Thousands of near-duplicates
   then need only a few entries, and the join produces block pairs rather than document pairs.
5. For each block pair (a tile), count prefix matches and verify the candidates.

Only step 5 creates links. No step caps posting list lengths or the number of matches per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    sort_and_deduplicate,
    sums,
    to_list_array,
)
from manyfit.llm.frames import Materializer, map_texts, scratch_tables
from manyfit.llm.links import (
    TILE_RESULT_SCHEMA,
    group_exact_duplicates,
    build_tile_result,
    split_tile,
    with_components,
)
from manyfit.llm.text import hash_windows, split_words
from manyfit.operators.partitioning import build_lookup_table
from manyfit.storage import materialize

_FINGERPRINT_SCHEMA = "fingerprint struct<n_shingles: long, high: long, low: long>"
_PREFIX_SCHEMA = "leader long, n_copies long, n_shingles long, shingles array<long>, prefix long, matches long, anchor long"

# The number of matches the prefilter requires is a set's minimum overlap divided by this value.
_SCREEN_DIVISOR = 8

# Per-set overhead added to the shingle count when sizing blocks, which also bounds the number of sets in a block.
_SET_WEIGHT = 256

_COLUMNS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class _Similarity:
    threshold: Fraction
    shingle_words: int

    def least_overlap(self, n_shingles: np.ndarray) -> np.ndarray:
        return -(-n_shingles * self.threshold.numerator // self.threshold.denominator)

    def reached(self, overlap, total):
        """Check `overlap / total >= threshold` using integer arithmetic. Accepts arrays or columns."""
        return overlap * self.threshold.denominator >= total * self.threshold.numerator


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_matches: int = 16,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component)
    and `n_links` (number of other directly linked ids). Other columns are ignored, and empty input produces empty
    output. `max_matches` (the maximum `k`) and `block_shingles` (the block size) affect performance only.

    ASCII letters are lowercased, and texts are never truncated. A text with fewer than `shingle_words` words forms
    one shingle; a text that is null or has no words is never linked. Rows with the same id are treated as one
    document, represented by one of their texts. A row with a null id has no links and a null `component_id`.
    """
    if not 0 < threshold <= 1 or min(shingle_words, max_matches, block_shingles) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and all sizes must be at least 1"
        )
    similarity = _Similarity(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    with scratch_tables(docs.sparkSession, "jaccard-join") as checkpoint:
        fingerprints = checkpoint(
            map_texts(
                texts,
                lambda t: [_fingerprints(*shingle_sets(t, shingle_words))],
                _FINGERPRINT_SCHEMA,
                ["id"],
            )
        )
        duplicate_groups = group_exact_duplicates(
            fingerprints.filter("fingerprint.n_shingles > 0"), checkpoint
        )
        sets = checkpoint(
            _build_candidate_sets(
                texts,
                _prefilter_candidates(texts, duplicate_groups, similarity),
                shingle_words,
            )
        )
        prefixed_sets = checkpoint(
            _choose_prefixes(sets, similarity, max_matches, checkpoint)
        )
        block_members = checkpoint(_assign_blocks(prefixed_sets, block_shingles))
        index = checkpoint(_build_inverted_index(block_members))
        tiles = block_members.join(
            _candidate_tiles(index, similarity), "block"
        ).groupBy("low", "high")
        tile_results = checkpoint(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, similarity), TILE_RESULT_SCHEMA
            )
        )
        components = with_components(
            fingerprints, duplicate_groups, tile_results, checkpoint
        )
        return materialize(
            components.selectExpr(
                "id AS doc_id", "fingerprint.n_shingles", "component_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each component from `find_similar_documents`.

    For duplicate ids, only the row whose text sorts last is kept. All rows with a null id are kept.
    """
    components = find_similar_documents(docs, threshold, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids = build_lookup_table(
        id_counts.filter("doc_id != component_id OR count > 1")
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)
    repeated_ids = duplicate_ids.filter("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        docs.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that short texts still produce one full shingle.
    padded_offsets = lengths_to_offsets(n_words + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_windows = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = hash_windows(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], n_windows)
    ]
    return sort_and_deduplicate(shingles.view(np.int64), lengths_to_offsets(n_windows))


def _fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    rehashed = mix64(shingles.view(np.uint64)).view(np.int64)
    fields = [np.diff(offsets), sums(shingles, offsets), sums(rehashed, offsets)]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "high", "low"])


def _prefilter_candidates(
    texts: DataFrame, duplicate_groups: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return representatives whose hash-ordered prefix shares enough shingles with other prefixes to allow a match.

    Counting unmatched shingles lets partial aggregation reduce each shingle to one row per task, however frequent.
    """

    def extract_prefixes(batch: pa.StringArray) -> list:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        min_overlap = similarity.least_overlap(np.diff(offsets))
        lengths = np.diff(offsets) - min_overlap - (-min_overlap // _SCREEN_DIVISOR)
        return [
            to_list_array(
                shingles[concat_ranges(offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            )
        ]

    unmatched_counts = (
        map_texts(texts, extract_prefixes, "prefix array<long>", ["id"])
        .select("id", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("n_unmatched"))
    )
    size = F.col("fingerprint.n_shingles")
    is_candidate = similarity.reached(size - F.coalesce("n_unmatched", F.lit(0)), size)
    # The unmatched count for a duplicate id may span several texts, so it cannot be used for pruning.
    candidates = (
        duplicate_groups.filter("id = leader")
        .join(unmatched_counts, "id", "left")
        .filter(is_candidate | (F.col("n_rows") > 1))
    )
    return candidates.select("id", "n_copies", F.col("fingerprint").alias("chosen"))


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingle_columns(batch: pa.StringArray) -> list:
        sets = shingle_sets(batch, shingle_words)
        return [_fingerprints(*sets), to_list_array(*sets)]

    candidate_texts = texts.join(build_lookup_table(candidates), "id")
    sets = map_texts(
        candidate_texts,
        compute_shingle_columns,
        f"{_FINGERPRINT_SCHEMA}, shingles array<long>",
        candidates.columns,
    )
    sets = sets.filter("fingerprint = chosen").selectExpr(
        "id AS leader", "n_copies", "chosen.n_shingles", "shingles"
    )
    return sets.dropDuplicates(["leader"])


def _choose_prefixes(
    sets: DataFrame, similarity: _Similarity, max_matches: int, checkpoint: Materializer
) -> DataFrame:
    """Compute each set's shared `shingles` (rarest first), `prefix` length and required number of `matches`.

    Shingles unique to one set sort first and can never match, so only their count is retained.
    """
    postings = sets.select("leader", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_shingles = (
        postings.join(checkpoint(frequencies).hint("merge"), "shingle")
        .groupBy("leader")
        .agg(F.collect_list(F.struct("frequency", "shingle")).alias("entries"))
        .join(sets.drop("shingles"), "leader")
        .filter(similarity.reached(F.size("entries").cast("long"), F.col("n_shingles")))
    )

    def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                yield _with_prefixes(batch.slice(start, 512), similarity, max_matches)

    return shared_shingles.mapInArrow(add_prefixes, _PREFIX_SCHEMA)


def _with_prefixes(
    sets: pa.RecordBatch, similarity: _Similarity, max_matches: int
) -> pa.RecordBatch:
    entries, offsets = from_list_array(sets["entries"])
    frequencies, shingles = (field.to_numpy() for field in entries.flatten())
    set_indices = parent_indices(offsets)
    n_shingles = sets["n_shingles"].to_numpy()
    order = np.lexsort((shingles, frequencies, set_indices))
    frequencies = frequencies[order]
    shingles = shingles[order]
    prefix_lengths, required_matches = optimize_prefix_lengths(
        frequencies, offsets, similarity.least_overlap(n_shingles), max_matches
    )

    # Near-duplicates tend to share their smallest shingle of near-median frequency, regardless of boilerplate.
    median_frequency = frequencies[(offsets[:-1] + offsets[1:]) // 2][set_indices]
    is_near_median = (2 * frequencies >= median_frequency) & (
        frequencies <= 2 * median_frequency
    )
    anchor = np.minimum.reduceat(
        np.where(is_near_median, shingles, np.iinfo(np.int64).max), offsets[:-1]
    )
    columns = [
        sets["leader"],
        sets["n_copies"],
        n_shingles,
        to_list_array(shingles, offsets),
        prefix_lengths,
        required_matches,
        anchor,
    ]
    return pa.record_batch(
        columns,
        ["leader", "n_copies", "n_shingles", "shingles", "prefix", "matches", "anchor"],
    )


def optimize_prefix_lengths(
    frequencies: np.ndarray,
    offsets: np.ndarray,
    min_overlap: np.ndarray,
    max_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix length and required match count that minimize each set's estimated cost.

    The cost is one per entry from other sets in the prefix's posting lists, plus the overlap to verify for each
    candidate. Each candidate needs `k` of those entries, which bounds the number of candidates.
    """
    required_matches = np.minimum(np.arange(1, max_matches + 1), min_overlap[:, None])
    lengths = (np.diff(offsets) - min_overlap)[:, None] + required_matches
    cumulative_entries = lengths_to_offsets(frequencies - 1)
    n_entries = (
        cumulative_entries[offsets[:-1, None] + lengths]
        - cumulative_entries[offsets[:-1, None]]
    )
    best_idx = np.arange(len(required_matches)), (
        n_entries + min_overlap[:, None] * (n_entries // required_matches)
    ).argmin(axis=1)
    return lengths[best_idx], required_matches[best_idx]


def _assign_blocks(prefixed_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition the sets of each blocking key (`anchor`) into as many blocks as their total size requires."""
    block_counts = prefixed_sets.groupBy("anchor").agg(
        F.ceil(F.sum(F.col("n_shingles") + _SET_WEIGHT) / block_shingles).alias(
            "n_blocks"
        )
    )
    block_id = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("leader"), F.coalesce("n_blocks", F.lit(1)))
    )
    with_block_counts = prefixed_sets.join(
        build_lookup_table(block_counts.filter("n_blocks > 1")), "anchor", "left"
    )
    return with_block_counts.withColumn("block", block_id).drop("anchor", "n_blocks")


def _build_inverted_index(block_members: DataFrame) -> DataFrame:
    """Build one index row per (shingle, block), summarizing the block's sets whose prefix contains the shingle."""
    return (
        block_members.withColumn(
            "shingle", F.explode(F.slice("shingles", 1, F.col("prefix").cast("int")))
        )
        .groupBy("shingle", "block")
        .agg(
            F.count("*").alias("n_sets"),
            F.min("matches").alias("matches"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
    )


def _candidate_tiles(index: DataFrame, similarity: _Similarity) -> DataFrame:
    """Return the block pairs (`low`, `high`) with enough prefix matches, with one row per `block` in each pair."""
    length_filter = similarity.reached(
        F.col("a.largest"), F.col("b.smallest")
    ) & similarity.reached(F.col("b.largest"), F.col("a.smallest"))
    return (
        index.alias("a")
        .join(index.alias("b").hint("merge"), "shingle")
        .filter(
            F.expr("a.block < b.block OR a.block = b.block AND a.n_sets + b.n_sets > 2")
            & length_filter
        )
        .groupBy(F.col("a.block").alias("low"), F.col("b.block").alias("high"))
        .agg(F.expr("count(*) >= min(least(a.matches, b.matches)) AS is_candidate"))
        .filter("is_candidate")
        .selectExpr("low", "high", "explode(array_distinct(array(low, high))) AS block")
    )


def _join_tile(tile: pa.Table, similarity: _Similarity) -> pa.Table:
    left, right, candidates = split_tile(tile)
    shingles, offsets = from_list_array(tile["shingles"])
    shingles = shingles.to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    required_matches = tile["matches"].to_numpy()

    prefix_matches = _count_overlaps(
        shingles, offsets, tile["prefix"].to_numpy(), left, right
    )
    candidates &= prefix_matches >= np.minimum.outer(
        required_matches[left], required_matches[right]
    )
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left, right = left[left_mask], right[right_mask]

    overlaps = _count_overlaps(shingles, offsets, np.diff(offsets), left, right)
    is_similar = similarity.reached(
        overlaps, np.add.outer(sizes[left], sizes[right]) - overlaps
    )
    left_idx, right_idx = np.nonzero(candidates[left_mask][:, right_mask] & is_similar)
    return build_tile_result(tile, left[left_idx], right[right_idx])


def _count_overlaps(
    shingles: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
):
    """Count the shingles shared by each (`left`, `right`) pair, using the first `lengths` shingles of each set."""
    set_indices = np.concatenate([left, right])
    row_indices = parent_indices(lengths_to_offsets(lengths[set_indices]))
    vocabulary, col_indices = np.unique(
        shingles[concat_ranges(offsets[set_indices], lengths[set_indices])],
        return_inverse=True,
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _COLUMNS_PER_PRODUCT):
        indicators = np.zeros(
            (len(set_indices), min(_COLUMNS_PER_PRODUCT, len(vocabulary) - start)),
            np.float32,
        )
        in_chunk = (col_indices >= start) & (col_indices < start + _COLUMNS_PER_PRODUCT)
        indicators[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        counts += (indicators[: len(left)] @ indicators[len(left) :].T).astype(np.int64)
    return counts

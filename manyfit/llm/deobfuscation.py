"""Undo leetspeak, letter spacing and letter repetition by noisy-channel decoding.

Each input character can be kept, replaced with a lookalike letter, or deleted if it pads a word. These candidates form
a lattice, and each has a channel cost. The Viterbi algorithm finds the most probable path given those costs and a
character n-gram model of the corpus.

Most positions have a single candidate, and all paths converge `ORDER - 1` positions after the last ambiguous one. A
text therefore splits into short independent segments, and decoding is vectorized across all segments in a batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import concat_ranges, run_start_mask, shift_values
from manyfit.llm.frames import map_texts
from manyfit.llm.text import code_points, append_suffix, map_characters
from manyfit.storage import materialize

ORDER = 5

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
}

# Characters inserted between the letters of a word to obfuscate it.
SEPARATOR_CHARS = " .-_*"

# Channel costs in nats for a leet substitution, a separator, a doubled letter, and each repeat in a longer run.
_LEET_COST = 2.0
_SPACER_COST = 0.5
_DOUBLING_COST = 6.0
_REPEAT_COST = 1.0

# Backoff penalty in nats for each character of context dropped.
_BACKOFF_COST = 1.5

# Segments whose paths do not converge within this length are split and decoded in chunks.
_MAX_SEGMENT_LENGTH = 64

_BITS_PER_SYMBOL = 8
_SPACE = 0x20
_DELETED = -1
_BATCH_BYTES = 2**20
_PADDING = " " * ORDER


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model. Stores the known n-grams and log P(last character | context) for each order from 1."""

    grams: list[pd.Index]
    log_probabilities: list[np.ndarray]
    unknown: float

    @classmethod
    def fit(cls, docs: DataFrame, max_ngrams: int = 2**22) -> "CharacterModel":
        """Count all character n-grams in `text`, keeping those with relative frequency of at least `1 / max_ngrams`."""
        max_order_counts = map_texts(
            docs, _count_ngrams, "gram long, n long", piece_bytes=4 * _BATCH_BYTES
        )
        max_order_counts = materialize(
            max_order_counts.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        total = max_order_counts.agg(F.sum("n")).first()[0] or 1
        all_counts = (
            max_order_counts.withColumn(
                "order", F.explode(F.sequence(F.lit(1), F.lit(ORDER)))
            )
            .groupBy(
                "order",
                F.expr(f"gram % shiftleft(1L, {_BITS_PER_SYMBOL} * order)").alias(
                    "gram"
                ),
            )
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= total / max_ngrams)
            .toArrow()
            .to_pandas()
        )
        ngrams = []
        log_probs = []
        context_counts = pd.Series({0: total})
        for order in range(1, ORDER + 1):
            counts = all_counts[all_counts["order"] == order].set_index("gram")["n"]
            ngrams.append(counts.index)
            log_probs.append(
                np.log(
                    counts.to_numpy()
                    / context_counts[
                        counts.index.to_numpy() >> _BITS_PER_SYMBOL
                    ].to_numpy()
                )
            )
            context_counts = counts
        return cls(ngrams, log_probs, -float(np.log(max_ngrams)))

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last character, backing off to shorter contexts as needed."""
        result = np.full(len(ngrams), self.unknown - ORDER * _BACKOFF_COST)
        missing = np.arange(len(ngrams))
        for order in range(ORDER, 0, -1):
            indices = self.grams[order - 1].get_indexer(
                ngrams[missing] & _ngram_mask(order)
            )
            found = indices >= 0
            result[missing[found]] = (
                self.log_probabilities[order - 1][indices[found]]
                - (ORDER - order) * _BACKOFF_COST
            )
            missing = missing[~found]
        return result

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the most probable decoding of each text, in lowercase."""
        codes, symbols, offsets = _encode_characters(texts)
        positions, candidates, costs = _build_lattice(codes, symbols, self)
        decoded = candidates[
            np.arange(len(positions)),
            _viterbi(symbols, positions, candidates, costs, self),
        ]

        restored = codes.copy()
        is_replaced = (decoded != _DELETED) & (decoded != symbols[positions])
        restored[positions[is_replaced]] = decoded[is_replaced]
        deleted = positions[decoded == _DELETED]
        text = np.delete(restored, deleted).tobytes().decode("utf-32-le")
        offsets = (offsets - np.searchsorted(deleted, offsets)).tolist()
        return pa.array(
            [
                text[start : end - len(_PADDING)]
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `restored` text of each row. Null text gives an empty string."""
    return map_texts(
        docs,
        lambda texts: [model.restore(texts)],
        "restored string",
        keep,
        _BATCH_BYTES,
    )


def _ngram_mask(order: int) -> int:
    return (1 << _BITS_PER_SYMBOL * order) - 1


def _encode_characters(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased code points, their model symbols, and the text offsets.

    Each text is padded with trailing spaces so that it does not leak into the n-gram context of the next one.
    """
    codes, offsets = code_points(append_suffix(pc.utf8_lower(texts), _PADDING))
    return codes, map_characters(codes, _char_to_symbol, np.uint8), offsets


def _char_to_symbol(character: str) -> int:
    """Map a character to a model symbol. Printable ASCII is unchanged; other letters hash to the 32 control codes."""
    if character.isspace():
        return _SPACE
    if character.isascii() and character.isprintable():
        return ord(character)
    return ord(character) % 32 if character.isalpha() else 0x7F


def _ngram_view(symbols: np.ndarray) -> np.ndarray:
    """Return a sliding-window int64 view whose low bytes hold the n-gram ending at each position."""
    padded = np.concatenate([np.full(7, _SPACE, np.uint8), symbols])
    return np.ndarray(len(symbols), ">i8", padded, strides=(1,))


def _count_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        _ngram_view(_encode_characters(texts)[1]) & _ngram_mask(ORDER),
        return_counts=True,
    )


def _membership_mask(symbols: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        symbols.tobytes().translate(bytes(symbol in members for symbol in range(256))),
        bool,
    )


def _build_lattice(
    codes: np.ndarray, symbols: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, ...]:
    """Return the ambiguous positions, four candidate symbols for each, and their costs (infinite if disallowed).

    The candidates are the original character, two lookalike letters, and deletion.
    """
    is_letter = _membership_mask(
        symbols, bytes([*range(32), *range(ord("a"), ord("z") + 1)])
    )
    is_leet = _membership_mask(symbols, "".join(LEET_SUBSTITUTIONS).encode())
    in_word = is_letter | is_leet

    isolated = in_word & ~shift_values(in_word, 1) & ~shift_values(in_word, -1)
    is_separator = (
        _membership_mask(symbols, SEPARATOR_CHARS.encode())
        & shift_values(isolated, 1)
        & shift_values(isolated, -1)
    )
    is_separator &= shift_values(is_separator, 2) | shift_values(is_separator, -2)

    # Treat a character as leetspeak only near a letter in the same word, so plain numbers are preserved.
    # Exclamation marks at the end of a word are preserved too.
    near_letter = is_letter
    in_word_span = in_word | is_separator
    for _ in range(4):
        near_letter = in_word_span & (
            near_letter | shift_values(near_letter, 1) | shift_values(near_letter, -1)
        )
    is_exclamation = symbols == ord("!")
    is_leet = (
        is_leet
        & near_letter
        & (~is_exclamation | shift_values(in_word_span & ~is_exclamation, -1))
    )

    is_repeat = near_letter & (codes == shift_values(codes, 1))
    in_long_run = is_repeat & (shift_values(is_repeat, 1) | shift_values(is_repeat, -1))
    # A doubled letter is a deletion candidate only if its surrounding n-gram is unknown to the model.
    doubles = np.flatnonzero(is_repeat & ~in_long_run & is_letter)
    is_repeat[doubles] = (
        model.grams[-1].get_indexer(
            _ngram_view(symbols)[doubles + 1] & _ngram_mask(ORDER)
        )
        < 0
    )

    positions = np.flatnonzero(is_leet | is_separator | is_repeat)
    candidate_table = np.full((1 << _BITS_PER_SYMBOL, 4), _DELETED)
    candidate_table[:, 0] = np.arange(len(candidate_table))
    for leet_char, letters in LEET_SUBSTITUTIONS.items():
        candidate_table[ord(leet_char), 1 : 1 + len(letters)] = list(letters.encode())
    candidates = candidate_table[symbols[positions]]
    costs = np.zeros(candidates.shape)
    costs[:, 1:3] = np.where(candidates[:, 1:3] != _DELETED, _LEET_COST, np.inf)
    deletion_masks = [
        is_separator[positions],
        in_long_run[positions],
        is_repeat[positions],
    ]
    costs[:, 3] = np.select(
        deletion_masks, [_SPACER_COST, _REPEAT_COST, _DOUBLING_COST], np.inf
    )
    return positions, candidates, costs


def _find_segments(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the lattice segments that are decoded independently."""
    is_start = np.diff(positions, prepend=-ORDER) >= ORDER
    starts = positions[is_start]
    ends = positions[np.roll(is_start, -1)] + ORDER
    n_chunks = -((starts - ends) // _MAX_SEGMENT_LENGTH)
    starts = np.repeat(starts, n_chunks) + _MAX_SEGMENT_LENGTH * concat_ranges(
        0, n_chunks
    )
    return starts, np.minimum(np.repeat(ends, n_chunks) - starts, _MAX_SEGMENT_LENGTH)


def _viterbi(
    symbols: np.ndarray,
    positions: np.ndarray,
    candidates: np.ndarray,
    costs: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the index of the candidate on the best path for each of `positions`."""
    starts, lengths = _find_segments(positions)
    # Unambiguous positions map to an appended sentinel row that allows only the original character.
    row_by_position = np.full(len(symbols), len(positions), np.int32)
    row_by_position[positions] = np.arange(len(positions))
    candidates = np.vstack([candidates, [0, 0, 0, 0]])
    costs = np.vstack([costs, [0, np.inf, np.inf, np.inf]])
    allowed = np.isfinite(costs)

    # Each path tracks its segment, state (most recent characters), score, and a backpointer into the previous step.
    segment = backpointer = np.arange(len(starts))
    state = _ngram_view(symbols)[starts] >> _BITS_PER_SYMBOL & _ngram_mask(ORDER - 1)
    score = np.zeros(len(starts))
    trellis = []
    for step in range(lengths.max(initial=0)):
        position = starts[segment] + step
        path, candidate = np.nonzero(allowed.take(row_by_position[position], axis=0))
        segment = segment[path]
        state = state[path]
        position = position[path]
        row = row_by_position[position]
        symbol = np.where(candidate == 0, symbols[position], candidates[row, candidate])
        score = score[path] - costs[row, candidate]
        is_emitted = symbol != _DELETED
        ngrams = state[is_emitted] << _BITS_PER_SYMBOL | symbol[is_emitted]
        score[is_emitted] += model.log_probability(ngrams)
        state[is_emitted] = ngrams & _ngram_mask(ORDER - 1)

        # Keep the best path per state, or the single best path once a segment ends.
        is_finished = lengths[segment] == step + 1
        best = _argmax_per_key(
            segment << _BITS_PER_SYMBOL * ORDER | np.where(is_finished, 0, state), score
        )
        trellis.append(
            (
                row[best],
                candidate[best],
                backpointer[path[best]],
                np.flatnonzero(is_finished[best]),
            )
        )
        backpointer = np.flatnonzero(~is_finished[best])
        segment = segment[best[backpointer]]
        state = state[best[backpointer]]
        score = score[best[backpointer]]

    best_candidates = np.zeros(len(candidates), np.int64)
    paths = np.zeros(0, np.int64)
    for row, candidate, backpointer, finished_paths in reversed(trellis):
        paths = np.concatenate([paths, finished_paths])
        best_candidates[row[paths]] = candidate[paths]
        paths = backpointer[paths]
    return best_candidates[:-1]


def _argmax_per_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score for each key, taking the first on ties."""
    order = np.argsort(keys, kind="stable")
    is_start = run_start_mask(keys[order])
    max_scores = np.maximum.reduceat(scores[order], np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    best = order[scores[order] == max_scores]
    return best[run_start_mask(keys[best])]

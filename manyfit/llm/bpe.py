"""Byte-level BPE encoding and decoding with a given vocabulary, using a pair occurrence index.

Each task pre-tokenizes a chunk of its partition and stores the distinct pre-tokens as linked lists of symbols. An index
maps each mergeable pair to its positions. Merges are applied in ascending rank order, each to all of its positions at
once, and only the adjacent pairs are reindexed. No shuffle is required.
"""

import heapq
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.decoders import Replace

from manyfit.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    run_start_mask,
    shift_values,
    sums,
    to_list_array,
)
from manyfit.llm.frames import PassthroughColumns, map_texts, split_batch
from manyfit.llm.text import binary_array, utf8_bytes

# Bytes of text per index. Each rank costs a few array operations per index, so larger chunks are faster.
_INDEX_BYTES = 2**23

_OTHER, _LETTER, _NUMBER, _WHITESPACE = range(4)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id and merges indexed by rank. Each merge is a row of (left id, right id, merged id)."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    added_ids: dict[bytes, int]
    character_classes: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in the `tokenizers` format. Raise ValueError for unsupported steps or options."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        added_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in ids.items()
            if token.encode() not in added_ids
        }
        tokens |= {i: token for token, i in added_ids.items()}

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        max_rank_by_token = np.full(max(tokens) + 1, _NONE)
        ranks = np.arange(len(merges))
        np.maximum.at(max_rank_by_token, merges[:, 2], ranks)
        if (max_rank_by_token[merges[:, :2]] > ranks[:, None]).any():
            raise ValueError("every merge must rank after those that make its parts")
        return cls(
            pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary()),
            np.array([ids[character] for character in alphabet], np.int32),
            merges,
            added_ids,
            _character_classes(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `token_ids` of each row's full `text`. Null or empty text gives an empty list.

    Added tokens such as `<|endoftext|>` are recognized in the text but never inserted. Rows are encoded independently,
    so duplicates are preserved. An output column overwrites a `keep` column with the same name.
    """
    return map_texts(
        docs,
        lambda texts: [encode_texts(texts, vocabulary)],
        "token_ids array<int>",
        keep,
        _INDEX_BYTES,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the text `decoded` from each row's `token_ids`.

    A null list gives empty text, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    passthrough = PassthroughColumns(keep)
    input_df = encoded.select(
        *passthrough.columns(), F.col("token_ids").cast("array<long>")
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, 8 * np.diff(from_list_array(batch["token_ids"])[1]), _INDEX_BYTES
            ):
                decoded = decode_ids(chunk["token_ids"], vocabulary)
                yield chunk.drop_columns("token_ids").append_column("decoded", decoded)

    schema = StructType(
        [*input_df.schema.fields[:-1], StructField("decoded", StringType())]
    )
    return passthrough.restore(input_df.mapInArrow(decode_partition, schema), "decoded")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and then decode in a single pass, returning both `token_ids` and `decoded`."""

    def encode_and_decode(texts: pa.StringArray) -> list:
        token_ids = encode_texts(texts, vocabulary)
        return [token_ids, decode_ids(token_ids, vocabulary)]

    return map_texts(
        docs,
        encode_and_decode,
        "token_ids array<int>, decoded string",
        keep,
        _INDEX_BYTES,
    )


def encode_texts(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    data, text_offsets = utf8_bytes(texts)
    added_spans = _find_added_tokens(data, text_offsets, vocabulary)
    is_start = _pre_token_starts(
        data,
        np.concatenate([text_offsets, added_spans.ravel()]),
        vocabulary.character_classes,
    )
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start)
    pre_tokens = binary_array(data, starts).dictionary_encode()

    pre_token_bytes, offsets = utf8_bytes(pre_tokens.dictionary)
    symbols = vocabulary.byte_ids[pre_token_bytes]
    for entry in np.unique(
        pre_tokens.indices.to_numpy()[np.searchsorted(starts, added_spans[:, 0])]
    ):
        symbols[offsets[entry] : offsets[entry + 1]] = _NONE
        symbols[offsets[entry]] = vocabulary.added_ids[
            pre_tokens.dictionary[entry].as_py()
        ]
    symbols = _PairIndex(symbols, offsets, vocabulary.merges).merge_all()

    is_token = symbols != _NONE
    encodings = to_list_array(
        symbols[is_token], lengths_to_offsets(sums(is_token, offsets))
    )
    ids, id_offsets = from_list_array(encodings.take(pre_tokens.indices))
    return to_list_array(ids, id_offsets[np.searchsorted(starts, text_offsets)])


def decode_ids(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    ids, offsets = from_list_array(token_ids)
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    data, token_offsets = utf8_bytes(
        vocabulary.tokens.take(pc.if_else(is_known, ids, None))
    )
    texts = binary_array(data, token_offsets[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class _PairIndex:
    """Doubly linked lists of pre-token symbols, with an index from merge rank to the start positions of its pair.

    Entries invalidated by a merge are not removed; `rank_at` is used to filter out the stale ones.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        # Links at pre-token boundaries point to a shared sentinel position that holds no symbol.
        self.outside = len(symbols)
        self.symbols = np.append(symbols, np.int32(_NONE))
        positions = np.arange(len(self.symbols))
        self.following = positions + 1
        self.preceding = positions - 1
        self.following[offsets - 1] = self.preceding[offsets] = self.outside

        self.merges = merges
        keys = self._keys(merges[:, 0], merges[:, 1])
        self.ranks_by_key = np.argsort(keys).astype(np.int32)
        self.sorted_keys = keys[self.ranks_by_key]
        self.rank_at = np.full(len(self.symbols), _NONE, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active_ranks: list[int] = []
        self._index(positions)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with `_NONE` at positions merged into an earlier one."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            positions = np.concatenate(self.occurrences.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                self._merge(positions, rank)
        return self.symbols[: self.outside]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        left, right, merged = self.merges[rank]
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions = np.sort(positions)
            indices = np.arange(len(positions))
            overlaps = np.append(False, self.following[positions[:-1]] == positions[1:])
            positions = positions[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        right_positions = self.following[positions]
        self.symbols[positions] = merged
        self.symbols[right_positions] = self.rank_at[right_positions] = _NONE
        self.following[positions] = self.following[right_positions]
        self.preceding[self.following[positions]] = positions
        prev_positions = self.preceding[positions]
        self._index(
            np.concatenate(
                [prev_positions[self.rank_at[prev_positions] != rank], positions]
            )
        )

    def _index(self, positions: np.ndarray) -> None:
        keys = self._keys(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        slots = np.minimum(
            np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1
        )
        ranks = np.where(
            self.sorted_keys[slots] == keys, self.ranks_by_key[slots], _NONE
        )
        self.rank_at[positions] = ranks

        mergeable = np.flatnonzero(ranks != _NONE)
        by_rank = mergeable[
            np.argsort(
                ranks[mergeable].astype(np.min_scalar_type(len(self.merges))),
                kind="stable",
            )
        ]
        ranks = ranks[by_rank]
        positions = positions[by_rank]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.occurrences:
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[start:end])

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _pre_token_starts(
    data: np.ndarray, boundaries: np.ndarray, character_classes: np.ndarray
) -> np.ndarray:
    """Return a mask marking each pre-token's first byte and the end of the data. No pre-token crosses `boundaries`.

    A pre-token is a contraction; a run of letters, of numbers or of other characters with an optional leading space;
    or a run of whitespace, excluding its last character if more text follows.
    """
    classes = _byte_classes(data, character_classes)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary[: len(data) + 1].copy()
    is_start[:-1] |= run_start_mask(classes)

    is_whitespace = classes == _WHITESPACE
    last_whitespace = (
        np.flatnonzero(
            shift_values(is_whitespace, 1) & ~is_whitespace & ~is_boundary[: len(data)]
        )
        - 1
    )
    is_start[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _byte_classes(data: np.ndarray, character_classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(character_classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[non_ascii] = np.repeat(
        character_classes[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return classes


def _find_added_tokens(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the (start, end) span of each added token, using leftmost-longest matching."""
    spans = []
    if vocabulary.added_ids:
        pattern = re.compile(
            b"|".join(
                map(re.escape, sorted(vocabulary.added_ids, key=len, reverse=True))
            )
        )
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(data.data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the same Unicode version as the `tokenizers` library."""
    # Letters, numbers and whitespace are all in the first four Unicode planes.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITESPACE, r"\S+"),
    ):
        classes[
            list(map(ord, Replace(Regex(exclude_pattern), "").decode([characters])))
        ] = char_class
    return classes


def _byte_alphabet() -> list[str]:
    """Return the character for each byte in a vocabulary file. Space and unprintable bytes map to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and model["merges"]
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE without normalizer, prefix space or dropout is supported"
        )

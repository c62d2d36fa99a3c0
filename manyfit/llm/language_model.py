"""A hashed maximum-entropy language model with a class-factored softmax.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token. Each of the most frequent tokens has
its own outcome; all other tokens are pooled into outcomes by their first two bytes. Outcomes are grouped into classes:

    P(token | context) = P(class | context) * P(outcome | class, context) * P(token | outcome).

The first two factors are softmaxes over sums of weight rows, indexed by hashed n-gram and skip-gram features of the
context. The last is the token's fraction of its outcome's smoothed count, where each pool reserves probability mass for
unseen words. With all weights zero this is the unigram model, so training only has to learn the effect of context.

The full vocabulary stays in a Spark table. Tasks hold only its head, a bounded set of the most frequent tokens, and the
counts of the remaining (tail) tokens are looked up with a join.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import (
    lengths_to_offsets,
    mix64,
    shift_values,
    sums,
    to_list_array,
)
from manyfit.llm.frames import (
    PassthroughColumns,
    map_texts,
    scratch_tables,
    split_text_batches,
    sanitized_text,
)
from manyfit.llm.text import split_words
from manyfit.storage import materialize

SMOOTHING = 0.5

# The number of classes, and of outcomes per class. Half of the outcomes are single tokens and half are pools.
_WIDTH = 32
_N_SINGLES = _N_POOLS = _WIDTH * _WIDTH // 2

# Only this many of the most frequent words get their own id in context features. The rest are represented by suffix.
_N_CONTEXT_WORDS = 2_048

# Clipping logits keeps every probability above zero, even after a text that repeats one word a million times.
_MAX_LOGIT = 30.0

_BATCH_TOKENS = 1_024
_ROWS_PER_SLAB = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The weight matrix has `2 ** hash_bits` rows. Documents are split across `steps` by text hash. In each step, shards
    of about `shard_tokens` tokens run mini-batch gradient updates from the current weights. Spark then averages their
    updates to each row, weighted by visit count (iterative parameter mixing; McDonald, Hall and Mann, 2010). Every
    token is used once per epoch. The vocabulary head holds tokens with a relative frequency of at least `1 / max_head`.
    """

    hash_bits: int = 15
    epochs: int = 1
    steps: int = 3
    shard_tokens: int = 3_000_000
    learning_rate: float = 0.5
    max_head: int = 2**21
    seed: int = 0


class _Tokens(NamedTuple):
    hashes: np.ndarray
    pools: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class _Predictor:
    """Bounded-size model state: the vocabulary head by descending count, smoothed outcome counts and the weights."""

    head: pd.Index
    head_counts: np.ndarray
    masses: np.ndarray
    weights: np.ndarray

    def examples(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's rank in the head (-1 if absent), outcome, and weight row per softmax and feature."""
        ranks = self.head.get_indexer(tokens.hashes)
        outcomes = np.where(
            (ranks >= 0) & (ranks < _N_SINGLES), ranks, _N_SINGLES + tokens.pools
        )
        context_ids = (
            np.where(
                (ranks >= 0) & (ranks < _N_CONTEXT_WORDS), 2**16 + ranks, tokens.endings
            )
            + 1
        )

        def lag(values: np.ndarray) -> np.ndarray:
            lagged = shift_values(values, 1)
            lagged[tokens.offsets[:-1]] = 0
            return lagged

        lag1 = lag(context_ids)
        lag2 = lag(lag1)
        # Bigram, trigram, one-word skip-gram, and the last byte of the previous word.
        features = (lag1, lag1 << 20 | lag2, lag2, lag(tokens.endings & 0xFF))
        class_offsets = mix64(np.arange(1, _WIDTH + 1, dtype=np.uint64)).view(np.int64)[
            outcomes // _WIDTH
        ]
        rows = np.empty((2, len(features), len(ranks)), np.int32)
        for i, feature in enumerate(features):
            hashes = mix64((feature | i + 1 << 40).view(np.uint64)).view(np.int64)
            rows[0, i] = hashes & len(self.weights) - 1
            rows[1, i] = hashes + class_offsets & len(self.weights) - 1
        return ranks, outcomes, rows

    def factors(self, outcomes: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        """Yield the batch slice, weight rows, unnormalized probabilities and labels per mini-batch and softmax."""
        masses = self.masses.reshape(_WIDTH, _WIDTH).astype(np.float32)
        for start in range(0, len(outcomes), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, members = np.divmod(outcomes[batch], _WIDTH)
            priors = masses.sum(axis=1), masses.take(classes, axis=0)
            for batch_rows, prior, labels in zip(
                rows[..., batch].astype(np.intp), priors, (classes, members)
            ):
                scores = self.weights.take(batch_rows[0], axis=0)
                for feature_rows in batch_rows[1:]:
                    scores += self.weights.take(feature_rows, axis=0)
                np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
                scores *= prior
                yield batch, batch_rows, scores, labels

    def log10_outcome(self, outcomes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        probability = np.ones(len(outcomes))
        ones = np.ones(_WIDTH, np.float32)
        for batch, _, scores, labels in self.factors(outcomes, rows):
            probability[batch] *= scores[np.arange(len(labels)), labels] / (
                scores @ ones
            )
        return np.log10(probability)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. `counts` holds the hash of each distinct training `token` and its count `n`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    predictor: _Predictor

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Fit the model on all tokens in `text`. Null text is treated as empty, and rows are not deduplicated.

        If the input is empty, every token is unseen and gets the same probability.
        """
        partial = map_texts(
            docs, _count_tokens, "token long, pool long, n long", piece_bytes=2**22
        )
        counts = materialize(
            partial.groupBy("token").agg(
                F.min("pool").alias("pool"), F.sum("n").alias("n")
            )
        )
        pools = (
            counts.groupBy("pool")
            .agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct"))
            .collect()
        )
        n_tokens = sum(pool.n for pool in pools)
        n_distinct = sum(pool.n_distinct for pool in pools)

        head = counts.where(F.col("n") >= n_tokens / config.max_head).toArrow()
        head = head.sort_by([("n", "descending"), ("token", "ascending")]).to_pandas()
        masses = np.concatenate([np.zeros(_N_SINGLES), np.full(_N_POOLS, SMOOTHING)])
        for pool in pools:
            masses[_N_SINGLES + pool.pool] += pool.n + SMOOTHING * pool.n_distinct
        for rank, token in enumerate(head[:_N_SINGLES].itertuples()):
            masses[rank] = token.n + SMOOTHING
            masses[_N_SINGLES + token.pool] -= masses[rank]

        weights = np.zeros((2**config.hash_bits, _WIDTH), np.float32)
        predictor = _Predictor(
            pd.Index(head["token"]), head["n"].to_numpy(), masses, weights
        )
        return cls(
            counts,
            n_tokens,
            n_distinct,
            _train(docs, predictor, n_tokens, config) if pools else predictor,
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score each row, returning the `keep` columns, `n_tokens`, `n_known`, `base_score` and `score`.

        `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole text under this
        model, and `base_score` under the smoothed unigram model. Null or empty text is a single end-of-text token.
        Rows are scored independently, regardless of id. Result columns overwrite `keep` columns with the same name.
        """
        passthrough = PassthroughColumns(keep)
        predictor = self.predictor
        schema = "n_tokens long, n_head long, head_gain double, context_score double, tail array<long>"
        scored = map_texts(
            docs.select(*passthrough.columns(), "text"),
            lambda t: _score_texts(t, predictor),
            schema,
            passthrough.aliases,
        )
        unseen_score = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        with scratch_tables(docs.sparkSession, "language-model") as materialize_scratch:
            rows = materialize_scratch(
                scored.withColumn("row", F.monotonically_increasing_id())
            )
            tail_stats = (
                rows.select("row", F.explode("tail").alias("token"))
                .join(self.counts.hint("merge"), "token")
                .groupBy("row")
                .agg(
                    F.count("*").alias("n_tail"),
                    F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("tail_gain"),
                )
            )
            gain = F.col("head_gain") + F.coalesce("tail_gain", F.lit(0.0))
            result_columns = {
                "n_known": F.col("n_head") + F.coalesce("n_tail", F.lit(0)),
                "base_score": gain + F.col("n_tokens") * unseen_score,
                "score": gain + F.col("context_score"),
            }
            joined = rows.join(tail_stats, "row", "left").withColumns(result_columns)
            return materialize(passthrough.restore(joined, "n_tokens", *result_columns))


def _tokenize(texts: pa.StringArray) -> _Tokens:
    words = split_words(pc.ascii_lower(texts))
    offsets = words.offsets + np.arange(len(words.offsets))
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[1:] - 1] = False

    def pack_bytes(high_idx: np.ndarray, low_idx: np.ndarray) -> np.ndarray:
        return words.data[high_idx].astype(np.uint64) << 8 | words.data[low_idx]

    # The end-of-text token is zero in all three arrays.
    hashes, pools, suffixes = np.zeros((3, offsets[-1]), np.int64)
    hashes[is_word] = words.hashes().view(np.int64)
    pools[is_word] = mix64(pack_bytes(words.starts, words.starts + 1)) & _N_POOLS - 1
    suffixes[is_word] = pack_bytes(
        np.maximum(words.starts, words.ends - 2), words.ends - 1
    )
    return _Tokens(hashes, pools, suffixes, offsets)


def _count_tokens(texts: pa.StringArray) -> list:
    tokens = _tokenize(texts)
    codes, unique_hashes = pd.factorize(tokens.hashes)
    pools = np.empty(len(unique_hashes), np.int64)
    pools[codes] = tokens.pools
    return [unique_hashes, pools, np.bincount(codes)]


def _score_texts(texts: pa.StringArray, predictor: _Predictor) -> list:
    """Score a batch of texts. `context_score` treats every token as unseen; the gain corrects for training counts."""
    tokens = _tokenize(texts)
    ranks, outcomes, rows = predictor.examples(tokens)
    context_scores = predictor.log10_outcome(outcomes, rows) + np.log10(
        SMOOTHING / predictor.masses[outcomes]
    )
    in_head, gains = ranks >= 0, np.zeros(len(ranks))
    gains[in_head] = np.log10(predictor.head_counts[ranks[in_head]] / SMOOTHING + 1)
    n_tokens = np.diff(tokens.offsets)
    n_head = sums(in_head, tokens.offsets)
    tail = to_list_array(tokens.hashes[~in_head], lengths_to_offsets(n_tokens - n_head))
    return [
        n_tokens,
        n_head,
        sums(gains, tokens.offsets),
        sums(context_scores, tokens.offsets),
        tail,
    ]


def _train(
    docs: DataFrame, predictor: _Predictor, n_tokens: int, config: TrainingConfig
) -> _Predictor:
    n_shards = math.ceil(n_tokens / config.steps / config.shard_tokens)
    visits = np.zeros(len(predictor.weights), np.float32)
    for step in [*range(config.steps)] * config.epochs:
        texts = docs.select(sanitized_text()).where(
            F.pmod(F.xxhash64("text"), F.lit(config.steps)) == step
        )
        updates = texts.coalesce(n_shards).mapInArrow(
            lambda batches: _train_shard(batches, predictor, visits, config),
            "slab long, change binary, visits binary",
        )
        averaged = (
            updates.groupBy("slab")
            .applyInArrow(_average_slab_updates, updates.schema)
            .toArrow()
            .sort_by("slab")
        )
        if len(averaged):
            deltas, new_visits = _deserialize_slabs(averaged)
            predictor = replace(
                predictor, weights=predictor.weights + deltas.reshape(-1, _WIDTH)
            )
            visits = visits + new_visits.ravel()
    return predictor


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    initial: _Predictor,
    previous_visits: np.ndarray,
    config: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    """Run stochastic gradient ascent on the log-likelihood, decaying each row's learning rate with its visit count.

    The softmax gradient is the one-hot label minus its expected value. The expectation is estimated from a single
    sample, which keeps the gradient unbiased and updates only two weights per row.
    """
    predictor = replace(initial, weights=initial.weights.copy())
    flat_weights = predictor.weights.ravel()
    visits = np.zeros(len(initial.weights))
    rng = np.random.default_rng(config.seed)
    cumsum_matrix = np.triu(np.ones((_WIDTH, _WIDTH), np.float32))
    for batch in split_text_batches(batches):
        _, outcomes, rows = predictor.examples(_tokenize(batch["text"]))
        visits += np.bincount(rows.ravel(), minlength=len(visits))
        row_rates = (
            config.learning_rate / np.sqrt(visits + previous_visits + _WIDTH)
        ).astype(np.float32)
        order = rng.permutation(len(outcomes))
        for _, batch_rows, scores, labels in predictor.factors(
            outcomes[order], rows.take(order, axis=2)
        ):
            cumulative = scores @ cumsum_matrix
            sampled = (
                cumulative
                >= cumulative[:, -1:] * rng.random((len(labels), 1), np.float32)
            ).argmax(axis=1)
            rates = row_rates.take(batch_rows.ravel())
            np.add.at(flat_weights, (batch_rows * _WIDTH + labels).ravel(), rates)
            np.subtract.at(flat_weights, (batch_rows * _WIDTH + sampled).ravel(), rates)
    if visits.any():
        n_slabs = math.ceil(len(visits) / _ROWS_PER_SLAB)
        deltas = (predictor.weights - initial.weights).reshape(n_slabs, -1)
        yield _serialize_slabs(np.arange(n_slabs), deltas, visits.reshape(n_slabs, -1))


def _average_slab_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the visit-weighted mean update and the mean visit counts across shards for one slab of weight rows."""
    weighted_sum = visits = n_shards = 0
    for batch in batches:
        deltas, shard_visits = _deserialize_slabs(batch)
        weighted_sum += (deltas * shard_visits[..., None]).sum(axis=0)
        visits += shard_visits.sum(axis=0)
        n_shards += len(batch)
    yield _serialize_slabs(
        batch["slab"][:1],
        [weighted_sum / np.maximum(visits, 1)[:, None]],
        [visits / n_shards],
    )


def _serialize_slabs(
    slab_ids: Sequence, deltas: Sequence[np.ndarray], visits: Sequence[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slab": slab_ids,
            "change": [slab.astype(np.float16).tobytes() for slab in deltas],
            "visits": [slab.astype(np.float32).tobytes() for slab in visits],
        }
    )


def _deserialize_slabs(
    slabs: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    deltas = np.frombuffer(b"".join(slabs["change"].to_pylist()), np.float16).reshape(
        len(slabs), -1, _WIDTH
    )
    return deltas, np.frombuffer(
        b"".join(slabs["visits"].to_pylist()), np.float32
    ).reshape(len(slabs), -1)

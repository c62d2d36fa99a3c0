"""Train feed-forward networks for all problems at once, storing their weights in a DataFrame.

Each row is a parameter group, or `part`. A problem has one dense part for its numeric inputs and hidden layers, and
one embedding per category of an input. In each pass, shards compute gradients for the parts they use, Spark sums them,
and the Adam update runs as a column expression. A shard receives only the embeddings of its own categories, so
vocabulary size is unbounded. Updates are full-batch, so the result does not depend on how rows are sharded.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.functions.arrays import collect_sorted
from manyfit.learning.settings import NetSettings
from manyfit.learning.shards import (
    IS_FITTING,
    PACKED_SCHEMA,
    PROBLEM,
    SHARD,
    Shards,
    as_matrix,
    is_sampled,
    meet,
    wrap_row_function,
    pack,
    random_bits,
    sigmoid,
    unpack,
)
from manyfit.operators.partitioning import build_lookup_table
from manyfit.storage import RollingCheckpoint, materialize

# Cap on the scaled learning rate of a pass.
MAX_STEP = 0.02

# L2 penalty on category embeddings, which prevents overfitting to rare categories.
_CATEGORY_PENALTY = 3.0

# Part ID of the dense (non-embedding) weights.
_DENSE = 0

# Rows are processed in chunks of this size so that their activations stay in the CPU cache.
_STRETCH = 512

_PART = ["problem", "part"]
_GRADIENT_SCHEMA = "problem long, part long, gradient array<double>"
_SCORES_SCHEMA = (
    "dataset string, view string, split string, row_no long, label int, score double"
)


def fit_network(
    shards: Shards, encodings: DataFrame | None, settings: NetSettings
) -> DataFrame:
    """Run all passes over the training rows and return the weights table."""
    train_blocks = shards.blocks.filter(IS_FITTING)
    pass_shards = shards.for_passes()
    required_parts = pass_shards.adopt(
        _get_required_parts(shards, train_blocks, encodings)
    )
    # Centres and scales are aggregated in row order so that they do not depend on the storage layout.
    parts = pass_shards.adopt(
        materialize(
            _initialize_parts(
                shards, _explode_inputs(shards.rows(train_blocks), encodings), settings
            )
        )
    )
    encoded = meet(
        pass_shards.spread(pass_shards.adopt(train_blocks)),
        _distribute_weights(parts, required_parts),
        wrap_row_function(_pack_examples),
        PACKED_SCHEMA,
    )
    checkpoint = RollingCheckpoint()
    with pass_shards.pinned(encoded) as rows:
        for pass_no in range(1, 1 if parts.isEmpty() else settings.passes + 1):
            gradient_fn = partial(
                _compute_packed_gradients, settings=settings, pass_no=pass_no
            )
            gradients = meet(
                rows,
                _distribute_weights(parts, required_parts),
                gradient_fn,
                _GRADIENT_SCHEMA,
            )
            parts = checkpoint.advance(
                _apply_adam_update(_with_gradients(parts, gradients), settings, pass_no)
            )
    return shards.adopt(parts)


def score_network(
    shards: Shards,
    encodings: DataFrame | None,
    parts: DataFrame,
    settings: NetSettings,
    in_sample: bool,
) -> DataFrame:
    """Compute a `score` for the holdout and test rows, or for all rows if `in_sample` is set."""

    def score_shard(rows: pa.Table, shard_parts: pa.Table) -> dict:
        # Matrix multiplication may round identical rows differently, so deduplicate them before scoring.
        inputs = as_matrix(rows["inputs"])
        _, unique_idx, inverse = np.unique(
            inputs.view(f"V{inputs[0].nbytes}"), return_index=True, return_inverse=True
        )
        network = _Network(shard_parts, inputs[unique_idx], settings)
        masks = [1.0] * len(settings.hidden)
        scores = np.concatenate(
            [network.forward(masks, chunk)[1] for chunk in network.stretches]
        )[inverse.ravel()]
        return {name: rows[name] for name in (*PROBLEM, "split", "row_no", "label")} | {
            "score": scores
        }

    blocks = shards.blocks if in_sample else shards.blocks.filter(f"NOT ({IS_FITTING})")
    return meet(
        shards.spread(blocks),
        _distribute_weights(parts, _get_required_parts(shards, blocks, encodings)),
        wrap_row_function(score_shard),
        _SCORES_SCHEMA,
    )


def _explode_inputs(rows: DataFrame, encodings: DataFrame | None) -> DataFrame:
    """Explode non-missing inputs into `input_no` and `value`, with the network `part` that consumes each."""
    exploded = rows.selectExpr(
        *SHARD, "posexplode(inputs) AS (input_no, value)"
    ).dropna()
    if encodings is None:
        return exploded.selectExpr("*", f"{_DENSE}L AS part")
    part_expr = f"nvl2(encoding, xxhash64(input_no, value), {_DENSE}) AS part"
    return exploded.join(encodings, ["problem", "input_no"], "left").selectExpr(
        *exploded.columns, part_expr
    )


def _get_required_parts(
    shards: Shards, blocks: DataFrame, encodings: DataFrame | None
) -> DataFrame:
    required_parts = blocks.selectExpr(*SHARD, f"{_DENSE}L AS part")
    if encodings is not None:
        categorical_rows = shards.rows(blocks.join(encodings, "problem", "left_semi"))
        required_parts = required_parts.union(
            _explode_inputs(categorical_rows, encodings).select(*SHARD, "part")
        )
    return build_lookup_table(required_parts.distinct())


def _distribute_weights(parts: DataFrame, required_parts: DataFrame) -> DataFrame:
    return parts.select(*_PART, "state.reads", "state.weights").join(
        required_parts, _PART
    )


def _initialize_parts(
    shards: Shards, input_values: DataFrame, settings: NetSettings
) -> DataFrame:
    """Initialize each part's input statistics (`reads`) and seeded weights, bounded by 1 / sqrt(fan-in).

    Numeric inputs are standardized by their centre and scale; for a category, the centre holds its code. Embeddings
    are initialized to zero and remain zero for unseen categories.
    """
    centre = F.expr(f"IF(part = {_DENSE}, avg(value), min(value)) AS centre")
    stats = input_values.groupBy(*_PART, "input_no").agg(
        centre, F.expr("stddev_pop(value) AS scale")
    )
    stats = stats.unionByName(
        shards.problems.selectExpr("problem", f"{_DENSE}L AS part"),
        allowMissingColumns=True,
    )
    parts = stats.groupBy(*_PART).agg(
        collect_sorted("input_no", "centre", "scale").alias("reads")
    )

    def init_layer(layer: int, fan_in: int | str, width: int) -> str:
        weight_expr = (
            f"xxhash64({settings.seed}L, {layer}, i) / {2.0**63:e} / sqrt({fan_in} + 1)"
        )
        return f"transform(sequence(1, ({fan_in} + 1) * {width}), i -> {weight_expr})"

    layers = (
        init_layer(layer, *shape)
        for layer, shape in enumerate(pairwise(("size(reads)", *settings.hidden, 1)))
    )
    weights = f"IF(part = {_DENSE}, concat({', '.join(layers)}), array_repeat(0D, {settings.hidden[0]})) AS weights"
    return (
        parts.join(shards.problems, "problem")
        .selectExpr(
            *_PART,
            "reads",
            "n_fitting",
            weights,
            "array_repeat(0D, size(weights)) AS zeros",
        )
        .selectExpr(
            *_PART,
            "struct(reads, n_fitting, weights, zeros AS mean, zeros AS square) AS state",
        )
    )


def _with_gradients(parts: DataFrame, gradients: DataFrame) -> DataFrame:
    """Add each part's gradient, summed over shards, plus its L2 penalty. Only gradients are shuffled, not state."""
    shard_gradients = gradients.groupBy(*_PART).agg(
        F.collect_list("gradient").alias("terms")
    )
    total = "aggregate(slice(terms, 2, size(terms)), terms[0], (total, term) -> zip_with(total, term, (a, b) -> a + b))"
    total = f"coalesce({total}, array_repeat(0D, size(state.weights)))"
    regularized = (
        f"zip_with({total}, state.weights, (g, w) -> g + {_CATEGORY_PENALTY}D * w)"
    )
    gradient_expr = f"IF(part = {_DENSE}, {total}, {regularized}) AS gradient"
    return parts.join(shard_gradients.hint("merge"), _PART, "left").selectExpr(
        *_PART, "state", gradient_expr
    )


def _apply_adam_update(
    parts_with_gradients: DataFrame, settings: NetSettings, pass_no: int
) -> DataFrame:
    """Apply one Adam update (Kingma and Ba, 2015) using the summed gradient."""
    step = f"least({settings.step}D * greatest(n_fitting / {settings.batch}, 1), {max(MAX_STEP, settings.step)}D)"
    return (
        parts_with_gradients.select(*_PART, "state.*", "gradient")
        .withColumns(
            {
                "mean": F.expr(
                    "zip_with(mean, gradient, (m, g) -> 0.9D * m + 0.1D * g)"
                ),
                "square": F.expr(
                    "zip_with(square, gradient, (s, g) -> 0.999D * s + 0.001D * g * g)"
                ),
                "step": F.expr(step)
                * ((1 - 0.999**pass_no) ** 0.5 / (1 - 0.9**pass_no)),
            }
        )
        .withColumn(
            "weights",
            F.expr(
                "transform(weights, (w, i) -> w - step * mean[i] / (sqrt(square[i]) + 1e-6))"
            ),
        )
        .selectExpr(*_PART, "struct(reads, n_fitting, weights, mean, square) AS state")
    )


class _Network:
    """A shard's encoded inputs, dense weights (`layers`, with the bias in row 0) and embeddings (`categories`)."""

    def __init__(
        self, parts: pa.Table, inputs: np.ndarray | tuple, settings: NetSettings
    ):
        dense_part, self.category_parts = _split_parts_by_kind(parts)
        self.numbers, self.hot = (
            inputs if isinstance(inputs, tuple) else _encoded(parts, inputs)
        )
        shapes = [
            (fan_in + 1, width)
            for fan_in, width in pairwise((self.numbers.shape[1], *settings.hidden, 1))
        ]
        flat_layers = np.split(
            as_matrix(dense_part["weights"])[0], np.prod(shapes, axis=1).cumsum()
        )
        self.layers = [
            weights.reshape(shape) for weights, shape in zip(flat_layers, shapes)
        ]

        embeddings = np.reshape(
            self.category_parts["weights"].combine_chunks().flatten(),
            (-1, shapes[0][1]),
        )
        # Append a zero embedding shared by all unknown categories.
        self.categories = np.vstack([embeddings, np.zeros(shapes[0][1])])
        self.stretches = [
            slice(start, start + _STRETCH)
            for start in range(0, len(self.numbers), _STRETCH)
        ]

    def forward(
        self, masks: list, rows: slice = slice(None)
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Run a forward pass and return each layer's input activations and the predicted probabilities."""
        activations = [self.numbers[rows]]
        values = activations[0] @ self.layers[0][1:]
        values += self.layers[0][0]
        for category_indices in self.hot:
            values += self.categories.take(category_indices[rows], axis=0)
        for layer, mask in zip(self.layers[1:], masks):
            activations.append(
                np.multiply(np.maximum(values, 0, out=values), mask, out=values)
            )
            values = activations[-1] @ layer[1:]
            values += layer[0]
        return activations, sigmoid(values[:, 0])


def _split_parts_by_kind(parts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the dense part and the category parts, sorted so that their order is stable across passes."""
    is_dense = parts["part"].to_numpy() == _DENSE
    return parts.filter(is_dense), parts.filter(~is_dense).sort_by("part")


def _get_input_params(parts: pa.Table) -> list[np.ndarray]:
    input_params = parts["reads"].combine_chunks().flatten()
    return [
        input_params.field(name).to_numpy() for name in ("input_no", "centre", "scale")
    ]


def _encoded(parts: pa.Table, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled numeric inputs and, for each categorical input, every row's embedding index."""
    dense_part, category_parts = _split_parts_by_kind(parts)

    # Missing values are imputed with the mean, and arcsinh compresses outliers without clipping them.
    input_no, centre, scale = _get_input_params(dense_part)
    with np.errstate(all="ignore"):
        numeric_inputs = np.nan_to_num(
            np.arcsinh((inputs[:, input_no] - centre) / scale), posinf=0, neginf=0
        )

    (input_no, codes, _), category_indices = _get_input_params(category_parts), []
    for column in np.unique(input_no):
        part_indices = np.flatnonzero(input_no == column)
        part_indices = part_indices[np.argsort(codes[part_indices])]
        nearest = part_indices.take(
            np.searchsorted(codes[part_indices], inputs[:, column]), mode="clip"
        )
        category_indices.append(
            np.where(codes[nearest] == inputs[:, column], nearest, len(category_parts))
        )
    return numeric_inputs, np.array(category_indices, int).reshape(-1, len(inputs))


def _to_training_arrays(rows: pa.Table, parts: pa.Table) -> dict:
    """Convert a shard's rows to the arrays used in every pass. They do not depend on the weights."""
    numeric_inputs, category_indices = _encoded(parts, as_matrix(rows["inputs"]))
    arrays = {(name, 0): rows[name].to_numpy() for name in ("row_no", "label")}
    return arrays | {
        ("numbers", 0): numeric_inputs.ravel(),
        ("hot", 0): category_indices.ravel(),
    }


def _pack_examples(rows: pa.Table, parts: pa.Table) -> dict:
    return pack(rows, _to_training_arrays(rows.sort_by("row_no"), parts))


def _compute_packed_gradients(
    packed: pa.Table, parts: pa.Table, settings: NetSettings, pass_no: int
) -> dict:
    return _compute_gradients(unpack(packed), parts, settings, pass_no)


def _compute_gradients(
    rows: pa.Table | dict, parts: pa.Table, settings: NetSettings, pass_no: int
) -> dict:
    """Compute the gradient of the summed log loss for each part, from a shard's rows or its training arrays."""
    shard = rows if isinstance(rows, dict) else _to_training_arrays(rows, parts)
    row_nos = shard["row_no", 0]
    labels = shard["label", 0]
    unit_offsets = np.cumsum([0, *settings.hidden])
    inputs = shard["numbers", 0].reshape(len(labels), -1), shard["hot", 0].reshape(
        -1, len(labels)
    )
    network = _Network(parts, inputs, settings)
    keep_prob = 1 - settings.dropout
    layer_grads = [np.zeros(w.shape) for w in network.layers]
    embedding_grads = np.zeros(network.categories.shape)
    masks = [1.0] * len(settings.hidden)
    width = settings.hidden[0]
    rng_states = random_bits(settings.seed, pass_no, row_nos)
    for chunk in network.stretches:
        if settings.dropout:
            keep_mask = is_sampled(
                keep_prob, rng_states[chunk], np.arange(unit_offsets[-1])
            )
            masks = [
                keep_mask[:, start:stop] * (1 / keep_prob)
                for start, stop in pairwise(unit_offsets)
            ]
        activations, probabilities = network.forward(masks, chunk)
        errors = (probabilities - labels[chunk])[:, None]
        for layer, gradient, layer_input in zip(
            network.layers[::-1], layer_grads[::-1], activations[::-1]
        ):
            gradient[0] += errors.sum(axis=0)
            gradient[1:] += layer_input.T @ errors
            if layer_input is not activations[0]:
                errors = np.dot(errors, layer[1:].T / keep_prob)
                errors *= layer_input > 0
        for category_indices in network.hot:
            flat_indices = category_indices[chunk, None] * width + np.arange(width)
            np.add.at(embedding_grads.ravel(), flat_indices.ravel(), errors.ravel())
    part_ids = [_DENSE, *network.category_parts["part"].to_pylist()]
    dense_grad = np.concatenate(layer_grads, axis=None)
    return {
        "problem": parts["problem"],
        "part": part_ids,
        "gradient": [dense_grad, *embedding_grads[:-1]],
    }

"""Train gradient-boosted trees and random forests for all problems, candidates and folds at once.

Each Spark pass adds one level to every open (still growing) tree: shards emit one row of gradient sums per tree, and
these are aggregated by tree to choose the splits. A single-shard problem needs no aggregation, so its shard emits the
splits directly. Rows are rank-encoded and packed once. If a shard has too many fits for one task, they are distributed
across lanes (replicas of the shard). After each lap (a round of several trees), the finished trees are added to the
row margins and removed from the DataFrame that is shuffled on every pass.
"""

import heapq
import io
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.functions.arrays import struct_array_literal
from manyfit.learning.settings import N_QUANTILES, NO_FOLD, Fit, TreeSettings
from manyfit.learning.shards import (
    IS_FITTING,
    PACKED_SCHEMA,
    PROBLEM,
    SHARD,
    Shards,
    arrow_schema,
    as_matrix,
    meet,
    wrap_row_function,
    pack,
    sigmoid,
    hash_uniform,
    unpack,
)
from manyfit.learning.splitting import add_level, add_levels
from manyfit.learning.trees import (
    MISSING,
    PRIOR_TREE_NO,
    RankedInputs,
    Sums,
    Tree,
    chosen_borders,
    rank_values,
    read_trees,
    run_starts,
    sample_gradients,
    sum_gradients,
)
from manyfit.operators.metrics import (
    RUN_SCHEMA,
    MIN_PROBABILITY,
    auc_from_runs,
    compute_score_runs,
)
from manyfit.operators.ordering import preceding_rows_window, with_running_aggregates
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import TRAIN, in_split
from manyfit.storage import RollingCheckpoint, materialize

_FIT = ["problem", "fit"]
_INPUT = ["problem", "input_no"]
_LANE = [*SHARD, "lane"]
_GROWING_SCHEMA = (
    "problem long, fit int, tree int, n_shards long, n_lanes long, n_fitting long, prior double, "
    "is_open boolean, splits binary, categories binary"
)
_SPLITS_SCHEMA = (
    "problem long, fit int, tree int, node long, input_no int, border double, missing_left boolean, "
    "categories array<double>, gain double, left_value double, right_value double"
)
_NAMES_SCHEMA = (
    "dataset string, view string, model string, candidate int, held_fold int"
)
_SCORES_SCHEMA = "dataset string, view string, split string, row_no long, label int, model string, score double"

# Number of trees started between margin updates. A random forest starts this many on every pass.
_TREES_PER_LAP = 20

# The trees DataFrame is checkpointed after every pass and is small compared to the training data.
_TASKS_PER_TREE_FILE = 4

# Fits with the same seed sample the same rows for a tree. Each pass caches the random draws of this many trees.
_KEPT_DRAWS = 12

# Trees are batched into one split search until their combined samples reach this many rows.
_BATCH_ROWS = 2**17

# Per-lane limits for a full shard: fits whose margins it holds, and (approximately) histogram bins it emits.
_FITS_PER_LANE, _BINS_PER_LANE = 32, 2**24


@dataclass(frozen=True)
class Ensembles:
    """Trained `trees` and, with early stopping, each fit's loss `curves` up to its last tree."""

    trees: DataFrame
    curves: DataFrame | None


def grow(
    shards: Shards, encodings: DataFrame | None, fits: Sequence[Fit], wanted: DataFrame
) -> Ensembles:
    """Train an ensemble for each (`problem`, `fit`) pair in `wanted`, where `fit` is an index into `fits`.

    All fits must share the same training schedule. `encodings` lists the categorical inputs by `problem`, `input_no`
    and `encoding`; all other inputs are numeric.
    """
    schedule = fits[0].settings
    pass_shards = shards.for_passes()
    priors = materialize(_compute_priors(shards, wanted, fits))
    lane_counts = build_lookup_table(priors.select("problem", "n_lanes").distinct())
    rows = _pack_training_rows(shards, encodings).join(lane_counts, "problem")
    rows = pass_shards.adopt(
        rows.selectExpr(
            "* EXCEPT (n_lanes)", "explode(sequence(0L, n_lanes - 1)) AS lane"
        )
    )
    state = _BoostingState(
        fits,
        pass_shards.adopt(priors),
        math.ceil(shards.n_tasks / _TASKS_PER_TREE_FILE),
    )
    tree_dfs = []
    curves = None
    n_finalized = 0
    margins = None
    while state.goes_on:
        with pass_shards.pinned(
            rows if margins is None else rows.unionByName(margins), _LANE
        ) as pinned:
            state.run_lap(pinned)
            tree_nos, n_finalized = (
                range(n_finalized, state.n_finished),
                state.n_finished,
            )
            finished = state.trees.filter(f"tree < {n_finalized}")
            tree_dfs.append(finished.filter(f"tree > {PRIOR_TREE_NO}"))
            state.trees = state.trees.filter(
                f"tree = {PRIOR_TREE_NO} OR tree >= {n_finalized}"
            )
            if schedule.stop_on:
                curves = _update_loss_curves(
                    curves,
                    _compute_losses(
                        pinned, _replicate_to_lanes(finished), fits, tree_nos
                    ),
                    schedule.patience,
                )
                state.stop(curves.filter(f"tree - best_tree = {schedule.patience}"))
            if state.goes_on:
                schema = f"{PACKED_SCHEMA}, lane long"
                margins = materialize(
                    meet(
                        pinned,
                        _replicate_to_lanes(finished),
                        _update_margins,
                        schema,
                        _LANE,
                    )
                )

    metadata = [
        fit._asdict() | {"settings": None, "bagged": schedule.bagged} for fit in fits
    ]
    metadata = struct_array_literal(
        metadata,
        "model string, candidate int, scheme int, held_fold int, bagged boolean",
    )
    trees = _to_splits_table(
        priors,
        shards.adopt(reduce(DataFrame.unionByName, tree_dfs)).coalesce(shards.n_tasks),
    )
    if curves is not None:
        curves = shards.adopt(curves)
        best_trees = curves.groupBy(*_FIT).agg(F.expr("max(best_tree) AS best_tree"))
        trees = (
            trees.join(best_trees, _FIT).filter("tree <= best_tree").drop("best_tree")
        )
    return Ensembles(
        trees.withColumn("names", metadata[F.col("fit")]).select(
            *trees.columns, "names.*"
        ),
        curves,
    )


def score_trees(
    shards: Shards, trees: DataFrame, rows: Literal["unseen", "all"]
) -> DataFrame:
    """Compute each fit's `score` on the holdout and test rows ("unseen") or on every row ("all")."""
    condition = {"unseen": f"NOT ({IS_FITTING})", "all": "true"}[rows]
    return meet(
        shards.spread(shards.blocks.filter(condition)),
        shards.to_all(trees),
        wrap_row_function(_score_shard),
        _SCORES_SCHEMA,
    )


def compute_fold_aucs(shards: Shards, trees: DataFrame) -> DataFrame:
    """Compute each fit's `auc` and `hard_auc` on its held-out fold."""
    blocks = shards.spread(shards.blocks.filter(IS_FITTING))
    runs = meet(
        blocks,
        shards.to_all(trees),
        wrap_row_function(_validation_score_runs),
        f"{_NAMES_SCHEMA}, {RUN_SCHEMA}",
    )
    return auc_from_runs(runs, [*PROBLEM, "model", "candidate", "held_fold"])


class _BoostingState:
    """Tracks training progress across all fits and the trees not yet added to the margins."""

    def __init__(self, fits: Sequence[Fit], priors: DataFrame, n_files: int):
        self.fits = fits
        self.trees = priors
        self.n_files = n_files
        self.most_shards = priors.agg(F.max("n_shards")).first()[0] or 0
        self.n_wanted = (
            max(fit.settings.trees for fit in fits) if self.most_shards else 0
        )
        self.n_started = self.n_finished = self.n_passes = 0

    @property
    def goes_on(self) -> bool:
        # Run at least one lap, even with no fits, so that the results have a schema.
        return self.n_finished < self.n_wanted or not self.n_passes

    def run_lap(self, rows: DataFrame) -> None:
        """Add levels until all of this lap's trees have started or, on the final lap, until they have finished."""
        schedule = self.fits[0].settings
        checkpoint = RollingCheckpoint()
        lap_end = (
            self.n_wanted
            if schedule.bagged
            else min(self.n_started + _TREES_PER_LAP, self.n_wanted)
        )
        while self.goes_on and (self.n_started < lap_end or lap_end == self.n_wanted):
            n_new = (
                _TREES_PER_LAP
                if schedule.bagged
                else int(schedule.overlap or self.n_finished == self.n_started)
            )
            new_tree_nos = range(self.n_started, min(self.n_started + n_new, lap_end))
            update_fn = partial(
                _compute_shard_updates,
                fits=self.fits,
                starting=new_tree_nos,
                step=self.n_passes,
            )
            updates = meet(
                rows,
                _replicate_to_lanes(self.trees, schedule.bagged),
                update_fn,
                f"{_GROWING_SCHEMA}, sums binary",
                _LANE,
            )
            updates = (
                _merge_shard_updates(updates, self.fits)
                if self.most_shards > 1
                else updates.drop("sums")
            )
            # Checkpointing runs the last stage twice, so the expensive work must come before a shuffle.
            trees = updates.unionByName(self.trees.filter("NOT is_open"))
            self.trees = checkpoint.advance(trees.repartition(self.n_files, *_FIT))
            self.n_started, self.n_passes = new_tree_nos.stop, self.n_passes + 1
            if self.n_started == lap_end or not schedule.overlap:
                first_open = self.trees.filter("is_open").agg(F.min("tree")).first()[0]
                self.n_finished = self.n_started if first_open is None else first_open

    def stop(self, fits: DataFrame) -> None:
        self.trees = materialize(self.trees.join(fits, _FIT, "left_anti"))
        if self.trees.isEmpty():
            self.n_wanted = 0


def _compute_priors(
    shards: Shards, wanted: DataFrame, fits: Sequence[Fit]
) -> DataFrame:
    """Build each fit's prior row, with a lane count that keeps all cores busy and bounds per-task memory."""

    def estimate_open_nodes(settings: TreeSettings) -> float:
        n_nodes = (
            settings.trees * 2 ** (settings.depth - 1)
            if settings.bagged
            else 2**settings.depth
        )
        return settings.column_share * min(
            n_nodes, settings.trees * (settings.leaves or n_nodes)
        )

    schedule = fits[0].settings
    n_bins = N_QUANTILES * sum(estimate_open_nodes(fit.settings) for fit in fits)
    lanes_per_full_shard = max(
        len(fits) / _FITS_PER_LANE, 2 * shards.n_tasks / (shards.work or 1)
    )
    required_lanes = f"full_shards / n_shards * {lanes_per_full_shard:e}, IF(n_shards > 1, n_inputs * {n_bins / _BINS_PER_LANE:e}, 1)"
    # Each lane replicates the rows, so cap the lane count at the problem's available parallelism.
    max_lanes = (
        schedule.trees if schedule.bagged else "count(*) OVER (PARTITION BY problem)"
    )
    prior = (
        "positive_share"
        if schedule.bagged
        else "ln(positive_share / (1 - positive_share))"
    )
    return wanted.join(shards.problems, "problem").selectExpr(
        *_FIT,
        f"{PRIOR_TREE_NO} AS tree",
        "n_shards",
        f"ceil(least(greatest({required_lanes}), {max_lanes})) AS n_lanes",
        "n_fitting",
        f"rint({prior} * {2**30}) / {2**30} AS prior",
        "false AS is_open",
        *(f"X'' AS {name}" for name in Tree._fields),
    )


def _replicate_to_lanes(trees: DataFrame, by_tree: bool = False) -> DataFrame:
    """Replicate trees to every shard, assigning lanes by fit or, for independent trees (`by_tree`), by tree number."""
    tree_lane_expr = f"explode(IF(tree = {PRIOR_TREE_NO}, sequence(0L, n_lanes - 1), array(tree % n_lanes)))"
    with_lane = trees.selectExpr(
        "*", f"{tree_lane_expr if by_tree else 'fit % n_lanes'} AS lane"
    )
    return with_lane.selectExpr("*", "explode(sequence(0L, n_shards - 1)) AS shard")


def _pack_training_rows(shards: Shards, encodings: DataFrame | None) -> DataFrame:
    """Rank-encode and pack the training rows.

    Numeric values map to their exact quantile among the fitting rows, and categorical values to their input's encoding.
    """
    rows = materialize(
        shards.packed(shards.blocks.filter(in_split(TRAIN)), _rank_inputs)
    )
    schema = "problem long, input_no int, value double, count long"
    # A sentinel row ensures that a problem with no values is still joined to its rows.
    markers = shards.problems.selectExpr(
        "problem", "-1 AS input_no", f"{MISSING} AS quantile", "0D AS start"
    )
    if encodings is not None:
        markers = markers.union(
            encodings.selectExpr(*_INPUT, "encoding", "double('-inf')")
        )
    distinct_values = shards.spread(rows.filter("name IN ('values', 'counts')"))
    counts = meet(distinct_values, shards.to_all(markers), _count_values, schema)
    counts = counts.groupBy(*_INPUT, "value").agg(F.expr("sum(count) AS count"))
    ranked = with_running_aggregates(counts, _INPUT, ["value"], sums={"n": "count"})
    quantile = F.expr(
        f"int((2 * n_before + count) * {N_QUANTILES} DIV (2 * n_total)) AS quantile"
    )
    lower_bounds = ranked.groupBy(*_INPUT, quantile).agg(F.expr("min(value) AS start"))
    quantiles = meet(
        distinct_values,
        shards.to_all(lower_bounds.union(markers)),
        _look_up_quantiles,
        PACKED_SCHEMA,
    )
    return rows.filter("name != 'counts'").unionByName(materialize(quantiles))


def _rank_inputs(rows: pa.Table) -> dict:
    dtypes = {"row_no": "i8", "label": "i1", "holdout": "?"}
    arrays = {
        (name, 0): rows[name].to_numpy().astype(dtype) for name, dtype in dtypes.items()
    }
    arrays |= {
        ("folds", scheme): folds
        for scheme, folds in enumerate(as_matrix(rows["folds"]).T)
    }
    for input_no, column in enumerate(as_matrix(rows["inputs"]).T):
        values, ranks = rank_values(column)
        counts = np.bincount(
            ranks[~arrays["holdout", 0]], minlength=len(values)
        ).astype("i4")
        arrays |= {
            ("values", input_no): values,
            ("ranks", input_no): ranks,
            ("counts", input_no): counts,
        }
    return arrays


def _count_values(rows: pa.Table, marks: pa.Table) -> Iterator[dict]:
    """Yield value counts per numeric input over the fitting rows. Single-shard problems pre-aggregate by quantile."""
    shard = unpack(rows)
    metadata = marks.slice(0, 1).to_pylist()[0]
    for input_no in {index for _, index in shard} - set(marks["input_no"].to_pylist()):
        observed = np.flatnonzero(shard["counts", input_no][1:]) + 1
        values = shard["values", input_no][observed]
        counts = shard["counts", input_no][observed].astype(int)
        if metadata["n_shards"] == 1:
            offsets = run_starts(
                (2 * counts.cumsum() - counts) * N_QUANTILES // (2 * counts.sum())
            )
            values = values[offsets]
            counts = np.add.reduceat(counts, offsets)
        yield {
            "problem": metadata["problem"],
            "input_no": input_no,
            "value": values,
            "count": counts,
        }


def _look_up_quantiles(rows: pa.Table, starts: pa.Table) -> dict:
    values = {
        index: array
        for (name, index), array in unpack(rows).items()
        if name == "values"
    }
    quantiles = {
        ("quantiles", input_no): np.full(len(array), MISSING, "i2")
        for input_no, array in values.items()
    }
    starts = starts.sort_by("start")
    input_nos, quantile_nos, lower_bounds = (
        starts[name].to_numpy() for name in ("input_no", "quantile", "start")
    )
    for input_no in np.unique(input_nos[input_nos >= 0]):
        mask = input_nos == input_no
        input_quantiles = quantiles["quantiles", input_no]
        input_quantiles[:] = quantile_nos[mask][
            np.searchsorted(lower_bounds[mask][1:], values[input_no], "right")
        ]
        input_quantiles[0] = min(input_quantiles[0], MISSING)
    return pack(rows, quantiles)


def _get_input_arrays(shard: Mapping, name: str) -> list[np.ndarray]:
    return [shard[key] for key in sorted(shard) if key[0] == name]


def _unpack_shard(rows: pa.Table) -> tuple[dict, RankedInputs]:
    shard = unpack(rows)
    return shard, RankedInputs(
        list(zip(_get_input_arrays(shard, "values"), _get_input_arrays(shard, "ranks")))
    )


def _iter_fits(
    shard: Mapping, trees: pa.Table
) -> Iterator[tuple[dict, np.ndarray, dict[int, Tree]]]:
    """Yield each fit's prior row, margins (prior plus stored margins), and non-empty trees keyed by tree number."""
    for fit, (prior_row, *tree_rows) in groupby(
        sorted(trees.to_pylist(), key=itemgetter("fit", "tree")), itemgetter("fit")
    ):
        margins = np.full(
            len(shard["label", 0]), prior_row["prior"], float
        ) + shard.get(("margins", fit), 0.0)
        yield prior_row, margins, {
            row["tree"]: Tree.unpack(row) for row in tree_rows if row["splits"]
        }


class _SampledTree(NamedTuple):
    """An open tree with its fit's prior row (`head`) and the gradients of its sampled rows."""

    head: dict
    tree: Tree
    n_slots: int
    sample: tuple


def _compute_shard_updates(
    packed: pa.Table, trees: pa.Table, fits: Sequence[Fit], starting: range, step: int
) -> Iterator[dict]:
    """Yield one row per open or `starting` tree with this shard's gradient sums.

    For a single-shard problem, the row holds the tree with its next level already added instead.
    """
    shard, inputs = _unpack_shard(packed)
    quantiles = _get_input_arrays(shard, "quantiles")
    for (settings, tree_no), batch in _batch_trees(
        _sample_trees(shard, inputs, trees, fits, starting)
    ):
        prior_rows, open_trees, n_slots, samples = zip(*batch)
        rows, slots, gradient_pairs = zip(*samples)
        slots = (
            [
                tree_slots + offset
                for tree_slots, offset in zip(slots, accumulate(n_slots, initial=0))
            ]
            if batch[1:]
            else slots
        )
        sample = (
            tuple(map(np.concatenate, (rows, slots, gradient_pairs)))
            if batch[1:]
            else samples[0]
        )

        n_bins = int(
            (
                settings.borders
                or min(2 * np.cbrt(prior_rows[0]["n_fitting"]), N_QUANTILES - 1)
            )
            + 1
        )
        draws = hash_uniform(
            settings.seed,
            tree_no,
            -1 - np.arange(len(quantiles)),
            step * settings.bagged,
        )
        sampled_inputs = np.flatnonzero(draws < settings.column_share)
        is_single_shard = prior_rows[0]["n_shards"] == 1
        sums = sum_gradients(
            inputs,
            quantiles,
            sampled_inputs,
            sum(n_slots),
            n_bins,
            sample,
            not is_single_shard,
        )
        if is_single_shard:
            get_borders = partial(
                chosen_borders, inputs, inputs.bins(quantiles, n_bins), sample
            )
            open_trees = add_levels(open_trees, tree_no, sums, settings, get_borders)
        for prior_row, tree in zip(prior_rows, open_trees):
            yield prior_row | tree.pack() | {
                "tree": tree_no,
                "sums": None if is_single_shard else _serialize_sums(sums),
            }


def _batch_trees(
    sampled_trees: Iterator[tuple[tuple, _SampledTree]],
) -> Iterator[tuple[tuple, list[_SampledTree]]]:
    """Batch trees by (settings, tree number) so that, in small problems, a candidate's folds share one split search."""
    for key, group in groupby(sampled_trees, itemgetter(0)):
        batch, n_rows = [], 0
        for _, sampled_tree in group:
            batch.append(sampled_tree)
            n_rows += len(sampled_tree.sample[0])
            if n_rows >= _BATCH_ROWS or sampled_tree.head["n_shards"] > 1:
                yield key, batch
                batch, n_rows = [], 0
        if batch:
            yield key, batch


def _sample_trees(
    shard: Mapping,
    inputs: RankedInputs,
    trees: pa.Table,
    fits: Sequence[Fit],
    starting: range,
) -> Iterator[tuple[tuple, _SampledTree]]:
    """Yield each open or `starting` tree with its sampled gradients, keyed by (settings, tree number).

    To fill each batch, a candidate's folds are interleaved by tree number, as many at a time as fit in one batch.
    """
    cached_draws = lru_cache(_KEPT_DRAWS)(
        lambda seed, tree_no: hash_uniform(seed, tree_no, shard["row_no", 0])
    )

    def sample_fit(
        prior_row: dict, margins: np.ndarray, fit_trees: dict[int, Tree]
    ) -> Iterator[tuple[tuple, _SampledTree]]:
        _, _, scheme, held_fold, settings = fits[prior_row["fit"]]
        new_tree_nos = (
            tree_no
            for tree_no in starting
            if not settings.bagged
            or tree_no % prior_row["n_lanes"] == prior_row["lane"]
        )
        fit_trees |= {
            tree_no: Tree() for tree_no in new_tree_nos if tree_no < settings.trees
        }
        n_open = {
            tree_no: count
            for tree_no, tree in fit_trees.items()
            if (count := tree.n_open())
        }
        if not n_open:
            return
        rows = np.flatnonzero(
            ~(
                shard["holdout", 0]
                | (held_fold != NO_FOLD and shard["folds", scheme] == held_fold)
            )
        )
        margins, last_open = margins[rows], max(n_open)
        required_tree_nos = n_open if settings.bagged else range(last_open + 1)
        fit_trees = {
            tree_no: tree
            for tree_no, tree in fit_trees.items()
            if tree_no in required_tree_nos
        }
        branch_iter = inputs.branches(
            [tree for tree in fit_trees.values() if len(tree.splits)], rows
        )
        for tree_no, tree in fit_trees.items():
            if len(tree.splits):
                branches = next(branch_iter)
            if tree_no in n_open:
                is_open = tree.splits["open"].ravel()
                slots = (
                    (is_open * is_open.cumsum() - 1).take(branches)
                    if len(is_open)
                    else np.zeros(len(rows), int)
                )
                sample = sample_gradients(
                    settings,
                    partial(cached_draws, settings.seed, tree_no),
                    shard,
                    rows,
                    margins,
                    slots,
                )
                yield (settings, tree_no), _SampledTree(
                    prior_row, tree, n_open[tree_no], sample
                )
            if tree_no < last_open and not settings.bagged and len(tree.splits):
                margins += tree.splits["value"].take(branches)

    for _, folds in groupby(
        _iter_fits(shard, trees), lambda fold: fits[fold[0]["fit"]].settings
    ):
        while fold_iters := [
            sample_fit(*fold)
            for fold in islice(folds, math.ceil(_BATCH_ROWS / inputs.n_rows) or 1)
        ]:
            yield from heapq.merge(*fold_iters, key=lambda item: item[0][1])


def _serialize_sums(sums: Sums) -> bytes:
    stream = io.BytesIO()
    for array in sums:
        np.save(stream, array)
    return stream.getvalue()


def _merge_shard_updates(updates: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Aggregate gradient sums across shards and add a level to each tree. Already extended trees pass through."""
    schema = arrow_schema(_GROWING_SCHEMA)

    def extend_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch["sums"].null_count:
                yield batch.select(schema.names).cast(schema)
                continue
            row = batch.select(schema.names).slice(0, 1).to_pylist()[0]
            for serialized in batch["sums"]:
                stream = io.BytesIO(serialized.as_py())
                sums = Sums(*(np.load(stream) for _ in Sums._fields))
                total = sums if total is None else total.plus(sums)
        if total is not None:
            tree = add_level(
                Tree.unpack(row), row["tree"], total, fits[row["fit"]].settings
            )
            yield pa.RecordBatch.from_pylist([row | tree.pack()], schema)

    keyed = updates.selectExpr(
        "*", "IF(sums IS NULL, -1, shiftleft(bigint(fit), 32) + tree) AS sums_of"
    )
    return keyed.groupBy("problem", "sums_of").applyInArrow(
        extend_tree, _GROWING_SCHEMA
    )


def _update_margins(packed: pa.Table, trees: pa.Table) -> dict:
    (shard, inputs), updated_margins = _unpack_shard(packed), {}
    rows = np.arange(inputs.n_rows)
    for prior_row, margins, fit_trees in _iter_fits(shard, trees):
        predictions = inputs.predictions(list(fit_trees.values()), rows)
        updated_margins["margins", prior_row["fit"]] = sum(
            predictions, margins - prior_row["prior"]
        )
    return pack(packed, updated_margins, _LANE)


def _to_splits_table(priors: DataFrame, trees: DataFrame) -> DataFrame:
    """Flatten packed trees into one row per split, plus one prior row per fit."""
    schema = arrow_schema(_SPLITS_SCHEMA)

    def flatten_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch_trees = [
                Tree.unpack(row) for row in batch.select(Tree._fields).to_pylist()
            ]
            splits, categories = (
                np.concatenate(parts, dtype=parts[0].dtype)
                for parts in zip(*batch_trees)
            )
            ends = [
                np.searchsorted(tree.categories["node"], tree.splits["node"], "right")
                for tree in batch_trees
            ]
            counts = np.concatenate([np.diff(end, prepend=0) for end in ends])
            offsets = np.append(0, counts.cumsum()).astype("i4")
            codes = categories["code"].copy()
            tree_indices = np.repeat(
                np.arange(len(batch_trees)), [len(tree.splits) for tree in batch_trees]
            )
            columns = (
                {name: batch[name].take(tree_indices) for name in (*_FIT, "tree")}
                | {
                    name: splits[name].copy()
                    for name in ("node", "input_no", "border", "missing_left", "gain")
                }
                | {
                    "categories": pa.ListArray.from_arrays(
                        offsets, codes, mask=pa.array(counts == 0)
                    )
                }
                | dict(zip(("left_value", "right_value"), splits["value"].T.copy()))
            )
            yield pa.RecordBatch.from_pydict(columns, schema)

    prior_rows = priors.selectExpr(
        *_FIT,
        "tree",
        "1L AS node",
        "0 AS input_no",
        "0D AS border",
        "true AS missing_left",
        "CAST(NULL AS array<double>) AS categories",
        "0D AS gain",
        *(f"prior AS {side}_value" for side in ("left", "right")),
    )
    return prior_rows.unionByName(trees.mapInArrow(flatten_trees, _SPLITS_SCHEMA))


def _compute_losses(
    rows: DataFrame, trees: DataFrame, fits: Sequence[Fit], tree_nos: range
) -> DataFrame:
    """Compute each fit's `fit_loss` and `holdout_loss` after each tree in `tree_nos`.

    When early stopping uses AUC, `holdout_loss` is the negated AUC and `fit_loss` is null.
    """

    def iter_staged_scores(
        shard: Mapping,
        inputs: RankedInputs,
        tree_table: pa.Table,
        row_indices: np.ndarray,
    ) -> Iterator[tuple]:
        for prior_row, margins, fit_trees in (
            _iter_fits(shard, tree_table) if len(row_indices) else ()
        ):
            margins = margins[row_indices]
            predictions = inputs.predictions(
                [fit_trees[tree_no] for tree_no in tree_nos if tree_no in fit_trees],
                row_indices,
            )
            for tree_no in range(
                tree_nos.start,
                min(tree_nos.stop, fits[prior_row["fit"]].settings.trees),
            ):
                if tree_no in fit_trees:
                    margins += next(predictions)
                yield prior_row | {"tree": tree_no}, sigmoid(margins)

    def compute_holdout_runs(packed: pa.Table, tree_table: pa.Table) -> Iterator[dict]:
        shard, inputs = _unpack_shard(packed)
        row_indices = np.flatnonzero(shard["holdout", 0])
        for metadata, scores in iter_staged_scores(
            shard, inputs, tree_table, row_indices
        ):
            yield metadata | compute_score_runs(
                scores,
                shard["label", 0][row_indices],
                is_whole=metadata["n_shards"] == 1,
            )

    def sum_log_losses(packed: pa.Table, tree_table: pa.Table) -> Iterator[dict]:
        shard, inputs = _unpack_shard(packed)
        for holdout in (False, True):
            row_indices = np.flatnonzero(shard["holdout", 0] == holdout)
            is_negative = shard["label", 0][row_indices] == 0
            for metadata, scores in iter_staged_scores(
                shard, inputs, tree_table, row_indices
            ):
                loss = -np.log(
                    np.maximum(np.abs(is_negative - scores), MIN_PROBABILITY)
                ).sum()
                # Fixed-point sums do not depend on summation order, so identical trees tie exactly.
                yield metadata | {
                    "holdout": holdout,
                    "n_rows": len(row_indices),
                    "units": round(loss * 2**32),
                }

    keys = [*_FIT, "tree"]
    schema = "problem long, fit int, tree int"
    if fits[0].settings.stop_on == "auc":
        aucs = auc_from_runs(
            meet(rows, trees, compute_holdout_runs, f"{schema}, {RUN_SCHEMA}", _LANE),
            keys,
        )
        return aucs.selectExpr(
            *keys, "double(NULL) AS fit_loss", "-auc AS holdout_loss"
        )
    losses = meet(
        rows,
        trees,
        sum_log_losses,
        f"{schema}, holdout boolean, n_rows long, units long",
        _LANE,
    )
    mean_template = "double(sum(CAST(units AS decimal(28))) FILTER (WHERE {0})) / {1} / sum(n_rows) FILTER (WHERE {0})"
    filters = {"fit_loss": "NOT holdout", "holdout_loss": "holdout"}
    return losses.groupBy(*keys).agg(
        *(
            F.expr(mean_template.format(condition, 2**32)).alias(name)
            for name, condition in filters.items()
        )
    )


def _update_loss_curves(
    curves: DataFrame | None, losses: DataFrame, patience: int
) -> DataFrame:
    """Append `losses`, track the running `best_tree`, and truncate after `patience` trees without improvement."""
    if curves is not None:
        losses = losses.unionByName(curves.drop("best_tree"))
    running_window, preceding_window = (
        preceding_rows_window(_FIT, ["tree"], end)
        for end in ("CURRENT ROW", "1 PRECEDING")
    )
    return materialize(
        losses.selectExpr(
            "*", f"(min(struct(holdout_loss, tree)) {running_window}).tree AS best_tree"
        )
        .selectExpr(
            "*", f"max(tree - best_tree) {preceding_window} >= {patience} AS is_late"
        )
        .filter("is_late IS NOT TRUE")
        .drop("is_late")
    )


def _scores_by_fit(
    rows: pa.Table, splits: pa.Table, only_held: bool
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each fit's prior row, the indices of the rows it scores, and their scores."""
    inputs = RankedInputs(
        [rank_values(column) for column in as_matrix(rows["inputs"]).T]
    )
    prior_rows = {
        row["fit"]: row
        for row in splits.filter(splits["tree"].to_numpy() == PRIOR_TREE_NO).to_pylist()
    }
    row_indices = np.arange(len(rows))
    folds = as_matrix(rows["folds"]).T
    for fit, fit_trees in groupby(read_trees(splits), itemgetter(0)):
        prior_row = prior_rows[fit]
        if only_held:
            row_indices = np.flatnonzero(
                folds[prior_row["scheme"]] == prior_row["held_fold"]
            )
        raw_scores = sum(
            inputs.predictions([tree for _, tree in fit_trees], row_indices)
        )
        yield prior_row, row_indices, (
            raw_scores.clip(0, 1) if prior_row["bagged"] else sigmoid(raw_scores)
        )


def _score_shard(rows: pa.Table, splits: pa.Table) -> dict:
    prior_rows, _, scores = zip(*_scores_by_fit(rows, splits, only_held=False))
    repeated = pa.concat_tables(
        [rows.select([*PROBLEM, "split", "row_no", "label"])] * len(prior_rows)
    )
    models = pa.concat_arrays(
        [pa.repeat(prior_row["model"], len(rows)) for prior_row in prior_rows]
    )
    return dict(zip(repeated.column_names, repeated.columns)) | {
        "model": models,
        "score": np.concatenate(scores),
    }


def _validation_score_runs(rows: pa.Table, splits: pa.Table) -> Iterator[dict]:
    problem_key = {name: rows[name][0].as_py() for name in PROBLEM}
    labels = rows["label"].to_numpy()
    for prior_row, row_indices, scores in _scores_by_fit(rows, splits, only_held=True):
        if len(row_indices):
            yield prior_row | problem_key | compute_score_runs(
                scores, labels[row_indices], is_whole=prior_row["n_shards"] == 1
            )

"""Tabular representation of decision trees, with per-shard tree traversal and gradient histogram aggregation.

Each table row is one split of one `tree` of one `fit`. The root is `node` 1, and the children of node n are 2n and
2n + 1. An example goes left if its input is at most the threshold `border` or is in `categories`; a branch with no
further split is a leaf and predicts its value. Every fit also has a row for tree `PRIOR_TREE_NO`, which holds the base
score for all predictions. During training, all splits of a tree are packed into one row.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from manyfit.learning.settings import N_QUANTILES, TreeSettings
from manyfit.learning.shards import to_fixed_point, sigmoid

PRIOR_TREE_NO = -1
MISSING = -1

# `value` and `open` are (left branch, right branch) pairs.
SPLIT_DTYPE = np.dtype(
    {
        "names": [
            "node",
            "input_no",
            "border",
            "missing_left",
            "gain",
            "value",
            "open",
        ],
        "formats": ["i8", "i4", "f8", "?", "f8", "2f8", "2?"],
    }
)
LEFT_CATEGORY_DTYPE = np.dtype([("node", "i8"), ("code", "f8")])
CATEGORY_SUM_DTYPE = np.dtype(
    [
        ("input_no", "i4"),
        ("encoding", "i4"),
        ("slot", "i8"),
        ("code", "f8"),
        ("total", "c16"),
    ]
)

# Rows are routed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**14

# Comparing a whole column is about this many times faster than a traversal step in which each row looks up its split.
# The narrow top levels of a tree are therefore evaluated split by split, as long as their branch indices fit in a byte.
_COMPARISONS_PER_STEP, _MOST_TOP_LEVELS = 40, 6

# Up to this many rows, per-tree call overhead outweighs the comparisons, so trees are traversed in batches.
_SMALL_ROW_COUNT = 2**11

# Above this many rows per node and distinct input value, it is faster to pre-aggregate by value before binning.
_ROWS_PER_VALUE = 16

# Adding any weight, even zero, clears the sign bit of negative zero, so non-empty bins can be found without a count.
_EMPTY_BIN = complex(0.0, -0.0)

_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


class Tree(NamedTuple):
    """A decision tree: its `splits` sorted by node, and the `categories` that go left at each split."""

    splits: np.ndarray = np.empty(0, SPLIT_DTYPE)
    categories: np.ndarray = np.empty(0, LEFT_CATEGORY_DTYPE)

    @classmethod
    def unpack(cls, row: Mapping) -> "Tree":
        return cls(
            np.frombuffer(row["splits"], SPLIT_DTYPE),
            np.frombuffer(row["categories"], LEFT_CATEGORY_DTYPE),
        )

    def pack(self) -> dict:
        is_open = bool(self.splits["open"].any())
        return {
            "is_open": is_open,
            "splits": self.splits.tobytes(),
            "categories": self.categories.tobytes(),
        }

    def n_open(self) -> int:
        return np.count_nonzero(self.splits["open"]) if len(self.splits) else 1

    def open_nodes(self) -> np.ndarray:
        """Return the nodes that can still be split. A node's index in the result is its slot."""
        children = 2 * self.splits["node"][:, None] + [0, 1]
        return children[self.splits["open"]] if len(self.splits) else np.ones(1, int)


class Sums(NamedTuple):
    """Sparse gradient histograms for a tree's open nodes. Totals are complex: gradient (real) and weight (imaginary).

    Only non-empty bins and `categories` are stored, since most are empty in a deep node. For each bin, `groups` holds
    its group key, `input_no * n_slots + slot`, and `borders` holds its maximum value. Bin 0 is reserved for missing
    values.
    """

    groups: np.ndarray
    bins: np.ndarray
    totals: np.ndarray
    borders: np.ndarray
    categories: np.ndarray

    def plus(self, other: "Sums") -> "Sums":
        groups, bins, totals, borders, category_sums = map(
            np.concatenate, zip(self, other)
        )
        category_sums = category_sums[
            np.lexsort(
                (
                    category_sums["code"],
                    category_sums["slot"],
                    category_sums["input_no"],
                )
            )
        ]
        starts = run_starts(
            category_sums["input_no"], category_sums["slot"], category_sums["code"]
        )
        categories = category_sums[starts]
        categories["total"] = np.add.reduceat(category_sums["total"], starts)

        bin_keys = groups * (N_QUANTILES + 1) + bins
        order = np.argsort(bin_keys, kind="stable")
        starts = run_starts(bin_keys[order])
        totals = np.add.reduceat(totals[order], starts)
        borders = np.maximum.reduceat(borders[order], starts)
        return Sums(
            groups[order[starts]], bins[order[starts]], totals, borders, categories
        )


class _RoutingTable(NamedTuple):
    """Lookup from each branch to its next split: rank array offset, rank threshold, right branch, category offset."""

    lines: np.ndarray
    cuts: np.ndarray
    rights: np.ndarray
    lists: np.ndarray
    is_listed: np.ndarray | None
    coded_levels: set[int]


class RankedInputs:
    """A shard's inputs, encoded as dense `ranks` within each column. Rank 0 represents a missing value."""

    def __init__(self, columns: Sequence[tuple[np.ndarray, np.ndarray]]):
        values, ranks = zip(*columns)
        self.sizes = np.array([len(distinct) for distinct in values])
        self.starts = self.sizes.cumsum() - self.sizes
        self._keys = pack_complex(
            np.repeat(np.arange(len(values)), self.sizes), np.concatenate(values)
        )
        self.values = self._keys.imag
        self.ranks = np.stack(ranks)
        self.n_rows, self._bins = self.ranks.shape[1], {}

        # Inputs with missing values get a second, unsigned array of rank - 1, so missing values wrap and sort last.
        self._has_gaps = ~self.ranks.all(axis=1)
        self._second_line = len(values) + self._has_gaps.cumsum() - 1
        self._lines = np.append(self.ranks, self.ranks[self._has_gaps] - 1).view(
            f"u{self.ranks.itemsize}"
        )

    def branches(self, trees: Sequence[Tree], rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield each row's leaf branch: twice the split index, plus one for the right branch."""
        if not trees:
            return
        tree_offsets = np.cumsum([0, *(len(tree.splits) for tree in trees)])
        incoming, routes = self._routes(trees, tree_offsets)
        depths = [int(tree.splits["node"][-1]).bit_length() for tree in trees]
        if len(rows) <= _SMALL_ROW_COUNT and len(trees) > 1:
            batch_size = _CHUNK_SIZE // max(len(rows), 1)
            for start in range(0, len(trees), batch_size):
                roots = tree_offsets[:-1][start : start + batch_size, None]
                branch_idx = incoming[roots].repeat(len(rows), axis=1)
                self._descend(
                    routes,
                    rows,
                    branch_idx,
                    range(max(depths[start : start + batch_size])),
                )
                yield from branch_idx - 2 * roots
            return

        max_width = (
            _COMPARISONS_PER_STEP
            * (len(rows) + _CHUNK_SIZE // 8)
            / (self.n_rows + _CHUNK_SIZE)
        )
        split_routes = np.column_stack(
            [
                incoming,
                routes.lines[incoming],
                routes.cuts[incoming],
                routes.lists[incoming],
            ]
        )
        for tree, depth, (offset, stop) in zip(
            trees, depths, pairwise(tree_offsets.tolist())
        ):
            level_starts = (
                tree.splits["node"].searchsorted(1 << np.arange(depth + 1)).tolist()
            )
            top_levels = 1
            while top_levels < min(depth, _MOST_TOP_LEVELS):
                if level_starts[top_levels + 1] - level_starts[top_levels] > max_width:
                    break
                top_levels += 1
            split_routes[offset:stop, 0] -= 2 * offset
            top_splits = split_routes[offset : offset + level_starts[top_levels]]
            branches = (
                self._through_top(top_splits, routes.is_listed).take(rows).astype(int)
            )
            for start in range(0, len(rows) if top_levels < depth else 0, _CHUNK_SIZE):
                branch_idx = branches[start : start + _CHUNK_SIZE]
                branch_idx += 2 * offset
                self._descend(
                    routes,
                    rows[start : start + _CHUNK_SIZE],
                    branch_idx,
                    range(top_levels, depth),
                )
                branch_idx -= 2 * offset
            yield branches

    def predictions(
        self, trees: Sequence[Tree], rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (
            tree.splits["value"].take(branches)
            for tree, branches in zip(trees, self.branches(trees, rows))
        )

    def predict(self, tree: Tree, rows: np.ndarray) -> np.ndarray:
        return next(self.predictions([tree], rows))

    def bins(self, quantiles: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
        """Bin inputs by the `quantiles` of their distinct values, row-major so that one lookup fetches a whole row."""
        if n_bins not in self._bins:
            columns = [
                _quantiles_to_bins(q, n_bins).take(ranks)
                for q, ranks in zip(quantiles, self.ranks)
            ]
            self._bins = {n_bins: np.stack(columns).T.copy()}
        return self._bins[n_bins]

    def _routes(
        self, trees: Sequence[Tree], tree_offsets: np.ndarray
    ) -> tuple[np.ndarray, _RoutingTable]:
        """Return each split's incoming branch and a combined routing table for the trees starting at `tree_offsets`.

        The incoming branches of the roots are stored last. Leaf branches route to themselves.
        """
        splits = concat_records(SPLIT_DTYPE, [tree.splits for tree in trees])
        node = splits["node"].copy()
        input_no = splits["input_no"]
        missing_last = self._has_gaps[input_no] & ~splits["missing_left"]
        offset = (
            np.where(missing_last, self._second_line[input_no], input_no) * self.n_rows
        )
        cut = self._rank(input_no, splits["border"]) + 1 - missing_last

        def find_split_indices(nodes: Iterator[np.ndarray]) -> np.ndarray:
            spans = zip(pairwise(tree_offsets.tolist()), nodes)
            return np.concatenate(
                [
                    start + node[start:stop].searchsorted(ids)
                    for (start, stop), ids in spans
                ]
            )

        n_branches = 2 * len(node) + len(trees)
        incoming = 2 * find_split_indices(
            tree.splits["node"] >> 1 for tree in trees
        ) + (node & 1)
        incoming[tree_offsets[:-1]] = np.arange(2 * len(node), n_branches)
        offsets = np.zeros(n_branches, int)
        cuts = np.zeros(n_branches, self._lines.dtype)
        rights = np.arange(n_branches)
        offsets[incoming], cuts[incoming], rights[incoming] = (
            offset,
            cut,
            np.arange(1, 2 * len(node), 2),
        )
        category_offsets = np.full(n_branches, -1)
        category_mask = None
        categorical_levels = set()
        if any(len(tree.categories) for tree in trees):
            codes = np.concatenate([tree.categories["code"] for tree in trees])
            split_idx = find_split_indices(tree.categories["node"] for tree in trees)
            category_offsets[incoming], category_mask = self._category_lists(
                splits, split_idx, codes
            )
            categorical_levels = {
                n.bit_length() - 1
                for n in node[category_offsets[incoming] >= 0].tolist()
            }
        return incoming, _RoutingTable(
            offsets, cuts, rights, category_offsets, category_mask, categorical_levels
        )

    def _descend(
        self,
        routes: _RoutingTable,
        rows: np.ndarray,
        branch_idx: np.ndarray,
        levels: range,
    ) -> None:
        """Route `rows` down through `levels`, updating their current branches in `branch_idx` in place."""
        for level in levels:
            rank_idx = routes.lines.take(branch_idx)
            rank_idx += rows
            rank = self._lines.take(rank_idx)
            goes_left = rank < routes.cuts.take(branch_idx)
            if level in routes.coded_levels:
                offsets = routes.lists.take(branch_idx)
                goes_left ^= (
                    goes_left ^ routes.is_listed.take(offsets + rank, mode="clip")
                ) & (offsets >= 0)
            np.subtract(routes.rights.take(branch_idx), goes_left, out=branch_idx)

    def _through_top(
        self, splits: np.ndarray, category_mask: np.ndarray | None
    ) -> np.ndarray:
        """Evaluate a tree's top splits on whole columns and return the branch that each row reaches.

        Each entry of `splits` is (incoming branch, rank array offset, rank threshold, category offset).
        """
        subtrees = {}
        for i, (incoming, offset, cut, mask_start) in reversed(
            list(enumerate(splits.tolist()))
        ):
            ranks = self._lines[offset : offset + self.n_rows]
            branches = (
                ranks < cut
                if mask_start < 0
                else category_mask[mask_start:].take(ranks, mode="clip")
            ).view("i1")
            left = subtrees.pop(2 * i, 2 * i)
            right = subtrees.pop(2 * i + 1, 2 * i + 1)
            if isinstance(left, int) and isinstance(right, int):
                np.subtract(right, branches, out=branches)
            else:
                left -= right
                branches *= left
                branches += right
            subtrees[incoming] = branches
        return subtrees.popitem()[1]

    def _rank(self, input_no: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the rank of the largest distinct input value that is at most each of `values`."""
        return (
            np.searchsorted(self._keys, pack_complex(input_no, values), "right")
            - 1
            - self.starts[input_no]
        )

    def _category_lists(
        self, splits: np.ndarray, split_idx: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each split's mask offset (-1 if it has no categories) and the flat mask of ranks that go left."""
        input_no = splits["input_no"][split_idx]
        codes = np.where(codes == np.inf, -np.inf, codes)
        ranks = self._rank(input_no, codes)
        lengths = np.zeros(len(splits), int)
        lengths[split_idx] = self.sizes[input_no]
        offsets = lengths.cumsum() - lengths
        category_mask = np.zeros(lengths.sum(), bool)
        category_mask[
            (offsets[split_idx] + ranks)[
                self.values[self.starts[input_no] + ranks] == codes
            ]
        ] = True
        return np.where(lengths > 0, offsets, -1), category_mask


def rank_values(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's sorted distinct values and each row's dense rank. Index 0 is reserved for missing values."""
    is_present = ~np.isnan(column)
    values, inverse = np.unique(column[is_present], return_inverse=True)
    ranks = np.zeros(len(column), "i2" if len(values) < 2**15 else "i4")
    ranks[is_present] = inverse + 1
    return np.append(-np.inf, values + 0.0), ranks


def read_trees(table: pa.Table) -> Iterator[tuple[int, Tree]]:
    """Yield a (fit, tree) pair for each tree in a table of splits."""
    table = table.sort_by([(name, "ascending") for name in ("fit", "tree", "node")])
    splits = np.zeros(len(table), SPLIT_DTYPE)
    for name in ("node", "input_no", "border", "missing_left"):
        splits[name] = table[name].to_numpy()
    splits["value"] = np.column_stack([table["left_value"], table["right_value"]])
    code_lists = table["categories"].combine_chunks()
    split_idx = code_lists.value_parent_indices().to_numpy()
    categories = records(
        LEFT_CATEGORY_DTYPE,
        node=splits["node"][split_idx],
        code=code_lists.flatten().to_numpy(),
    )
    fits = table["fit"].to_numpy()
    tree_offsets = np.append(run_starts(fits, table["tree"].to_numpy()), len(table))
    code_offsets = np.searchsorted(split_idx, tree_offsets)
    for start, stop, code_start, code_stop in zip(
        tree_offsets, tree_offsets[1:], code_offsets, code_offsets[1:]
    ):
        yield fits[start], Tree(splits[start:stop], categories[code_start:code_stop])


def sample_gradients(
    settings: TreeSettings,
    draw: Callable,
    shard: Mapping,
    rows: np.ndarray,
    margins: np.ndarray,
    slots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample rows in a tree's open nodes and return their indices, slots and (gradient, weight) pairs.

    `draw` returns this tree's uniform random number for every row of the shard.
    """
    in_sample = slots >= 0
    if settings.bagged or settings.row_share < 1 or settings.bagging_temperature:
        draws = draw().take(rows)
        in_sample &= (
            draws > _POISSON_CDF[0] if settings.bagged else draws < settings.row_share
        )
    sample_idx = np.flatnonzero(in_sample)
    rows = rows.take(sample_idx)
    grad_pairs = np.empty(len(sample_idx), complex)
    for start in range(0, len(sample_idx), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        idx = sample_idx[chunk]
        labels = shard["label", 0].take(rows[chunk])
        if settings.bagged:
            # Poisson counts with mean 1 give a bootstrap sample without coordination between shards.
            sample_weights = (draws.take(idx) > _POISSON_CDF[:, None]).sum(
                axis=0, dtype="i1"
            )
            gradients = sample_weights * (margins.take(idx) - labels)
            weights = sample_weights
        else:
            predicted = sigmoid(margins.take(idx))
            gradients = predicted - labels
            weights = 1 - predicted
            if settings.bagging_temperature:
                sample_weights = (
                    np.abs(np.log(draws.take(idx) / settings.row_share))
                    ** settings.bagging_temperature
                )
                gradients *= sample_weights
                predicted *= sample_weights
            weights *= predicted
        grad_pairs.real[chunk], grad_pairs.imag[chunk] = to_fixed_point(
            gradients
        ), to_fixed_point(weights)
    return rows, slots.take(sample_idx), grad_pairs


def sum_gradients(
    inputs: RankedInputs,
    quantiles: Sequence[np.ndarray],
    used: np.ndarray,
    n_slots: int,
    n_bins: int,
    sample: tuple,
    with_borders: bool = True,
) -> Sums:
    """Aggregate a `sample` from `sample_gradients` into histograms by slot and bin for each of the `used` inputs.

    Computing borders takes as long as computing totals. Callers that still have the rows after the split search can
    defer it to `chosen_borders`.
    """
    (rows, slots, grad_pairs), width = sample, n_bins + 1
    numeric = np.array(
        [input_no for input_no in used if quantiles[input_no][0] == MISSING], int
    )
    totals = np.full((len(numeric), n_slots * width), _EMPTY_BIN)
    binned_inputs = []
    max_ranks = np.zeros(totals.shape, inputs.ranks.dtype)
    for input_no, input_totals, input_max_ranks in zip(numeric, totals, max_ranks):
        size = inputs.sizes[input_no]
        if with_borders and _ROWS_PER_VALUE * n_slots * size < len(rows):
            cells, updates = _sparse_totals(
                slots * size + inputs.ranks[input_no].take(rows),
                grad_pairs,
                n_slots * size,
            )
            ranks = (cells % size).astype(max_ranks.dtype)
            cells = cells // size * width + _quantiles_to_bins(
                quantiles[input_no][ranks], n_bins
            )
            np.add.at(input_totals, cells, updates)
            np.maximum.at(input_max_ranks, cells, ranks)
        else:
            binned_inputs.append((input_no, input_totals, input_max_ranks))
    for start in range(0, len(rows) if binned_inputs else 0, _CHUNK_SIZE):
        chunk_rows, chunk_slots, updates = (
            column[start : start + _CHUNK_SIZE] for column in sample
        )
        bins = inputs.bins(quantiles, n_bins).take(chunk_rows, axis=0)
        slot_offsets = chunk_slots * width
        for input_no, input_totals, input_max_ranks in binned_inputs:
            cells = slot_offsets + bins[:, input_no]
            np.add.at(input_totals, cells, updates)
            if with_borders:
                np.maximum.at(
                    input_max_ranks, cells, inputs.ranks[input_no].take(chunk_rows)
                )
    nonempty = _nonempty_bins(totals)
    group_idx = nonempty // width
    borders = np.empty(0)
    groups = (numeric[:, None] * n_slots + np.arange(n_slots)).take(group_idx)
    bins = (nonempty - group_idx * width).astype("i2")
    if with_borders:
        borders = inputs.values[
            inputs.starts.take(groups // n_slots) + max_ranks.take(nonempty)
        ]

    categories = []
    for input_no in used:
        if (encoding := quantiles[input_no][0]) == MISSING:
            continue
        size = inputs.sizes[input_no]
        cells, total = _sparse_totals(
            slots * size + inputs.ranks[input_no].take(rows), grad_pairs, n_slots * size
        )
        slot, rank = np.divmod(cells, size)
        # Treat missing values as a separate category.
        code = np.where(rank > 0, inputs.values[inputs.starts[input_no] + rank], np.inf)
        sums = records(
            CATEGORY_SUM_DTYPE,
            slot=slot,
            input_no=input_no,
            encoding=encoding,
            code=code,
            total=total,
        )
        categories.append(sums)
    return Sums(
        groups,
        bins,
        totals.take(nonempty),
        borders,
        concat_records(CATEGORY_SUM_DTYPE, categories),
    )


def chosen_borders(
    inputs: RankedInputs, bins: np.ndarray, sample: tuple, splits: np.ndarray
) -> np.ndarray:
    """Return the maximum sampled value for each split's `slot`, `input_no` and `bin`. Slots must be unique."""
    rows, slots, _ = sample
    input_nos, split_bins = np.zeros((2, slots.max() + 1), int)
    input_nos[splits["slot"]], split_bins[splits["slot"]] = (
        splits["input_no"],
        splits["bin"],
    )
    split_bins, max_ranks = split_bins.astype(bins.dtype), np.zeros(
        len(split_bins), inputs.ranks.dtype
    )
    for start in range(0, len(rows), _CHUNK_SIZE):
        row_idx = rows[start : start + _CHUNK_SIZE]
        slot_idx = slots[start : start + _CHUNK_SIZE]
        in_bin = np.flatnonzero(
            bins.take(row_idx * bins.shape[1] + input_nos.take(slot_idx))
            == split_bins.take(slot_idx)
        )
        slot_idx = slot_idx.take(in_bin)
        np.maximum.at(
            max_ranks,
            slot_idx,
            inputs.ranks.take(
                input_nos.take(slot_idx) * inputs.n_rows + row_idx.take(in_bin)
            ),
        )
    return inputs.values[inputs.starts[splits["input_no"]] + max_ranks[splits["slot"]]]


def _quantiles_to_bins(quantiles: np.ndarray, n_bins: int) -> np.ndarray:
    return np.maximum(quantiles.astype(int) * n_bins // N_QUANTILES + 1, 0).astype("i2")


def _sparse_totals(
    cells: np.ndarray, grad_pairs: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum gradient pairs by histogram cell, and return the non-empty cells and their totals."""
    if n_cells > 4 * len(cells):
        nonempty, cells = np.unique(cells, return_inverse=True)
        return nonempty, _sparse_totals(cells, grad_pairs, len(nonempty))[1]
    totals = np.full(n_cells, _EMPTY_BIN)
    np.add.at(totals, cells, grad_pairs)
    nonempty = _nonempty_bins(totals)
    return nonempty, totals[nonempty]


def _nonempty_bins(totals: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~np.signbit(totals.ravel().imag))


def pack_complex(real: np.ndarray, imag: np.ndarray) -> np.ndarray:
    """Pack two arrays into one complex array, which NumPy adds in a single operation and sorts lexicographically."""
    pairs = np.empty(len(real), complex)
    pairs.real, pairs.imag = real, imag
    return pairs


def records(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from `fields`. The first field determines its length."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def concat_records(dtype: np.dtype, parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(part.tobytes() for part in parts), dtype)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)

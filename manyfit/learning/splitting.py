"""Find the best split for each open node of a tree from its gradient histograms.

Gains and leaf values follow the second-order, regularised objective of Chen and Guestrin (2016).
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from manyfit.learning.settings import TreeSettings
from manyfit.learning.shards import AS_CATEGORY
from manyfit.learning.trees import (
    LEFT_CATEGORY_DTYPE,
    MISSING,
    SPLIT_DTYPE,
    Sums,
    Tree,
    concat_records,
    records,
    run_starts,
)

# A candidate split of one node on one input. The sorted categories in the range [`first`, `stop`) go left.
_CANDIDATE = np.dtype(
    {
        "names": "slot input_no bin merit gain border missing_left left whole first stop".split(),
        "formats": ["i8", "i8", "i8", "f8", "f8", "f8", "?", "c16", "c16", "i8", "i8"],
    }
)
_LEAST_GAIN = 1e-9

# Bins are searched in chunks that fit in the CPU cache.
_STRETCH = 2**14

_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def add_level(tree: Tree, tree_no: int, sums: Sums, settings: TreeSettings) -> Tree:
    return add_levels([tree], tree_no, sums, settings)[0]


def add_levels(
    trees: Sequence[Tree],
    tree_no: int,
    sums: Sums,
    settings: TreeSettings,
    borders: Callable | None = None,
) -> list[Tree]:
    """Grow each tree by one level, closing its open branches and adding the highest-gain splits up to the leaf limit.

    Numeric bins are scanned in order, trying missing values on either side. One-hot categories are tried one at a time.
    Unordered categories are sorted by mean gradient; since the best partition of many categories shows a gain even on
    noise, each category beyond the second is penalised. Ties go to the last input and bin. Slots are numbered
    consecutively across trees. If `sums` has no borders, the `borders` callback computes them for the chosen splits.
    """
    open_nodes, candidates, codes = (
        [tree.open_nodes() for tree in trees],
        [],
        np.empty(0),
    )
    nodes = np.concatenate(open_nodes)
    slot_offsets = np.cumsum([0, *map(len, open_nodes)])
    group_starts = run_starts(sums.groups)
    for start, stop in pairwise(
        [*group_starts[run_starts(group_starts // _STRETCH)], len(sums.groups)]
    ):
        candidates.append(
            _find_numeric_splits(sums, slice(start, stop), nodes, tree_no, settings)
        )
    if len(sums.categories):
        categorical, codes = _find_categorical_splits(
            sums.categories, nodes, tree_no, settings
        )
        candidates.append(categorical)
    best = concat_records(_CANDIDATE, candidates)
    order = np.lexsort((-best["input_no"], -best["merit"], best["slot"]))
    best = best.take(order[run_starts(best["slot"][order])])
    best = best[best["gain"] > _LEAST_GAIN]

    at_leaf_limit = np.zeros(len(best), bool)
    is_selected = np.ones(len(best), bool)
    if settings.leaves is not None:
        for tree, (start, stop) in zip(
            trees, pairwise(np.searchsorted(best["slot"], slot_offsets))
        ):
            max_new_splits = max(settings.leaves - 1 - len(tree.splits), 0)
            at_leaf_limit[start:stop] = stop - start >= max_new_splits
            is_selected[
                start
                + np.argsort(-best["gain"][start:stop], kind="stable")[max_new_splits:]
            ] = False
        best = best[is_selected]
    categorical = best["stop"] > 0
    if borders and not categorical.all():
        best["border"][~categorical] = borders(best[~categorical])
    node = nodes[best["slot"]]
    child_totals = np.column_stack([best["left"], best["whole"] - best["left"]])
    can_grow = (node < 1 << (settings.depth - 1)) & ~at_leaf_limit[is_selected]
    level = records(
        SPLIT_DTYPE,
        node=node,
        **{name: best[name] for name in ("input_no", "border", "missing_left", "gain")},
        value=_leaf_values(child_totals.real, child_totals.imag, settings),
        open=can_grow[:, None] & (child_totals.imag >= 2 * settings.min_leaf_weight),
    )
    left_categories = {
        i: records(
            LEFT_CATEGORY_DTYPE,
            code=np.sort(codes[best["first"][i] : best["stop"][i]]),
            node=node[i],
        )
        for i in np.flatnonzero(categorical)
    }
    return [
        _append_level(
            tree,
            level[start:stop],
            [left_categories[i] for i in range(start, stop) if i in left_categories],
        )
        for tree, (start, stop) in zip(
            trees, pairwise(np.searchsorted(best["slot"], slot_offsets))
        )
    ]


def _append_level(
    tree: Tree, level: np.ndarray, left_categories: Sequence[np.ndarray]
) -> Tree:
    closed = np.frombuffer(bytearray(tree.splits.tobytes()), SPLIT_DTYPE)
    closed["open"] = False
    return Tree(
        concat_records(SPLIT_DTYPE, [closed, level]),
        concat_records(LEFT_CATEGORY_DTYPE, [tree.categories, *left_categories]),
    )


def _find_numeric_splits(
    sums: Sums, chunk: slice, nodes: np.ndarray, tree_no: int, settings: TreeSettings
) -> np.ndarray:
    """Return the candidates that could be best for their node, last bin first. `chunk` must cover whole groups."""
    groups, bins, totals = (column[chunk] for column in sums[:3])
    starts = run_starts(groups)
    sizes, parent_totals, cumulative = _grouped_cumsum(totals, starts)
    (input_no, slot), missing = np.divmod(groups[starts], len(nodes)), np.where(
        bins[starts], 0, totals[starts]
    )
    gains = gain_na_left = gain_na_right = _split_gains(
        cumulative, parent_totals, sizes, settings
    )
    if missing.any():
        idx = np.flatnonzero((missing != 0).repeat(sizes))
        repeats = sizes * (missing != 0)
        gain_na_right = gain_na_left.copy()
        gain_na_right[idx] = _split_gains(
            cumulative.take(idx) - missing.repeat(repeats),
            parent_totals,
            repeats,
            settings,
        )
        gains = np.maximum(gain_na_left, gain_na_right)
    gains = gains - settings.split_penalty

    # Noise changes a gain by less than twice `split_noise`, so prune candidates that cannot win before generating it.
    best_gains = np.full(len(nodes), _LEAST_GAIN)
    np.maximum.at(best_gains, slot, np.maximum.reduceat(gains, starts))
    min_gains = np.maximum(best_gains - 4 * abs(settings.split_noise), _LEAST_GAIN)
    idx = np.flatnonzero(gains >= min_gains[slot].repeat(sizes))[::-1]
    group = starts.searchsorted(idx, "right") - 1
    left = cumulative[idx]
    left_heavier = 2 * left.imag > parent_totals[group].imag
    missing_left = np.where(
        gain_na_left[idx] == gain_na_right[idx],
        left_heavier,
        gain_na_left[idx] > gain_na_right[idx],
    )
    return records(
        _CANDIDATE,
        slot=slot[group],
        input_no=input_no[group],
        merit=_score_splits(
            gains[idx],
            settings,
            tree_no,
            nodes[slot[group]],
            input_no[group],
            bins[idx] + float(MISSING),
        ),
        gain=gains[idx],
        bin=bins[idx],
        border=sums.borders[chunk][idx] if len(sums.borders) else np.nan,
        missing_left=missing_left,
        left=np.where(missing_left, left, left - missing[group]),
        whole=parent_totals[group],
    )


def _find_categorical_splits(
    sums: np.ndarray, nodes: np.ndarray, tree_no: int, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates and the sorted category codes they index. `sums` must be sorted by input, slot and code."""
    input_no = sums["input_no"]
    slot = sums["slot"]
    is_unordered = sums["encoding"] == AS_CATEGORY
    starts = run_starts(input_no, slot)
    counts = np.append(starts[1:], len(sums)) - starts
    group = np.repeat(np.arange(len(starts)), counts)
    order = np.lexsort(
        (is_unordered * sums["total"].real / (sums["total"].imag + 1), group)
    )
    totals = sums["total"][order]
    codes = sums["code"][order]

    _, parent_totals, cumulative = _grouped_cumsum(totals, starts)
    left = np.where(is_unordered, cumulative, totals)
    gains = (
        _split_gains(left, parent_totals, counts, settings)
        - is_unordered * (counts[group] - 2)
        - settings.split_penalty
    )
    scores = _score_splits(gains, settings, tree_no, nodes[slot], input_no, codes)
    is_best = scores == np.maximum.reduceat(scores, starts)[group]
    best_idx = np.maximum.reduceat(np.arange(len(sums)) * is_best, starts)
    candidates = records(
        _CANDIDATE,
        slot=slot[best_idx],
        input_no=input_no[best_idx],
        merit=scores[best_idx],
        gain=gains[best_idx],
        border=np.where(codes[best_idx] == np.inf, -np.inf, codes[best_idx]),
        missing_left=True,
        left=left[best_idx],
        whole=parent_totals,
        first=np.where(is_unordered[best_idx], starts, best_idx),
        stop=best_idx + 1,
    )
    return candidates, codes


def _grouped_cumsum(
    totals: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size, total and cumulative sums of each group, given the group offsets in `starts`."""
    # Subtracting each group's total at the start of the next keeps the cumulative sum small, and therefore exact.
    group_totals = np.add.reduceat(totals, starts)
    increments = totals.copy()
    increments[starts[1:]] -= group_totals[:-1]
    return (
        np.append(starts[1:], len(totals)) - starts,
        group_totals,
        increments.cumsum(out=increments),
    )


def _soft_threshold(gradient: np.ndarray, settings: TreeSettings) -> np.ndarray:
    return (
        np.maximum(np.abs(gradient) - settings.l1, 0.0)
        if settings.l1
        else np.abs(gradient)
    )


def _split_gains(
    left: np.ndarray,
    parent_totals: np.ndarray,
    sizes: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Compute split gains from the `left` child totals. `parent_totals[i]` applies to `sizes[i]` consecutive splits."""

    def leaf_score(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        # Squaring drops the sign, so clipping gives the same result as `_soft_threshold` in fewer operations.
        result = np.square(
            gradient - gradient.clip(-settings.l1, settings.l1)
            if settings.l1
            else gradient
        )
        result /= weight + settings.l2
        return result

    g, h = left.real.copy(), left.imag.copy()
    g_right = parent_totals.real.repeat(sizes)
    h_right = parent_totals.imag.repeat(sizes)
    g_right -= g
    h_right -= h
    with np.errstate(all="ignore"):
        gains = leaf_score(g, h)
        gains += leaf_score(g_right, h_right)
        gains -= leaf_score(parent_totals.real, parent_totals.imag).repeat(sizes)
    gains[np.minimum(h, h_right, out=h) < settings.min_leaf_weight] = -np.inf
    return gains


def _score_splits(
    gains: np.ndarray,
    settings: TreeSettings,
    tree_no: int,
    node: np.ndarray,
    input_no: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Add noise hashed from the seed, tree, node, input and bin to each gain. Gains too small to split score -inf."""
    noise = 0.0
    if settings.split_noise:
        keys = (
            np.int64([settings.seed]),
            np.int32([tree_no]),
            node,
            input_no.astype("i4"),
            bins,
        )
        noise = settings.split_noise * _xxhash64(*keys) / 5e18
    return np.where(gains > _LEAST_GAIN, gains + noise, -np.inf)


def _xxhash64(*keys: np.ndarray) -> np.ndarray:
    """Hash 4- or 8-byte numbers with XXH64 (Collet, 2014), seeding each key with the hash of the preceding keys."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    (p1, p2, p3, p4, p5), state = _PRIMES, np.uint64([42])
    for key in keys:
        state, bits = state + (p5 + key.itemsize), key.view(f"u{key.itemsize}").astype(
            "u8"
        )
        if key.itemsize == 4:
            state = rotate_left(state ^ bits * p1, 23) * p2 + p3
        else:
            state = rotate_left(state ^ rotate_left(bits * p2, 31) * p1, 27) * p1 + p4
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state.view("i8").astype(float)


def _leaf_values(g: np.ndarray, h: np.ndarray, settings: TreeSettings) -> np.ndarray:
    """Compute leaf values, rounded to 30 fractional bits so that the sum over trees is exact in any order."""
    return (
        np.rint(
            -settings.rate
            * np.sign(g)
            * _soft_threshold(g, settings)
            / (h + settings.l2)
            * 2**30
        )
        / 2**30
    )

"""Executor-side tree training: bin the rows once, then aggregate their residuals by node, feature and bin."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 64 quantiles, plus headroom for the extra edges that a larger-than-expected sample produces.
NUM_BINS = 72

# Features are aggregated in pairs: (coarse feature index, fine feature index, bin count of the coarse feature).
InputPairs = list[tuple[int, int, int]]

# A block of rows: one uint16 bin code per feature pair and row, and one residual per model and row.
Block = tuple[np.ndarray, np.ndarray]

# A tree's splits, parents first: (node ID, feature index, last bin that goes left, left child ID).
# The right child's ID is the left child's plus one.
SplitRules = list[tuple[int, int, int, int]]


def to_columns(vectors: pa.Array) -> np.ndarray:
    """Transpose per-row feature lists into an array of shape (features, rows)."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def pair_inputs(edges: Sequence[np.ndarray]) -> InputPairs:
    """Pair the coarsest features with the finest to limit the code range. A leftover feature pairs with itself."""
    order = sorted(range(len(edges)), key=lambda feature_idx: len(edges[feature_idx]))
    return [
        (coarse, fine, len(edges[coarse]) + 1)
        for coarse, fine in zip(order[: (len(order) + 1) // 2], order[::-1])
    ]


def to_bin_codes(
    columns: Iterable[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Bin the features and pack each pair's bin indices into one code. A value on an edge falls in the lower bin."""
    bins = [
        len(thresholds)
        - (np.ascontiguousarray(values) <= thresholds[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
        for values, thresholds in zip(columns, edges)
    ]
    return np.stack(
        [
            bins[coarse].astype(np.uint16) * NUM_BINS + bins[fine]
            for coarse, fine, _ in pair_inputs(edges)
        ]
    )


def assign_nodes(
    codes: np.ndarray, pairs: InputPairs, splits: SplitRules
) -> np.ndarray:
    """Return each row's leaf node ID. Vectorised column comparisons are far cheaper than per-row lookups."""
    bins = {}
    used_features = {feature_idx for _, feature_idx, _, _ in splits}
    for (coarse, fine, _), column in zip(pairs, codes):
        if used_features & {coarse, fine}:
            bins[coarse] = column // NUM_BINS
            bins[fine] = column - bins[coarse] * NUM_BINS
    row_nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 * len(splits)))
    for node_id, feature_idx, split_bin, left_id in splits:
        offsets = np.add(
            (bins[feature_idx] > split_bin).view(np.uint8),
            left_id - node_id,
            dtype=row_nodes.dtype,
        )
        offsets *= (row_nodes == node_id).view(np.uint8)
        row_nodes += offsets
    return row_nodes


def error_totals(
    blocks: Iterable[Block],
    pairs: InputPairs,
    questions: Sequence[tuple[SplitRules, list[int]]],
) -> Iterator[np.ndarray]:
    """Yield row counts and residual sums by feature and bin for the requested nodes, concatenated in model order."""
    joint_hists = [
        [np.zeros((len(node_ids), size, NUM_BINS), complex) for _, _, size in pairs]
        for _, node_ids in questions
    ]
    for codes, residuals in blocks:
        for model_hists, (splits, node_ids), model_residuals in zip(
            joint_hists, questions, residuals
        ):
            if node_ids:
                _accumulate_block(
                    model_hists,
                    codes,
                    model_residuals,
                    assign_nodes(codes, pairs, splits),
                    node_ids,
                )
    num_features = len({feature_idx for pair in pairs for feature_idx in pair[:2]})
    totals = np.zeros(
        (sum(len(node_ids) for _, node_ids in questions), num_features, NUM_BINS),
        complex,
    )
    for (coarse, fine, size), pair_hists in zip(pairs, zip(*joint_hists)):
        totals[:, coarse, :size] = np.concatenate(
            [hist.sum(axis=2) for hist in pair_hists]
        )
        totals[:, fine] = np.concatenate([hist.sum(axis=1) for hist in pair_hists])
    yield np.stack([totals.imag, totals.real], axis=1)


def corrected(
    block: Block,
    pairs: InputPairs,
    corrections: Sequence[tuple[SplitRules, np.ndarray]],
) -> np.ndarray:
    """Return the block's residuals after subtracting the predictions of each model's latest tree."""
    codes, residuals = block
    return residuals - np.stack(
        [
            node_values.take(assign_nodes(codes, pairs, splits))
            for splits, node_values in corrections
        ]
    )


def _accumulate_block(
    joint_hists: Sequence[np.ndarray],
    codes: np.ndarray,
    residuals: np.ndarray,
    row_nodes: np.ndarray,
    node_ids: list[int],
) -> None:
    """Update the histograms in place. Each row adds ``residual + 1j``, so one addition tracks both sum and count."""
    row_indices = np.flatnonzero(
        reduce(np.logical_or, (row_nodes == node_id for node_id in node_ids))
    )
    if len(row_indices) < len(row_nodes):
        row_nodes, residuals, codes = (
            row_nodes.take(row_indices),
            residuals.take(row_indices),
            codes.take(row_indices, axis=1),
        )
    slots = np.zeros(max(node_ids) + 1, np.intp)
    slots[node_ids] = np.arange(len(node_ids))
    slots = slots.take(row_nodes)
    increments = residuals + 1j
    for hist, column in zip(joint_hists, codes):
        flat_indices = column.astype(np.intp)
        if len(node_ids) > 1:
            flat_indices += slots * hist[0].size
        np.add.at(hist.ravel(), flat_indices, increments)

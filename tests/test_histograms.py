"""Tests that histograms built from paired features exactly match per-feature histograms."""

import numpy as np
import pytest

from aislecast.model.histograms import NUM_BINS, error_totals, pair_inputs, to_bin_codes
from aislecast.model.trees import Tree

NUM_ROWS = 3000


@pytest.mark.parametrize("depth", [0, 1, 5, 9])
def test_paired_bin_codes_reproduce_per_feature_histograms(depth):
    rng = np.random.default_rng(depth)
    edges = [
        np.arange(count, dtype=float)
        for count in (NUM_BINS - 1, 0, NUM_BINS - 1, 1, 40)
    ]
    columns = rng.choice(
        [*range(-1, NUM_BINS), np.nan, np.inf, -np.inf], (len(edges), NUM_ROWS)
    )
    errors = rng.integers(-999, 999, (2, NUM_ROWS)) / 64
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, columns)
    ]
    tree, leaves, nodes = Tree(NUM_ROWS, 0.0), [0], np.zeros(NUM_ROWS, int)
    for _ in range(2**depth - 1):
        node, feature_index, split_bin = (
            leaves.pop(0),
            int(rng.choice([0, 2, 4])),
            int(rng.integers(40)),
        )
        leaves += tree.split(node, feature_index, split_bin, 0, 0.0)
        nodes = np.where(
            nodes == node, leaves[-2] + (bins[feature_index] > split_bin), nodes
        )
    requested_nodes = leaves[::-2]
    expected = [
        [
            [
                np.bincount(column, (nodes == node) * weights, NUM_BINS)
                for column in bins
            ]
            for weights in (1.0, errors[1])
        ]
        for node in requested_nodes
    ]

    codes = to_bin_codes(columns, edges)
    blocks = zip(np.hsplit(codes, 2), np.hsplit(errors, 2))
    (totals,) = error_totals(
        blocks, pair_inputs(edges), [([], []), (tree.routes(), requested_nodes)]
    )
    assert len(codes) == 3 and np.array_equal(totals, expected)

"""Gradient boosting with squared loss, over rows that Spark caches in compact blocks.

Splits are computed without row subsampling. Each row is cached as one byte per feature, and one job per tree level
aggregates the task histograms for all models in a grid. Only the smaller child of a split is aggregated; the larger
one is derived by histogram subtraction. Bin edges, splits and seeded sampling follow Spark ML's ``GBTRegressor``,
and the trees are returned as a ``GBTRegressionModel``.
"""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislecast.model.histograms import (
    NUM_BINS,
    Block,
    InputPairs,
    corrected,
    error_totals,
    pair_inputs,
    to_bin_codes,
    to_columns,
)
from aislecast.model.trees import Tree, as_spark_model
from aislecast.session import task_count
from aislecast.settings import ModelSettings
from aislecast.sources.scratch import checkpoint, get_checkpoint_dir

MIN_LEAF_ROWS = 20

# Approximate sample size for computing the quantile bin edges.
EDGE_ROWS = 10_000
QUANTILES = 64

# Sized so that a block's columns fit in the CPU cache and each task has enough work to amortise its startup cost.
BLOCK_ROWS = 32_768
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 4_000_000

# Histograms are merged with a plain reduce up to this many partitions, and with treeReduce above it.
TREE_REDUCE_THRESHOLD = 32

TREES_PER_CHECKPOINT = 25

# Upper bound on ln(1 + units) for any 64-bit count.
MAX_LABEL = 64

Encoder = Callable[[DataFrame], DataFrame]

# A block's bin codes or residuals, keyed by the block's digest.
KeyedArray = tuple[int, np.ndarray]


def boost(
    train_df: DataFrame,
    key: Sequence[str],
    rows: int,
    grid: Sequence[ModelSettings],
    encode: Encoder = lambda df: df,
) -> list[GBTRegressionModel]:
    """Fit one model per grid entry to predict ``label`` from ``_features``. ``rows`` is the training row count.

    If ``train_df`` lacks those two columns, ``encode`` adds them. It is skipped where only keys are needed.
    Residuals are quantised to multiples of a power of two, chosen so that all their sums are exact. This makes the
    trees independent of row order and storage layout.
    """
    if len({settings.seed for settings in grid}) > 1:
        return [boost(train_df, key, rows, [settings], encode)[0] for settings in grid]
    spark = train_df.sparkSession
    edges = compute_bin_edges(train_df, key, rows, grid[0].seed, encode)
    pairs = pair_inputs(edges)
    resolution = MAX_LABEL * 2.0 ** (rows.bit_length() - 53)
    codes, *residuals = map(
        _cache_unbatched,
        _build_blocks(encode(train_df), edges, rows, len(grid), resolution),
    )
    ensembles: list[list[tuple[Tree, float]]] = [[] for _ in grid]
    get_checkpoint_dir(spark)
    try:
        for iteration in range(max(settings.trees for settings in grid)):
            if iteration:
                latest = [ensemble[-1] for ensemble in ensembles]
                updates = [
                    (
                        tree.routes(),
                        np.rint(weight * tree.means() / resolution) * resolution,
                    )
                    for tree, weight in latest
                ]
                update_residuals = partial(corrected, pairs=pairs, corrections=updates)
                residuals.append(
                    _cache_unbatched(
                        _zip_blocks(codes, residuals[0]).mapValues(update_residuals)
                    )
                )
                if iteration % TREES_PER_CHECKPOINT == 0:
                    residuals[-1].checkpoint()
            blocks = _zip_blocks(codes, residuals[-1]).values()
            trees = _grow(
                blocks,
                pairs,
                grid,
                _sample_feature_subsets(spark, grid, iteration, len(edges)),
            )
            for ensemble, tree, settings in zip(ensembles, trees, grid):
                ensemble.append((tree, settings.rate if iteration else 1.0))
            if iteration:
                residuals.pop(0).unpersist()
    finally:
        for cached_rdd in (codes, *residuals):
            cached_rdd.unpersist()
    return [
        as_spark_model(spark, ensemble[: settings.trees], edges)
        for ensemble, settings in zip(ensembles, grid)
    ]


def compute_bin_edges(
    train_df: DataFrame, key: Sequence[str], rows: int, seed: int, encode: Encoder
) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds, from the quantiles of a seeded sample of rows.

    Repartitioning and sorting by key makes the sample independent of the storage layout. Only the keys are shuffled.
    """
    spark = train_df.sparkSession
    fraction = min(EDGE_ROWS / rows, 1.0)
    if fraction < 1:
        keys_jdf = (
            train_df.select(*key)
            .repartition(task_count(spark, rows), *key)
            .sortWithinPartitions(*key)
            ._jdf
        )
        sampled_rdd = keys_jdf.toJavaRDD().sample(
            False, fraction, _spark_rng_factory(spark)(seed).nextInt()
        )
        sampled_keys_df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, keys_jdf.schema()), spark
        )
        train_df = train_df.join(
            F.broadcast(checkpoint(sampled_keys_df)), list(key), "left_semi"
        )
    vectors = (
        encode(train_df).select("_features").toArrow()["_features"].combine_chunks()
    )
    return [_quantile_edges(column, fraction * rows) for column in to_columns(vectors)]


def _quantile_edges(column: np.ndarray, expected_rows: float) -> np.ndarray:
    """Return one feature's bin edges. The zero count is inferred as ``expected_rows`` minus the non-zero count."""
    nonzero = column[column != 0]
    values, counts = np.unique(nonzero, return_counts=True)
    if len(nonzero) < round(expected_rows):
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts * 1.0, zero_idx, expected_rows - len(nonzero))
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < QUANTILES:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = stride = expected_rows / QUANTILES
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges[: NUM_BINS - 1])


def _build_blocks(
    train_df: DataFrame,
    edges: Sequence[np.ndarray],
    rows: int,
    num_models: int,
    resolution: float,
) -> tuple[RDD[KeyedArray], RDD[KeyedArray]]:
    """Return two aligned RDDs of blocks: bin codes, which never change, and residuals, which each tree replaces.

    Rows are binned before repartitioning, so only the packed bytes are shuffled to balance the tasks.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        while True:
            codes, labels = [], []
            for batch in batches:
                codes.append(to_bin_codes(to_columns(batch["_features"]), edges))
                labels.append(
                    np.rint(batch["label"].to_numpy() / resolution) * resolution
                )
                if sum(map(len, labels)) >= BLOCK_ROWS:
                    break
            if not labels:
                return
            yield pa.record_batch(
                {
                    "codes": [np.hstack(codes).tobytes()],
                    "labels": [np.hstack(labels).tobytes()],
                }
            )

    def unpack_codes(row: Row) -> KeyedArray:
        return row.digest, np.frombuffer(row.codes, np.uint16).reshape(
            -1, len(np.frombuffer(row.labels))
        )

    def init_residuals(row: Row) -> KeyedArray:
        return row.digest, np.tile(np.frombuffer(row.labels), (num_models, 1))

    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(rows / MIN_TASK_ROWS),
        num_cores * math.ceil(rows / (num_cores * MAX_TASK_ROWS)),
    )
    packed_df = train_df.select("label", "_features").mapInArrow(
        pack_batches, "codes binary, labels binary"
    )
    blocks = (
        packed_df.repartition(num_partitions)
        .withColumn("digest", F.xxhash64("*"))
        .sortWithinPartitions("digest")
        .rdd
    )
    return blocks.map(unpack_codes), blocks.map(init_residuals)


def _cache_unbatched(halves: RDD[KeyedArray]) -> RDD[KeyedArray]:
    """Persist the RDD unbatched, so ``zip`` need not rebatch it on every pass, and deserialised, to avoid decompression."""
    return halves._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _zip_blocks(
    codes: RDD[KeyedArray], residuals: RDD[KeyedArray]
) -> RDD[tuple[int, Block]]:
    """Zip bin codes and residuals into blocks keyed by digest, without a shuffle."""

    def merge_block(halves: tuple[KeyedArray, KeyedArray]) -> tuple[int, Block]:
        (digest, block_codes), (expected_digest, block_residuals) = halves
        if digest != expected_digest:
            raise RuntimeError(
                "lost training rows came back in another order; run the fit again"
            )
        return digest, (block_codes, block_residuals)

    return codes.zip(residuals).map(merge_block)


def _grow(
    blocks: RDD[Block],
    pairs: InputPairs,
    grid: Sequence[ModelSettings],
    draws: Sequence[Iterator[list[int]]],
) -> list[Tree]:
    """Grow one tree per grid entry, level by level."""
    root_hists = _aggregate_histograms(blocks, pairs, [(Tree(0, 0.0), [0])] * len(grid))
    trees = [Tree(*root_hist[:, 0].sum(axis=1)) for root_hist in root_hists]
    levels = [{0: root_hist} for root_hist in root_hists]
    while any(levels):
        splits = [list(_split_level(*args)) for args in zip(trees, levels, grid, draws)]
        requests = [
            (tree, [smaller_id for _, smaller_id, _ in tree_splits])
            for tree, tree_splits in zip(trees, splits)
        ]
        histograms = iter(
            _aggregate_histograms(blocks, pairs, requests) if any(splits) else ()
        )
        levels = [{} for _ in grid]
        for level, tree_splits in zip(levels, splits):
            for parent_hist, smaller_id, larger_id in tree_splits:
                smaller_hist = next(histograms)
                level.update(
                    sorted(
                        {
                            smaller_id: smaller_hist,
                            larger_id: parent_hist - smaller_hist,
                        }.items()
                    )
                )
    return trees


def _aggregate_histograms(
    blocks: RDD[Block], pairs: InputPairs, requests: Sequence[tuple[Tree, list[int]]]
) -> np.ndarray:
    task_requests = [(tree.routes(), node_ids) for tree, node_ids in requests]
    totals = blocks.mapPartitions(
        partial(error_totals, pairs=pairs, questions=task_requests)
    )
    return (
        totals.reduce(operator.add)
        if blocks.getNumPartitions() <= TREE_REDUCE_THRESHOLD
        else totals.treeReduce(operator.add)
    )


def _split_level(
    tree: Tree,
    level: dict[int, np.ndarray],
    settings: ModelSettings,
    draws: Iterator[list[int]],
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Split each node of a level on the feature and bin that most reduce the squared error.

    Yields the parent histogram, smaller child ID and larger child ID for each split whose children may split again.
    """
    for node_id, histogram in reversed(level.items()):
        node = tree.nodes[node_id]
        if (histogram[1] == histogram[0] * node.mean).all():
            continue
        feature_subset = next(draws)
        left_rows, left_total = np.cumsum(histogram[:, feature_subset], axis=2)
        is_valid = np.minimum(left_rows, node.rows - left_rows) >= MIN_LEAF_ROWS
        scaled_diff = (
            left_total * (node.rows - left_rows) - (node.total - left_total) * left_rows
        )
        gain = np.divide(
            scaled_diff**2,
            left_rows * (node.rows - left_rows),
            out=np.zeros_like(left_rows),
            where=is_valid,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] > 0:
            children = tree.split(
                node_id,
                feature_subset[best[0]],
                int(best[1]),
                left_rows[best],
                left_total[best],
            )
            if 2 ** (node.depth + 1) < settings.leaves:
                yield histogram, *sorted(
                    children, key=lambda child: tree.nodes[child].rows
                )


def _sample_feature_subsets(
    spark: SparkSession, grid: Sequence[ModelSettings], number: int, inputs: int
) -> list[Iterator[list[int]]]:
    """Return one iterator per grid entry, yielding a random feature subset for each successive node of a tree."""

    def generate_subsets(seed: int, fraction: float) -> Iterator[list[int]]:
        seed_rng = getattr(spark._jvm, "java.util.Random")(seed + number)
        create_rng = _spark_rng_factory(spark)
        while True:
            uniform = create_rng(seed_rng.nextLong()).nextDouble
            reservoir = list(range(math.ceil(fraction * inputs)))
            for feature_idx in range(len(reservoir), inputs):
                slot = int(uniform() * (feature_idx + 1))
                if slot < len(reservoir):
                    reservoir[slot] = feature_idx
            yield reservoir

    configs = [(settings.seed, settings.input_share) for settings in grid]
    samplers = {
        config: iter(tee(generate_subsets(*config), configs.count(config)))
        for config in set(configs)
    }
    return [next(samplers[config]) for config in configs]


def _spark_rng_factory(spark: SparkSession) -> Callable:
    """Return the RNG class that Spark ML uses, so that the same seed produces the same sequence."""
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")

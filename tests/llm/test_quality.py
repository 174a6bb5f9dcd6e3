import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislecast.llm import queries
from aislecast.llm.chain_field import Chains, fit_crf, forward_backward
from aislecast.llm.quality import classify_quality, fit_quality_model, label_lines
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return queries.quality_model(spark, medium_dir)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize("cohesion", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(cohesion):
    bounds = np.array([0, 1, 1, 7, 10])
    emission_scores = np.random.default_rng(1).normal(0, 2, 10)
    marginals, agreement_probs = forward_backward(
        emission_scores, cohesion, Chains(bounds, np.ones(10))
    )
    for start, end in [(0, 1), (1, 7), (7, 10)]:
        label_sequences = np.array(list(product((0, 1), repeat=end - start)))
        matches_previous = label_sequences[:, 1:] == label_sequences[:, :-1]
        weights = np.exp(
            label_sequences @ emission_scores[start:end]
            + cohesion * matches_previous.sum(axis=1)
        )
        assert marginals[start:end] == pytest.approx(
            weights @ label_sequences / weights.sum()
        )
        assert agreement_probs[start + 1 : end] == pytest.approx(
            weights @ matches_previous / weights.sum()
        )


def test_crf_learns_to_smooth_noisy_emissions():
    rng = np.random.default_rng(2)
    true_labels = rng.integers(0, 2, 400)
    chains = Chains(np.arange(401) * 10, np.ones(4000))
    train_features, test_features = (
        np.repeat(true_labels, 10)[:, None] + rng.normal(0, 1, (4000, 1))
        for _ in range(2)
    )
    crf = fit_crf(train_features, chains, true_labels)
    assert crf.cohesion > 1
    assert (
        np.mean(
            (crf.marginals(test_features, chains) > 0.5) == np.repeat(true_labels, 10)
        )
        > 0.88
    )


def test_holdout_recall_is_high_for_both_classes(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    rows = (
        queries.document_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_holdout_labels_do_not_leak_into_training(spark, medium_dir, model, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_df = queries.read_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)).weights == pytest.approx(
        model.weights
    )


def test_document_score_is_length_weighted_mean_of_line_scores(
    spark, model, small_texts
):
    # Append synthetic low-quality lines to real text.
    low_quality_text = "\n".join(
        generate_text(30, seed).replace(" ", "$$$ ") for seed in range(3)
    )
    docs_df = documents(
        spark,
        {doc_id: f"{small_texts[doc_id]}\n\n{low_quality_text}" for doc_id in range(5)},
    )
    weighted_mean = (F.sum(F.col("size") * F.col("good")) / F.sum("size")).alias(
        "score"
    )
    expected = collect_by_doc_id(
        label_lines(docs_df, model).groupBy("doc_id").agg(weighted_mean), "score"
    )
    assert collect_by_doc_id(
        classify_quality(docs_df, model, 0.3), "score"
    ) == pytest.approx(expected)


def test_handles_edge_case_rows(spark, model, small_texts):
    lines = [
        line
        for text in small_texts.values()
        for line in text.split("\n")
        if line.endswith(".")
    ]
    long_text = "\n".join(random.Random(1).choices(lines, k=5000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        *((doc_id, small_texts[0]) for doc_id in (4, 4, None)),
        (5, long_text),
    ]
    scored = values(
        classify_quality(with_conflicting_columns(documents(spark, rows)), model, 0.3)
    )
    assert scored[1:4] == [(1, 0.0, 0), (2, 0.0, 0), (3, 0.0, 0)]
    assert scored[0][1:] == scored[4][1:] == scored[5][1:] and 0 <= scored[6][1] <= 1
    assert classify_quality(documents(spark, []), model, 0.3).collect() == []


def test_non_empty_texts_score_one_half_without_usable_labels(spark):
    docs_df = with_conflicting_columns(
        documents(spark, {1: "Some words.", 2: None, 3: "One.\nTwo.\nThree."})
    )
    unusable_labels_df = labels(spark, [(1, None), (1, 7), (None, 1), (2, 0), (3, 0)])
    neutral_model = fit_quality_model(docs_df, unusable_labels_df, max_lines=2)
    assert collect_by_doc_id(
        classify_quality(docs_df, neutral_model, 0.3), "score"
    ) == pytest.approx({1: 0.5, 2: 0.0, 3: 0.5})

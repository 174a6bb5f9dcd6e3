import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aislecast.llm import queries
from aislecast.llm.mixing import (
    mix_sources,
    repeat_documents,
    sample_to_targets,
    allocate_budget,
)
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import session_settings, values


def test_allocate_budget_redistributes_excess_from_capped_sources(spark):
    sources = spark.createDataFrame(
        [
            ("a", 10, 3.0),
            ("b", 1000, 1.0),
            ("c", 330, 2.0),
            ("d", 660, 3.0),
            ("e", 0, 1.0),
        ],
        "source string, source_size long, weight double",
    )
    assert dict(
        values(allocate_budget(sources, 1.5, 2.0), "source", "target")
    ) == pytest.approx({"a": 20, "b": 1000, "c": 660, "d": 1320, "e": 0})
    assert values(allocate_budget(sources, 5.0, 2.0), "target") == [
        (0,),
        (20,),
        (660,),
        (1320,),
        (2000,),
    ]


def test_query_samples_each_source_within_half_a_document_of_target(
    spark, small_dir, small_texts
):
    rows = queries.source_mix(spark, small_dir).collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in small_texts.items()
    }
    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    target_per_weight = max(
        rows_by_source[source][0].target / (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(rows_by_source))
    )
    for i, source in enumerate(sorted(rows_by_source)):
        group = rows_by_source[source]
        assert group[0].target == pytest.approx(
            min(
                target_per_weight * (3, 1, 2)[i % 3], 2 * sum(row.size for row in group)
            )
        )
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
        assert max(row.copies for row in group) <= min(
            min(row.copies for row in group) + 1, 2
        )


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(spark):
    doc_stats = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.lit("a").alias("source"),
        F.lit(1).alias("size"),
        (F.col("id") % 2 * 3 + 1.0).alias("quality"),
    )
    targets = spark.createDataFrame(
        [("a", 4000, 4400.0)], "source string, source_size long, target double"
    )
    copies = collect_by_doc_id(sample_to_targets(doc_stats, targets), "copies")
    assert Counter(copies.values()) == {1: 3600, 2: 400}
    assert sum(
        doc_id % 2 for doc_id, count in copies.items() if count == 2
    ) == pytest.approx(315, abs=30)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_by_doc_id(
                sample_to_targets(doc_stats.repartition(5), targets), "copies"
            )
            == copies
        )


def test_excludes_sources_missing_from_weights_table(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(10, doc_id), ["a", "b", None][doc_id % 3])
            for doc_id in range(30)
        ],
    )
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 2.0)], "source string, weight double"
    )
    mixed = repeat_documents(docs, mix_sources(docs, weights, budget_share=0.9))
    assert mixed.columns == docs.columns
    assert Counter(row.source for row in mixed.collect()) == {"a": 9, None: 18}


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            (1, None, "Z"),
            (2, "", "Z"),
            (3, generate_text(100_000, 1), "a"),
            (4, "one\ttwo", None),
            (4, "one\ttwo", None),
            (None, "no id", "a"),
        ],
    )
    assert collect_by_doc_id(
        mix_sources(with_conflicting_columns(docs)),
        "size",
        "source_size",
        "target",
        "taken",
    ) == {
        1: (0, 0, 0.0, 0),
        2: (0, 0, 0.0, 0),
        3: (100_000, 100_000, 149_999.0, 100_000),
        4: (2, 2, 4.0, 4),
    }
    assert mix_sources(documents(spark, [])).collect() == []

from collections import Counter

import corpus_pipeline
from aislecast.llm.corpus import settle
from aislecast.llm.queries import read_table
from tests.llm.texts import (
    documents,
    replace_words,
    get_shingles,
    find_similarity_components,
    with_conflicting_columns,
)


def count_ids_per_stage(spark, docs_df, data_dir) -> list[Counter]:
    """Count rows per ``doc_id`` after each stage. For packing, count only each document's first chunk."""
    stage_counts = []
    for stage_name, stage in corpus_pipeline.STAGES:
        result_df = settle(stage(spark, docs_df, data_dir))
        if stage_name == "packing":
            result_df = result_df.filter("start = 0")
        else:
            assert result_df.dtypes == docs_df.dtypes
        stage_counts.append(
            Counter(row.doc_id for row in result_df.select("doc_id").collect())
        )
        docs_df = result_df
    return stage_counts


def test_packed_corpus_excludes_low_quality_and_near_duplicate_documents(
    spark, small_dir, small_texts
):
    packed_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).filter("start = 0").collect()
    )
    low_quality_ids = {
        row.doc_id
        for row in read_table(spark, small_dir, "labels")
        .filter("quality = 0")
        .collect()
    }
    components = find_similarity_components(
        {doc_id: get_shingles(small_texts[doc_id], 5) for doc_id in packed_counts}
    )
    assert len(set(components.values())) == len(packed_counts) > len(small_texts) / 2
    assert (
        set(packed_counts.values()) == {1, 2}
        and len(low_quality_ids & set(packed_counts)) <= 1
    )


def test_chained_stages_handle_edge_case_rows(spark, small_dir, small_texts):
    first_text = small_texts[0]
    second_text = small_texts[1]
    # Synthetic low-quality text.
    low_quality_text = " | ".join(first_text.split())
    long_text = "\n".join(
        replace_words(line, 1, seed)
        for seed in range(150)
        for line in small_texts[2].split("\n")
    )
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, first_text, "a"),
                (2, first_text, "a"),
                (3, f"{first_text} Again.", None),
                (4, second_text, None),
                (4, second_text, None),
                (None, second_text, "a"),
                (5, None, "a"),
                (6, "", "a"),
                (7, low_quality_text, "a"),
                (8, long_text, "b"),
            ],
        )
    )
    quality_filtered, exact_deduped, fuzzy_deduped, mixed, packed = count_ids_per_stage(
        spark, docs_df, small_dir
    )
    assert quality_filtered == {1: 1, 2: 1, 3: 1, 4: 2, None: 1, 8: 1}
    assert exact_deduped == {2: 1, 3: 1, 4: 1, 8: 1}
    assert fuzzy_deduped == {2: 1, 4: 1, 8: 1}
    assert mixed == packed == {2: 2, 4: 2, 8: 1}


def test_handles_empty_input(spark, small_dir):
    assert count_ids_per_stage(spark, documents(spark, []), small_dir) == [{}] * 5

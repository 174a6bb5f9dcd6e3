from aislecast.llm import queries
from aislecast.llm.minhash import tune_bands
from aislecast.llm.paragraph_dedup import remove_repeated_paragraphs
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    get_shingles,
    find_similarity_components,
    with_conflicting_columns,
)


def test_tune_bands_maximizes_band_size_within_recall_target():
    assert tune_bands(0.8, 0.001) == (18, 5)
    assert tune_bands(0.8, 0.1) == (13, 8)


def test_paragraph_dedup_matches_brute_force(spark):
    def make_paragraph(doc_id: int, line_idx: int) -> str:
        return (
            "A short heading"
            if line_idx == 1
            else replace_words(
                generate_text(120, (doc_id + line_idx) % 9),
                doc_id % 5,
                10 * doc_id + line_idx,
            )
        )

    lines = {
        (doc_id, line_idx): make_paragraph(doc_id, line_idx)
        for doc_id in range(40)
        for line_idx in range(4)
    }
    components = find_similarity_components(
        {key: get_shingles(text, 5) for key, text in lines.items()}
    )
    deduped_lines = {
        key: text if components.get(key, key)[0] == key[0] else ""
        for key, text in lines.items()
    }
    texts, expected = (
        {
            doc_id: "\n".join(paragraphs[doc_id, line_idx] for line_idx in range(4))
            for doc_id in range(40)
        }
        for paragraphs in (lines, deduped_lines)
    )
    result_df = remove_repeated_paragraphs(
        documents(spark, texts), passage_words=None, block_members=3
    )
    assert collect_by_doc_id(result_df, "text") == expected != texts


def test_keeps_only_first_occurrence_of_short_paragraphs_and_documents(spark):
    lines = [generate_text(count, count) for count in (5, 9, 13, 31, 1, 4)]
    texts = {
        0: "\n".join(lines),
        1: f"{generate_text(40, 1)}\n{lines[1]}\n{generate_text(6, 2)}",
        2: lines[0],
        3: f"{lines[2]}\n{lines[3]}",
        4: f"{lines[2]} {generate_text(1, 3)}",
        5: f"{lines[4]}\n \n{lines[5]}\n{generate_text(3, 4)}",
    }
    assert collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts)), "text"
    ) == {
        0: texts[0],
        1: f"{generate_text(40, 1)}\n\n{generate_text(6, 2)}",
        2: "",
        3: "\n",
        4: "",
        5: f"\n \n\n{generate_text(3, 4)}",
    }


def test_deduplicates_passages_within_and_across_paragraphs(spark):
    passages = [generate_text(50, 1000 + seed) for seed in range(20)]
    texts = {
        doc_id: f"{generate_text(150, doc_id)} {passages[doc_id % 20]} {generate_text(150, 100 + doc_id)}"
        for doc_id in range(40)
    }
    texts[40] = passages[0].replace(" ", "\n")
    cleaned = collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts)), "text"
    )
    assert all(cleaned[doc_id] == texts[doc_id] for doc_id in range(20))
    assert all(
        len(cleaned[doc_id].split()) <= len(texts[doc_id].split()) - 32
        for doc_id in range(20, 41)
    )
    for doc_id in range(20, 40):
        assert cleaned[doc_id].startswith(generate_text(150, doc_id)) and cleaned[
            doc_id
        ].endswith(generate_text(150, 100 + doc_id))


def test_removes_entire_passage_when_matches_span_multiple_earlier_documents(spark):
    texts, expected = {}, {}
    for case in range(12):
        passage = (
            generate_text(50 + 7 * case, 2000 + case)
            if case < 10
            else " ".join([generate_text(case - 7, case)] * 40)
        )
        middle = " ".join(passage.split(" ")[case : case + 50])
        # The first document contains only the middle of the passage; its ends first appear in the second.
        texts[case] = expected[case] = (
            f"{generate_text(30, 100 + case)} {middle} {generate_text(30, 200 + case)}"
        )
        texts[20 + case] = (
            f"{generate_text(30, 300 + case)} {passage} {generate_text(30, 400 + case)}"
        )
        prefix = generate_text(3 * case, 500 + case)
        suffix = generate_text(60 - 5 * case, 600 + case)
        respaced = passage.replace(" ", " \t")
        texts[40 + case], expected[40 + case] = (
            f"{prefix} {respaced} {suffix}",
            f"{prefix}  {suffix}",
        )
        texts[60 + case], expected[60 + case] = passage.replace(" ", "\n"), ""
    cleaned = collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts)), "text"
    )
    assert {doc_id: cleaned[doc_id] for doc_id in expected} == expected


def test_query_removes_text_only_from_documents_with_duplicates(
    spark, small_dir, small_texts
):
    removed_counts = collect_by_doc_id(
        queries.repeated_paragraphs(spark, small_dir), "n_removed"
    )
    seen_long_shingles = set()
    seen_short_shingles = set()
    assert removed_counts.keys() == small_texts.keys() and any(removed_counts.values())
    lines = {
        (doc_id, line_idx): line
        for doc_id, text in small_texts.items()
        for line_idx, line in enumerate(text.split("\n"))
    }
    paragraph_shingles = {key: get_shingles(line, 5) for key, line in lines.items()}
    ids_with_duplicates = {
        doc_id
        for (doc_id, _), (first_doc_id, _) in find_similarity_components(
            paragraph_shingles
        ).items()
        if first_doc_id < doc_id
    }
    for doc_id, text in sorted(small_texts.items()):
        long_shingles, short_shingles = (
            {
                shingle
                for shingle in get_shingles(text, size)
                if len(shingle.split(" ")) == size
            }
            for size in (50, 12)
        )
        if doc_id in ids_with_duplicates:
            assert removed_counts[doc_id] > 0
        else:
            assert (
                bool(long_shingles & seen_long_shingles)
                <= (removed_counts[doc_id] > 0)
                <= bool(short_shingles & seen_short_shingles)
            )
        seen_long_shingles |= long_shingles
        seen_short_shingles |= short_shingles


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    repeated_text = f"{generate_text(60, 2)}\n{generate_text(60, 2)}"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, f"é\n{long_text}"),
            (5, repeated_text),
            (5, repeated_text),
            (None, repeated_text),
        ],
    )
    result_df = remove_repeated_paragraphs(with_conflicting_columns(docs_df))
    assert collect_by_doc_id(result_df, "text", "removed.start") == {
        1: ("", []),
        2: ("", []),
        3: (long_text, []),
        4: ("é\n", [3]),
        5: (repeated_text, []),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).collect() == []

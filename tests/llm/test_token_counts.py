import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.llm import queries
from aislecast.llm.token_counts import (
    COST_PER_NAT,
    COUNT_BITS,
    FALLBACK_PENALTY,
    PRE_TOKEN,
    Vocabulary,
    count_tokens,
    read_pieces,
    terminal_scores,
)
from aislecast.llm.tokenizing import vocabulary_path
from tests.llm.texts import collect_by_doc_id, documents, with_conflicting_columns
from tests.support import values

PIECE_SCORES = {" ": -1.0, "a": -1.0, "b": -2.0, "aa": -2.0, " ab": -3.0}


def reference_viterbi(
    word: str, pieces: dict[str, float], min_score: float
) -> tuple[int, int]:
    """Return the cost and token count of a word's best segmentation using the standard Viterbi recurrence."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        num_bytes = len(word[end - 1].encode())
        byte_fallback = (
            best[-1][0]
            + num_bytes * round((FALLBACK_PENALTY - min_score) * COST_PER_NAT),
            best[-1][1] + num_bytes,
        )
        best.append(
            min(
                [byte_fallback]
                + [
                    (
                        best[start][0] + round(-pieces[word[start:end]] * COST_PER_NAT),
                        best[start][1] + 1,
                    )
                    for start in range(end)
                    if word[start:end] in pieces
                ]
            )
        )
    return best[-1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé𝄞", min_size=1, max_size=12), unique=True),
)
def test_shared_prefix_scores_match_per_word_viterbi(pieces, pre_tokens):
    scores = terminal_scores(pre_tokens, Vocabulary.of(pieces)).tolist()
    expected = [
        reference_viterbi(word, pieces, min(pieces.values())) for word in pre_tokens
    ]
    assert [divmod(score, 1 << COUNT_BITS) for score in scores] == expected


@given(st.text(" \n\ta "))
def test_pre_tokenization_is_lossless(text):
    assert "".join(PRE_TOKEN.findall(text)) == text


def test_query_matches_reference_viterbi_and_approximates_bpe_counts(
    spark, small_dir, small_texts
):
    model_file = vocabulary_path(queries.TOKEN_COUNT_MODEL)
    pieces = read_pieces(model_file)
    min_score = min(pieces.values())
    counts = collect_by_doc_id(
        queries.document_token_counts(spark, small_dir), "n_tokens"
    )
    assert counts == {
        doc_id: sum(
            reference_viterbi(word, pieces, min_score)[1]
            for word in PRE_TOKEN.findall(" " + text)
        )
        for doc_id, text in small_texts.items()
    }
    bpe_token_ids = sentencepiece.SentencePieceProcessor(
        model_file=str(model_file)
    ).encode(list(small_texts.values()))
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.1)


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "ab é"),
            (3, "ab é"),
            (None, "aa"),
            (4, "a" * 1_024_000),
        ],
    )
    assert values(count_tokens(with_conflicting_columns(docs_df), PIECE_SCORES)) == [
        (None, 1, 2, -3.0),
        (1, 0, 0, 0.0),
        (2, 0, 0, 0.0),
        (3, 2, 4, -30.0),
        (3, 2, 4, -30.0),
        (4, 4000, 512_001, -1_024_001.0),
    ]
    assert count_tokens(documents(spark, []), PIECE_SCORES).collect() == []

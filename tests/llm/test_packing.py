import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislecast.llm import queries
from aislecast.llm.packing import BestFitPacker, Piece, pack_documents
from aislecast.llm.tokenizing import CachingEncoder, vocabulary_path
from tests.llm.texts import documents, generate_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "a",
    "Th",
    "é",
    "語",
    "7",
    "'s",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(row_id, row_id, length, 0, np.arange(length, dtype="<u4").tobytes())
        for row_id, length in enumerate(lengths)
    ]


def get_validated_sequence_lengths(pieces) -> list[int]:
    """Assert that each sequence's pieces are non-empty and contiguous, then return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert min(lengths) > 0 and offsets == tuple(
            accumulate(lengths[:-1], initial=0)
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    tokenizer_json = vocabulary_path(name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_packer_selects_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(length=10, open_windows=2, max_padding=10)
    emitted = [
        [piece.length for piece in window]
        for window in packer.pack(make_pieces(5, 7, 2, 6, 4))
    ]
    assert emitted == [[7, 2], [6, 4]]
    assert [window.free for window in packer.windows] == [5]


@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 16))
def test_packer_bounds_open_windows_and_padding_and_preserves_tokens(
    lengths, open_windows, max_padding
):
    packer, windows = BestFitPacker(16, open_windows, max_padding), []
    for piece in make_pieces(*lengths):
        windows += packer.pack([piece])
        assert len(packer.windows) <= open_windows
    windows += packer.drain()
    window_sizes = [sum(piece.length for piece in window) for window in windows]
    assert all(0 < size <= 16 for size in window_sizes) and all(
        size >= 16 - max_padding for size in window_sizes[:-1]
    )
    packed = sorted(piece for window in windows for piece in window)
    assert b"".join(piece.ids for piece in packed) == b"".join(
        piece.ids for piece in make_pieces(*lengths)
    )


def test_query_packs_each_token_once_with_low_padding(
    spark, small_dir, small_texts, ids_of
):
    pieces = sorted(queries.packed_pieces(spark, small_dir).collect())
    expected = {doc_id: ids_of(text) for doc_id, text in small_texts.items()}
    tokens_seen = defaultdict(int)
    for piece in pieces:
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_seen[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_seen[piece.doc_id] += piece.length
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_case_rows_round_trip_across_many_partitions(
    spark, tokenizer_file, ids_of
):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(50_000, 1)),
        (4, "same"),
        (4, "same"),
        (None, "no id"),
    ]
    rows += [(doc_id, generate_text(9, doc_id)) for doc_id in range(5, 60)]
    docs = with_conflicting_columns(documents(spark, rows, partitions=18))
    pieces = pack_documents(docs, tokenizer_file, length=64, open_windows=2).collect()
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.row_id, piece.doc_id or 0] += piece.ids
    assert sorted(
        (doc_id, token_ids) for (_, doc_id), token_ids in reassembled.items()
    ) == sorted((doc_id or 0, ids_of(text).tobytes()) for doc_id, text in rows)
    assert max(get_validated_sequence_lengths(pieces)) == 64


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).collect() == []

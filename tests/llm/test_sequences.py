import numpy as np
import pytest

from aislecast.llm.packing import assemble_sequences

PIECES_SCHEMA = "sequence_id long, offset long, doc_id long, ids binary, length long, n_tokens string"


def pieces(spark, *rows):
    """Build a DataFrame from (sequence_id, offset, doc_id, token_ids) tuples, adding a conflicting column."""
    return spark.createDataFrame(
        [
            (*keys, np.array(token_ids, "<u4").tobytes(), len(token_ids), "extra")
            for *keys, token_ids in rows
        ],
        PIECES_SCHEMA,
    )


def test_concatenates_chunks_by_offset_and_pads_unless_length_is_power_of_two(spark):
    chunks_df = pieces(
        spark,
        (1, 2, None, [70_000, 5, 0]),
        (1, 0, 9, [3, 0]),
        (2, 0, 4, [6, 0]),
        (2, 2, 4, [6, 0]),
        (3, 0, 5, [1, 2, 3, 4, 5, 6, 7]),
    )
    assert {
        row.sequence_id: (
            np.frombuffer(row.ids, "<u4").tolist(),
            row.n_tokens,
            row.doc_ids,
            row.offsets,
        )
        for row in assemble_sequences(chunks_df, length=7, pad_id=300).collect()
    } == {
        1: ([3, 0, 70_000, 5, 0, 300, 300], 5, [9, None], [0, 2]),
        2: ([6, 0, 6, 0], 4, [4, 4], [0, 2]),
        3: ([1, 2, 3, 4, 5, 6, 7], 7, [5], [0]),
    }


def test_raises_when_sequence_exceeds_max_length(spark):
    with pytest.raises(Exception, match="more than 2 ids"):
        assemble_sequences(pieces(spark, (1, 0, 1, [1, 2, 0])), length=2).collect()


def test_handles_empty_input(spark):
    assert assemble_sequences(pieces(spark)).collect() == []

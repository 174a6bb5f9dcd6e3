"""Online, bounded-memory packing of tokenized documents into training sequences.

Each task keeps a fixed number of windows (bins) open. A piece goes into the best-fitting window; if none has room,
the fullest window is emitted first. Windows that are still open when the tasks finish are merged in a second pass.
"""

import ctypes
import sys
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislecast.llm.arrays import split_batches
from aislecast.llm.corpus import doc_id, settle, text_or_empty
from aislecast.llm.tokenizing import TOKEN_BYTES, CachingEncoder, broadcast_encoder

MAX_OPEN_WINDOWS = 64
MAX_PADDING = 16
TASKS_PER_MERGE = 16
ENCODE_BATCH_BYTES = 1 << 20
ROWS_PER_BATCH = 2048

# The low bits of a row or sequence id hold a task-local counter.
LOCAL_ID_BITS = 36

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * TOKEN_BYTES : end * TOKEN_BYTES],
        )


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_windows`` windows of ``length`` tokens open at a time."""

    def __init__(self, length: int, open_windows: int, max_padding: int):
        self.length = length
        self.open_windows = open_windows
        self.max_padding = max_padding
        self.windows: list[Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces, splitting those longer than a window, and yield each window as it closes."""
        for piece in pieces:
            for start in range(0, piece.length, self.length):
                yield from self._place(piece.part(start, start + self.length))

    def drain(self) -> Iterator[list[Piece]]:
        """Flush the open windows, filling the fullest with tokens from the emptiest."""
        while self.windows:
            window = self.windows.pop(0)
            while window.free > self.max_padding and self.windows:
                source = self.windows[-1]
                piece = source.pieces.pop()
                n_moved = min(piece.length, window.free)
                window.pieces.append(piece.part(0, n_moved))
                window.free, source.free = window.free - n_moved, source.free + n_moved
                if n_moved < piece.length:
                    source.pieces.append(piece.part(n_moved, piece.length))
                if not source.pieces:
                    self.windows.pop()
            yield window.pieces

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        free_space = attrgetter("free")
        best_idx = bisect_left(self.windows, piece.length, key=free_space)
        if best_idx == self.open_windows and piece.length < self.length:
            fullest = self.windows.pop(0)
            if fullest.free > self.max_padding:
                fullest.pieces.append(piece.part(0, fullest.free))
                piece = piece.part(fullest.free, piece.length)
            yield fullest.pieces
            best_idx = bisect_left(self.windows, piece.length, key=free_space)
        window = (
            self.windows.pop(best_idx)
            if best_idx < len(self.windows)
            else Window(self.length)
        )
        window.pieces.append(piece)
        window.free -= piece.length
        if window.free:
            insort(self.windows, window, key=free_space)
        else:
            yield window.pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    length: int = 1024,
    eos_id: int = 0,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, row_id, doc_tokens, start, ids, length, sequence_id, offset``, with ``ids``
    encoded as little-endian uint32. A document is split if it is longer than a sequence, or if an emitted window would
    otherwise need more than ``max_padding`` padding tokens. Setting ``max_padding=length`` disables the second case.

    Every row is packed, including those with a null or duplicate ``doc_id``; ``row_id`` distinguishes them. Null or
    empty text produces only ``eos_id``, and long text spans multiple sequences. Best-fit ties go to the least recently
    updated window. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if length < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding not negative"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(length, open_windows, max_padding)
        documents = _tokenize_batches(
            batches, get_encoder(), eos_id, count(partition_id << LOCAL_ID_BITS)
        )
        yield from _to_record_batches(
            zip(count(2 * partition_id << LOCAL_ID_BITS), packer.pack(documents))
        )
        yield from _to_record_batches(
            (None, window.pieces) for window in packer.windows
        )
        _release_unused_memory()

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        longest_first = leftovers.sort_by(
            [("length", "descending"), ("row_id", "ascending")]
        )
        pieces = (
            Piece(**row) for row in longest_first.select(Piece._fields).to_pylist()
        )
        packer = BestFitPacker(length, open_windows, max_padding)
        sequence_ids = count((2 * key[0].as_py() + 1) << LOCAL_ID_BITS)
        return pa.Table.from_batches(
            _to_record_batches(
                zip(sequence_ids, chain(packer.pack(pieces), packer.drain()))
            ),
            PIECE_SCHEMA,
        )

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    pieces = settle(texts.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA)))
    is_leftover = F.col("sequence_id").isNull()
    merge_group = F.floor(F.shiftright("row_id", LOCAL_ID_BITS) / TASKS_PER_MERGE)
    leftovers = (
        pieces.where(is_leftover).withColumn("merge", merge_group).groupBy("merge")
    )
    return pieces.where(~is_leftover).unionByName(
        leftovers.applyInArrow(merge_leftovers, pieces.schema)
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence: ``sequence_id, ids, n_tokens, doc_ids, offsets``.

    The first ``n_tokens`` of ``ids`` are the pieces in order, right-padded to ``length`` with ``pad_id`` unless
    ``n_tokens`` is a power of two. ``offsets`` holds the start of each piece, for building attention masks.

    Null and duplicate ``doc_ids`` are preserved, and a sequence longer than ``length`` raises an error.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(
            n_tokens > length, F.raise_error(f"a sequence holds more than {length} ids")
        )
        .when(F.bit_count(n_tokens) == 1, n_tokens)
        .otherwise(length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        (padded_length * TOKEN_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(TOKEN_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _release_unused_memory() -> None:
    """Return freed memory to the OS; a reused worker's allocators would otherwise retain it alongside the tokenizer."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: CachingEncoder,
    eos_id: int,
    row_ids: Iterator[int],
) -> Iterator[Piece]:
    eos_bytes = eos_id.to_bytes(TOKEN_BYTES, "little")
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        for document_id, start, end in zip(
            batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()
        ):
            yield Piece(
                document_id,
                next(row_ids),
                end - start + 1,
                0,
                ids[start:end].astype("<u4").tobytes() + eos_bytes,
            )


def _to_record_batches(
    sequences: Iterable[tuple[int | None, list[Piece]]],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, pieces in sequences:
            offset = 0
            for piece in pieces:
                yield *piece, piece.length, sequence_id, offset
                offset += piece.length

    for rows in batched(iter_rows(), ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)

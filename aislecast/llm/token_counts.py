"""Count tokens under a unigram model, using a trie to share Viterbi computation across common prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie, computes the forward score once per node, and reads each pre-token's count from its terminal
node. The trie is built and scored level by level with vectorized operations. No shuffle is required.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import offsets_from_counts, group_sums, split_batches
from aislecast.llm.corpus import doc_id, text_or_empty

# Matches a word with its leading space, a run of spaces, or other whitespace, so the matches cover the whole text.
# Runs longer than 256 characters continue in the next pre-token, which limits the trie depth.
PRE_TOKEN = re.compile(r" ?\S{1,256}| {1,256}(?!\S)|\s")
TEXT_BYTES_PER_TRIE = 1 << 22
CHARACTER_BITS = 21

# A forward score packs the cost (in millionths of a nat) into the high bits and the token count into the low bits.
# The minimum is therefore the most likely segmentation, with ties broken by fewest tokens.
COST_PER_NAT = 1_000_000
COUNT_BITS = 12
UNREACHABLE_SCORE = 1 << 60

# Byte-fallback penalty in nats for each byte of an unknown character, relative to the rarest piece.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A trie of pieces. State 0 is the dead state, state 1 the root, and ``edges[i]`` leads to state ``targets[i]``."""

    edges: np.ndarray
    targets: np.ndarray
    piece_scores: np.ndarray
    byte_score: int
    longest: int

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> "Vocabulary":
        """Build a vocabulary from pieces (written with literal spaces) and their natural log probabilities."""
        transitions, scores = {}, {}
        for piece, log_probability in log_probabilities.items():
            state = 1
            for character in piece:
                state = transitions.setdefault(
                    state << CHARACTER_BITS | ord(character), len(transitions) + 2
                )
            scores[state] = _encode_score(log_probability)
        piece_scores = np.full(len(transitions) + 2, UNREACHABLE_SCORE)
        piece_scores[list(scores)] = list(scores.values())
        edges, targets = np.array(sorted(transitions.items())).T.copy()
        byte_score = _encode_score(min(log_probabilities.values()) - FALLBACK_PENALTY)
        return cls(
            edges, targets, piece_scores, byte_score, max(map(len, log_probabilities))
        )

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return the next states after advancing each column of ``states`` by its character."""
        next_states = np.zeros_like(states)
        active = np.nonzero(states)
        edge_keys = (
            states[active].astype(np.int64) << CHARACTER_BITS | characters[active[1]]
        )
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        next_states[active] = self.targets[indices] * (self.edges[indices] == edge_keys)
        return next_states


def read_pieces(model_file: str | Path) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log probabilities.

    BPE models store integer ranks instead of log probabilities. Their pieces are assigned probabilities by Zipf's law,
    so token counts match a unigram tokenizer with the same pieces and only approximate the BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, log_probabilities: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id, n_pre_tokens, n_tokens, log_probability`` for the most likely segmentation of each row's text.

    A space is prepended to each text. Out-of-vocabulary characters fall back to one token per UTF-8 byte, and ties
    between segmentations are broken by fewest tokens. Null or empty text has no tokens, and long text is not truncated.
    Every input row produces one output row, including rows with a null or duplicate id. Other columns are ignored.
    Empty input produces empty output.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        asdict(Vocabulary.of(log_probabilities))
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(**broadcast_vocabulary.value)
        for batch in split_batches(batches, TEXT_BYTES_PER_TRIE):
            pre_token_to_id = defaultdict(count().__next__)
            ids_per_doc = [
                np.fromiter(
                    map(
                        pre_token_to_id.__getitem__,
                        PRE_TOKEN.findall(text and " " + text),
                    ),
                    np.int32,
                )
                for text in batch["text"].to_pylist()
            ]
            bounds = offsets_from_counts(np.array([len(ids) for ids in ids_per_doc]))
            scores = terminal_scores(list(pre_token_to_id), vocabulary)[
                np.concatenate(ids_per_doc)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pre_tokens": np.diff(bounds),
                    "n_tokens": group_sums(scores % (1 << COUNT_BITS), bounds),
                    "log_probability": -group_sums(scores >> COUNT_BITS, bounds)
                    / COST_PER_NAT,
                }
            )

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_pre_tokens long, n_tokens long, log_probability double",
    )


def terminal_scores(pre_tokens: Sequence[str], vocabulary: Vocabulary) -> np.ndarray:
    """Return the forward score at each pre-token's terminal trie node.

    For each node of the current level, row ``j`` of ``states`` is the vocabulary's state after the node's last ``j``
    characters, and row ``j`` of ``scores`` is the forward score of the ancestor before those characters.
    """
    characters = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
    bounds = offsets_from_counts(np.fromiter(map(len, pre_tokens), np.int64))
    final_scores = np.zeros(len(pre_tokens), np.int64)
    active = np.arange(len(pre_tokens))
    positions = bounds[:-1]
    nodes = np.zeros(len(pre_tokens), np.int64)
    states = np.ones((1, 1), np.int32)
    scores = np.zeros((1, 1), np.int64)
    while len(active):
        level_keys, nodes = np.unique(
            nodes << CHARACTER_BITS | characters[positions], return_inverse=True
        )
        parents, level_characters = np.divmod(level_keys, 1 << CHARACTER_BITS)
        states = vocabulary.step(states[:, parents], level_characters)
        scores = scores[:, parents]
        utf8_lengths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], level_characters, side="right"
        )
        fallback_scores = scores[0] + utf8_lengths * vocabulary.byte_score
        forward_scores = np.minimum(
            (scores + vocabulary.piece_scores[states]).min(axis=0), fallback_scores
        )
        states = np.vstack(
            [np.ones(len(level_keys), np.int32), states[: vocabulary.longest - 1]]
        )
        scores = np.vstack([forward_scores, scores[: vocabulary.longest - 1]])

        is_terminal = positions + 1 == bounds[active + 1]
        final_scores[active[is_terminal]] = forward_scores[nodes[is_terminal]]
        active = active[~is_terminal]
        positions = positions[~is_terminal] + 1
        nodes = nodes[~is_terminal]
    return final_scores


def _encode_score(log_probability: float) -> int:
    return round(-log_probability * COST_PER_NAT) << COUNT_BITS | 1

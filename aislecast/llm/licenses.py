"""Licence detection in documents using patience diff alignment.

Words that occur exactly once in both a text window and a template serve as anchors. The longest subsequence of anchors
in the same order on both sides is kept, and the gaps between them are aligned in the same way. *Coverage* is the
fraction of the template's words that were aligned. Matching ignores case and punctuation.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislecast.llm.arrays import split_batches
from aislecast.llm.corpus import doc_id, text_or_empty
from aislecast.llm.license_texts import STANDARD_TEMPLATES

# Alphanumeric tokens; a version number such as 2.0 counts as one word.
WORD = re.compile(r"\d+(?:\.\d+)+|\w+")
MIN_COVERAGE = 0.85

# A match may exceed its template's length by 50% or by this many words, whichever is greater.
WINDOW_SLACK_WORDS = 4

SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "matches": pa.list_(
            pa.struct(
                {
                    "license": pa.string(),
                    "coverage": pa.float64(),
                    "first_word": pa.int64(),
                    "last_word": pa.int64(),
                }
            )
        ),
    }
)


class Template(NamedTuple):
    license: str
    words: list[str]
    counts: Counter
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, its best match's ``license`` and ``coverage``, and all ``matches``, best first.

    ``templates`` holds ``(name, text)`` pairs. Each match has ``license, coverage, first_word, last_word``. Among
    overlapping matches, the one with the highest score (aligned words minus missing words) is kept, with ties broken
    by earliest position and then by smallest name.

    Texts with no match, including null or empty ones, get a null licence and coverage 0. Long texts are scanned in
    full. Every input row produces a result, even if its id is null or duplicated. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    tokenized = [
        (name, WORD.findall(template_text.lower())) for name, template_text in templates
    ]
    compiled = [
        Template(
            name, words, Counter(words), math.ceil(round(min_coverage * len(words), 9))
        )
        for name, words in tokenized
        if words
    ]
    vocabulary = {word for template in compiled for word in template.words}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = [
                _find_matches(WORD.findall(text.lower()), compiled, vocabulary)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch([batch["doc_id"], matches], schema=SCAN_SCHEMA)

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    best = F.get("matches", 0)
    return texts.mapInArrow(scan_partition, from_arrow_schema(SCAN_SCHEMA)).select(
        "doc_id",
        best["license"].alias("license"),
        F.coalesce(best["coverage"], F.lit(0.0)).alias("coverage"),
        "matches",
    )


def patience_align(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the aligned ``(text, template)`` position pairs, ascending in both positions."""
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        if text_lo == text_hi or tmpl_lo == tmpl_hi:
            continue
        text_pos, tmpl_pos = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, tmpl_lo, tmpl_hi)
        anchors = _longest_increasing_subsequence(
            [(i, tmpl_pos[word]) for word, i in text_pos.items() if word in tmpl_pos]
        )
        if not anchors and text[text_lo] == template[tmpl_lo]:
            anchors = [(text_lo, tmpl_lo)]
        elif not anchors and text[text_hi - 1] == template[tmpl_hi - 1]:
            anchors = [(text_hi - 1, tmpl_hi - 1)]
        if anchors:
            aligned += anchors
            bounds = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[i]: i for i in range(start, end) if counts[words[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_matches(
    words: list[str], templates: Sequence[Template], vocabulary: set[str]
) -> list[dict]:
    shared_words = vocabulary.intersection(words)
    candidates = set()
    for template in templates:
        if (
            sum(map(template.counts.get, shared_words.intersection(template.counts)))
            < template.needed
        ):
            continue
        for first, aligned in _find_alignments(words, template):
            score = 2 * len(aligned) - len(template.words)
            coverage = len(aligned) / len(template.words)
            candidates.add(
                (
                    -score,
                    first + aligned[0][0],
                    template.license,
                    first + aligned[-1][0],
                    coverage,
                )
            )
    matches, matched_positions = [], set()
    for _, first, name, last, coverage in sorted(candidates):
        if matched_positions.isdisjoint(range(first, last + 1)):
            matched_positions.update(range(first, last + 1))
            matches.append(
                {
                    "license": name,
                    "coverage": coverage,
                    "first_word": first,
                    "last_word": last,
                }
            )
    return matches


def _find_alignments(
    words: list[str], template: Template
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the start offset and alignment of each window that matches enough of the template's words.

    Alignment runs per window because few words are unique across a long document.
    """
    window_size = len(template.words) + max(
        len(template.words) // 2, WINDOW_SLACK_WORDS
    )
    hit_positions = [i for i, word in enumerate(words) if word in template.counts]
    for start, last_required in zip(
        hit_positions, hit_positions[template.needed - 1 :]
    ):
        if last_required - start < window_size:
            aligned = patience_align(words[start : start + window_size], template.words)
            if len(aligned) >= template.needed:
                yield start, aligned

"""Detect license text in documents and report the coverage and location of each match.

Templates and documents are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003).
An inverted index of template fingerprints gives each document's candidate templates and their
approximate positions. A banded word-level local alignment then verifies each candidate. The index
is as small as the templates, so it is shipped to the executors and no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegauge.llm.arrays import to_byte_buffer, lengths_to_offsets, map_slices
from tidegauge.llm.frames import text_or_empty
from tidegauge.llm.license_templates import TEMPLATES, LicenseTemplate

# Any shared run of KGRAM_SIZE + WINDOW - 1 letters and digits guarantees a shared fingerprint.
KGRAM_SIZE = 12
WINDOW = 6

# A template is a candidate if a document contains at least this fraction of its fingerprints.
MIN_FINGERPRINT_RATIO = 0.1

# Maximum distance, in words, between an alignment and the diagonals with matching fingerprints.
ALIGNMENT_BAND = 8

# Alignment score for a matching word, and the penalty for a substitution, insertion or deletion.
MATCH_SCORE, EDIT_COST = 2, 1

# At the end of a truncated license, shorter runs of matching words are treated as coincidental.
MIN_RUN_LENGTH = 4

_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_PREFILTER_SIZE = 1 << 20

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Lead bytes of UTF-8 punctuation and symbols, such as curly quotes, mapped to sequence lengths.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_MATCH_TYPE = pa.struct(
    [("license", pa.string()), ("coverage", pa.float64()), *_SPAN_FIELDS]
    + [("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
)
_MATCHES_SCHEMA = (
    "array<struct<license string, coverage double, start long, end long,"
    " spans array<struct<start long, end long>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its id and license ``matches``, ordered by position.

    Each match has the ``license``, the ``coverage`` (the fraction of template words matched in
    order), its ``start`` and ``end``, and the ``spans`` that match word for word. Offsets are
    zero-based character positions with exclusive ends. ASCII case, punctuation and line breaks are
    ignored. Overlapping matches are resolved by highest score, then highest coverage, then template
    order.

    A match must cover at least ``min_coverage`` of a template or of its ``opening`` prefix. The
    reported ``coverage`` is always relative to the full template, so a truncated license is
    detected with low coverage.

    Null or empty texts have no matches, and long texts are scanned in full. Null ids and duplicate
    rows get no special handling, other columns are ignored, and an empty input returns no rows.
    """
    index = _FingerprintIndex(templates, min_coverage)
    matches = map_slices(
        text_or_empty(text_col), lambda: index.scan, _MATCHES_SCHEMA, size=1 << 18
    )
    return docs.select(id_col, matches.alias("matches"))


class _TokenizedText(NamedTuple):
    """A text's words, their character spans, and their byte offsets with separators removed."""

    words: list[bytes]
    starts: np.ndarray
    ends: np.ndarray
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> _TokenizedText:
        normalized = _normalize_bytes(data)
        boundaries = np.flatnonzero(
            np.diff(normalized != 32, prepend=False, append=False)
        )
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)[boundaries]
        letter_bounds = lengths_to_offsets(boundaries[1::2] - boundaries[::2])
        return cls(
            normalized.tobytes().split(),
            char_offsets[::2],
            char_offsets[1::2],
            letter_bounds,
        )

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.letter_bounds, positions, "right") - 1


class _FingerprintIndex:
    """An inverted index from fingerprints to the patterns and word positions where they occur.

    Each template's full text and its ``opening`` prefix are indexed as separate patterns. The
    prefix is therefore detected even if the rest of the template would align with the next license
    in the document, as happens with disclaimers.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        patterns = [(t, t.text) for t in templates]
        patterns += [(t, t.opening) for t in templates if t.opening]
        self.templates = [t for t, _ in patterns]
        self.least_coverage = min_coverage
        self.words = []
        self.required = []
        self.sizes = []
        self.lengths = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        self.sieve = np.zeros(_PREFILTER_SIZE, bool)
        for pattern_id, (template, pattern) in enumerate(patterns):
            text, full_text, required, prefix = (
                _TokenizedText.of(np.frombuffer(s.encode(), np.uint8))
                for s in (pattern, *template[1:])
            )
            if full_text.words[: len(prefix.words)] != prefix.words:
                raise ValueError(
                    f"{template.opening!r} is not the start of its template"
                )
            fingerprints, positions = _winnow(b"".join(text.words))
            if not len(fingerprints):
                raise ValueError(
                    f"{pattern!r} is under {KGRAM_SIZE + WINDOW - 1} letters long"
                )
            for fingerprint, word_idx in zip(
                fingerprints.tolist(), text.word_at(positions).tolist()
            ):
                self.postings.setdefault(fingerprint, []).append((pattern_id, word_idx))
            self.sieve[fingerprints % _PREFILTER_SIZE] = True
            self.words.append(text.words)
            self.required.append(_join_phrase(required.words))
            self.sizes.append(len(set(fingerprints)))
            self.lengths.append(
                (len(full_text.words), len(prefix.words or full_text.words))
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        data, offsets = to_byte_buffer(texts)
        normalized = _normalize_bytes(data).tobytes()
        compact_texts = [
            normalized[start:end].replace(b" ", b"")
            for start, end in zip(offsets, offsets[1:])
        ]
        compact_offsets = lengths_to_offsets([len(text) for text in compact_texts])
        fingerprints, positions = _winnow(b"".join(compact_texts))
        passes_prefilter = self.sieve[fingerprints % _PREFILTER_SIZE]
        fingerprints = fingerprints[passes_prefilter]
        positions = positions[passes_prefilter]
        doc_indices = np.searchsorted(compact_offsets, positions, "right") - 1
        hits = defaultdict(list)
        for doc_idx, fingerprint, position in zip(
            doc_indices, fingerprints.tolist(), positions
        ):
            if fingerprint in self.postings:
                hits[doc_idx].append((fingerprint, position - compact_offsets[doc_idx]))
        matches: list[list[tuple]] = [[] for _ in compact_texts]
        for doc_idx, doc_hits in hits.items():
            text = _TokenizedText.of(data[offsets[doc_idx] : offsets[doc_idx + 1]])
            matches[doc_idx] = self._best(text, self._alignments(text, doc_hits))
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _alignments(
        self, text: _TokenizedText, hits: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Align each candidate template at the positions where its fingerprints match."""
        fingerprints = defaultdict(set)
        diagonals = defaultdict(set)
        for (fingerprint, _), word_idx in zip(
            hits, text.word_at([pos for _, pos in hits]).tolist()
        ):
            for pattern_id, pattern_word_idx in self.postings[fingerprint]:
                fingerprints[pattern_id].add(fingerprint)
                diagonals[pattern_id].add(word_idx - pattern_word_idx)
        full_text = _join_phrase(text.words)
        for pattern_id, shared in fingerprints.items():
            words = self.words[pattern_id]
            required = self.required[pattern_id]
            if (
                len(shared) < MIN_FINGERPRINT_RATIO * self.sizes[pattern_id]
                or required not in full_text
            ):
                continue
            (template_len, prefix_len), sorted_diagonals = self.lengths[
                pattern_id
            ], sorted(diagonals[pattern_id])
            for score, pairs in self._occurrences(
                words, prefix_len, text.words, sorted_diagonals
            ):
                if required in _join_phrase(text.words[pairs[0][1] : pairs[-1][1] + 1]):
                    yield score, len(pairs) / template_len, pattern_id, pairs

    def _occurrences(
        self,
        template: list[bytes],
        prefix_len: int,
        text: list[bytes],
        diagonals: list[int],
    ) -> Iterator[tuple]:
        """Yield alignments with sufficient coverage from bands around groups of nearby diagonals.

        Meeting the coverage threshold on the first ``prefix_len`` words is enough. A diagonal half
        that many words away may already belong to the next occurrence.
        """
        half_len = len(template) // 2
        groups = np.split(diagonals, np.flatnonzero(np.diff(diagonals) > half_len) + 1)
        bands = [
            range(
                g[0] - min(ALIGNMENT_BAND, half_len),
                g[-1] + min(ALIGNMENT_BAND, half_len) + 1,
            )
            for g in groups
        ]
        while bands:
            band = bands.pop()
            score, pairs = align(template, text, band)
            if len(pairs) < self.least_coverage * len(template):
                if (
                    sum(word_idx < prefix_len for word_idx, _ in pairs)
                    < self.least_coverage * prefix_len
                ):
                    continue
                score, pairs = _trim_alignment(pairs, prefix_len)
            if pairs:
                yield score, pairs
                diagonal = pairs[0][1] - pairs[0][0]
                min_gap = prefix_len // 2
                bands += [
                    range(band.start, diagonal - min_gap),
                    range(diagonal + min_gap + 1, band.stop),
                ]

    def _best(self, text: _TokenizedText, alignments: Iterator[tuple]) -> list[tuple]:
        """Greedily select the best non-overlapping alignments and convert them to matches."""
        is_covered = np.zeros(len(text.words), bool)
        matches = []
        for _, coverage, pattern_id, pairs in sorted(
            alignments, key=lambda a: (-a[0], -a[1], a[2])
        ):
            pairs = np.array(pairs)
            word_range = slice(pairs[0, 1], pairs[-1, 1] + 1)
            if not is_covered[word_range].any():
                is_covered[word_range] = True
                split_points = (
                    np.flatnonzero(np.diff(pairs, axis=0).max(axis=1) > 1) + 1
                )
                runs = np.split(pairs[:, 1], split_points)
                spans = [
                    (int(text.starts[run[0]]), int(text.ends[run[-1]])) for run in runs
                ]
                license_id = self.templates[pattern_id].license
                matches.append((license_id, coverage, spans[0][0], spans[-1][1], spans))
        return sorted(matches, key=lambda match: match[2])


def align(
    template: Sequence[bytes], text: Sequence[bytes], diagonals: range
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matching word index pairs of the best banded Smith-Waterman alignment.

    The band contains the pairs for which the text index minus the template index is in
    ``diagonals``.
    """
    scores: dict[tuple[int, int], int] = {}

    def score_moves(i: int, j: int) -> list[tuple[int, tuple[int, int]]]:
        diagonal_score = MATCH_SCORE if template[i] == text[j] else -EDIT_COST
        moves = (
            (diagonal_score, (i - 1, j - 1)),
            (-EDIT_COST, (i - 1, j)),
            (-EDIT_COST, (i, j - 1)),
        )
        return [(scores.get(cell, 0) + delta, cell) for delta, cell in moves]

    for i in range(len(template)):
        for j in range(max(0, i + diagonals.start), min(len(text), i + diagonals.stop)):
            if (score := max(score_moves(i, j))[0]) > 0:
                scores[i, j] = score
    cell = max(scores, key=scores.get, default=None)
    best_score, pairs = scores.get(cell, 0), []
    while cell in scores:
        predecessors = score_moves(*cell)
        if template[cell[0]] == text[cell[1]]:
            pairs.append(cell)
            cell = predecessors[0][1]
        else:
            cell = max(predecessors)[1]
    return best_score, pairs[::-1]


def _trim_alignment(
    pairs: list[tuple[int, int]], prefix_len: int
) -> tuple[int, list[tuple[int, int]]]:
    """Truncate an alignment after the prefix, or the last long run beyond it, and rescore it."""
    suffix_pairs = [pair for pair in pairs if pair[0] >= prefix_len]
    run_endpoints = zip(suffix_pairs, suffix_pairs[MIN_RUN_LENGTH - 1 :])
    last_idx = max(
        [
            prefix_len - 1,
            *(
                k
                for (i, j), (k, m) in run_endpoints
                if k - i == m - j == MIN_RUN_LENGTH - 1
            ),
        ]
    )
    trimmed = [pair for pair in pairs if pair[0] <= last_idx]
    num_edits = sum(
        max(k - i, m - j) - 1 for (i, j), (k, m) in zip(trimmed, trimmed[1:])
    )
    return MATCH_SCORE * len(trimmed) - EDIT_COST * num_edits, trimmed


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 bytes and replace word separators with spaces."""
    normalized = np.frombuffer(
        bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8
    )
    for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
        normalized.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            32,
            mode="clip",
        )
    return normalized


def _winnow(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start offsets of the k-grams with the minimum hash in some window."""
    num_kgrams = len(data) - KGRAM_SIZE + 1
    if num_kgrams < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    head, tail = (
        np.ndarray(num_kgrams, "<u8", data, start, 1) for start in (0, KGRAM_SIZE - 8)
    )
    hashes = head * _HASH_MULTIPLIERS[0] + tail * _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 32
    num_windows = num_kgrams - WINDOW + 1
    window_mins = hashes[:num_windows].copy()
    for i in range(1, WINDOW):
        np.minimum(window_mins, hashes[i : i + num_windows], out=window_mins)
    is_selected = np.zeros(num_kgrams, bool)
    for i in range(WINDOW):
        is_selected[i : i + num_windows] |= hashes[i : i + num_windows] == window_mins
    positions = np.flatnonzero(is_selected)
    return hashes[positions], positions


def _join_phrase(words: Sequence[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])

"""Fuzzy-match a block of items against one text, each within its maximum edit distance.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so at least one piece must match
exactly. An Aho-Corasick automaton finds all exact piece matches, and only the surrounding words are
verified, using Myers' bit-parallel edit distance ("A fast bit-vector algorithm for approximate
string matching based on dynamic programming", 1999).
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick

# Hiragana, katakana and the CJK ideographs.
_UNSPACED_SCRIPTS = "ぁ-ヺ㐀-鿿"
_WORD = re.compile(rf"[^\W_{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]")


@dataclass(frozen=True)
class MatchTolerance:
    """The maximum error rate and minimum item length for a match."""

    error_percent: int
    min_item_words: int

    def __post_init__(self):
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")

    def budget(self, n_words: int) -> int:
        """Return the maximum edit distance for an item of ``n_words`` words."""
        return n_words * self.error_percent // 100

    def pieces(self, n_words: int) -> list[tuple[int, int]]:
        """Return each piece's ``(start, end)`` offsets, or ``[]`` if the item is too short."""
        if n_words < max(self.min_item_words, 1):
            return []
        n_pieces = self.budget(n_words) + 1
        return list(pairwise(n_words * i // n_pieces for i in range(n_pieces + 1)))


def tokenize_words(text: bytes) -> list[str]:
    """Split text into case-folded alphanumeric tokens, one per character for unspaced scripts."""
    return _WORD.findall(text.decode(errors="replace").casefold())


def find_closest_span(pattern: Sequence[str], words: Sequence[str]) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``words`` closest to ``pattern``.

    Ties go to the earliest end. Each column of the distance matrix is stored as two bit vectors
    that mark the positive and negative deltas between consecutive rows.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for index, word in enumerate(pattern):
        match_masks[word] |= 1 << index
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort and merge overlapping or adjacent spans, so that no word is scanned twice."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append([max(start, 0), end])
        merged[-1][1] = max(merged[-1][1], end)
    return merged


class PieceIndex:
    """An Aho-Corasick index over the pieces of one block of ``(key, text)`` items."""

    def __init__(
        self, items: Iterable[tuple[object, bytes]], tolerance: MatchTolerance
    ):
        self.items = []
        postings_by_piece = defaultdict(list)
        for key, text in items:
            words = tokenize_words(text)
            for start, end in tolerance.pieces(len(words)):
                postings_by_piece[f" {' '.join(words[start:end])} "].append(
                    (len(self.items), end)
                )
            self.items.append((key, words, tolerance.budget(len(words))))
        self.automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self.automaton.add_word(piece, postings)
        self.automaton.make_automaton()

    def matches(self, words: list[str]) -> Iterator[tuple[object, int, int, int]]:
        """Yield ``(key, distance, item length, end offset)`` for each item's first best match."""
        for item_index, starts in self._likely_starts(words).items():
            key, pattern, max_edits = self.items[item_index]
            candidates = []
            for start, end in merge_spans(
                (offset - max_edits, offset + len(pattern) + max_edits)
                for offset in starts
            ):
                distance, relative_end = find_closest_span(pattern, words[start:end])
                candidates.append((distance, start + relative_end))
            distance, end = min(candidates)
            if distance <= max_edits:
                yield key, distance, len(pattern), end

    def _likely_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Map each item to the start offsets implied by its piece matches, assuming no edits."""
        padded_text = f" {' '.join(words)} "
        starts, n_words, prev_end = defaultdict(set), 0, 0
        for end, postings in (
            self.automaton.iter(padded_text) if len(self.automaton) else ()
        ):
            n_words = n_words + padded_text.count(" ", prev_end, end)
            prev_end = end
            for item_index, piece_end in postings:
                starts[item_index].add(n_words - piece_end)
        return starts

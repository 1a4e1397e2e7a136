"""Approximate multi-pattern matching of word sequences, with an edit budget per pattern.

If a pattern occurs with at most k edits and is split into k + 1 pieces, at least one piece occurs
unchanged (the pigeonhole principle). An exact search for all pieces therefore finds every candidate
position, and the edit distance is computed only at those positions.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick

# Kana and Han characters. These scripts have no spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(f"[^\\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")


def split_normalized_words(text: str) -> list[str]:
    """Split text into NFKC-normalized, case-folded words, dropping punctuation and whitespace."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def find_closest_passage(
    pattern: Sequence[str], text: Iterable[str]
) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any passage, and the first such passage's end.

    Uses the bit-parallel algorithm of Myers (1999), which stores one column of the distance matrix
    as bit vectors of its positive and negative deltas.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


class PieceIndex:
    """An Aho-Corasick index of pattern pieces. Each edit budget must be below its pattern's length."""

    def __init__(self, patterns: Iterable[tuple[list[str], int]]):
        self._patterns = list(patterns)
        postings_by_piece = defaultdict(list)
        for pattern_index, (words, max_edits) in enumerate(self._patterns):
            boundaries = (
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                postings_by_piece[_join_and_pad(words[start:end])].append(
                    (pattern_index, end)
                )
        self._pieces = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._pieces.add_word(piece, postings)
        self._pieces.make_automaton()

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the index, minimum distance and end offset of each pattern found within budget."""
        for pattern_index, starts in self._suspected_starts(words).items():
            pattern, max_edits = self._patterns[pattern_index]
            candidates = []
            for window_start, window_end in _merge_windows(
                starts, max_edits, len(pattern) + max_edits
            ):
                distance, end = find_closest_passage(
                    pattern, words[window_start:window_end]
                )
                candidates.append((distance, window_start + end))
            if min(candidates)[0] <= max_edits:
                yield pattern_index, *min(candidates)

    def _suspected_starts(self, words: list[str]) -> dict[int, set[int]]:
        starts = defaultdict(set)
        text = _join_and_pad(words)
        char_offset = 0
        word_offset = 0
        for match_end, postings in self._pieces.iter(text) if self._patterns else ():
            word_offset += text.count(" ", char_offset, match_end)
            char_offset = match_end
            for pattern_index, piece_end in postings:
                starts[pattern_index].add(word_offset - piece_end)
        return starts


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(starts: set[int], before: int, after: int) -> list[list[int]]:
    windows: list[list[int]] = []
    for start in sorted(starts):
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([max(start - before, 0), start + after])
    return windows

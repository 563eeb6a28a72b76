"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile is a run of tokens common to a pattern and a text. Tiles are selected longest first and never
overlap in either sequence, so the parts of a passage are matched even if they have been reordered.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordersieve.llm import arrays
from ordersieve.llm.words import KarpRabin

# Sentinel for tokens omitted from an excerpt, so that no tile spans the gap.
_GAP_TOKEN = np.uint64(2**64 - 1)


class Tile(NamedTuple):
    """A matching run of tokens, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """The tokens of a pattern or text, with a mask of those not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._fingerprints = KarpRabin(tokens)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and fingerprints of all windows of `width` uncovered tokens."""
        free_prefix_sums = arrays.lengths_to_offsets(self.free)
        starts = np.flatnonzero(
            free_prefix_sums[width:] - free_prefix_sums[:-width] == width
        )
        return starts, self._fingerprints.of(starts, width)


def _find_uncovered_matches(
    pattern: _TokenSequence, text: _TokenSequence, shift: int, width: int
) -> Iterator[tuple]:
    """Yield maximal uncovered matches of at least `width` tokens, with the pattern at `shift`.

    Each match is `(-length, pattern_start, text_start)`, so a min-heap pops the longest first and
    breaks ties by the earliest start.
    """
    low = max(0, -shift)
    high = min(len(pattern.tokens), len(text.tokens) - shift)
    pattern_span = slice(low, high)
    text_span = slice(low + shift, high + shift)
    is_match = (
        (pattern.tokens[pattern_span] == text.tokens[text_span])
        & pattern.free[pattern_span]
        & text.free[text_span]
    )
    match_bounds = np.flatnonzero(np.diff(is_match, prepend=False, append=False)) + low
    for start, end in match_bounds.reshape(-1, 2).tolist():
        if end - start >= width:
            yield start - end, start, start + shift


def _scan(pattern: _TokenSequence, text: _TokenSequence, width: int) -> list[tuple]:
    """Return all maximal uncovered matches of at least `width` tokens, located by fingerprint."""
    pattern_starts, pattern_fingerprints = pattern.free_windows(width)
    if not len(pattern_fingerprints):
        return []
    text_starts, text_fingerprints = text.free_windows(width)
    hits = np.isin(text_fingerprints, pattern_fingerprints)
    text_starts = text_starts[hits]
    text_fingerprints = text_fingerprints[hits]
    shifts = set()
    for pattern_start, fingerprint in zip(
        pattern_starts, pattern_fingerprints, strict=True
    ):
        shifts.update(
            (text_starts[text_fingerprints == fingerprint] - pattern_start).tolist()
        )
    return [
        match
        for shift in shifts
        for match in _find_uncovered_matches(pattern, text, shift, width)
    ]


def greedy_string_tiling(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Return tiles of at least `min_length` tokens, longest first, then by position in the pattern.

    Tokens are unsigned 64-bit integers. The window starts at the pattern length and is halved on
    each pass, so short matches are only searched for among tokens that longer ones left uncovered.
    """
    pattern = _TokenSequence(pattern_tokens)
    text = _TokenSequence(text_tokens)
    tiles = []
    width = max(len(pattern_tokens), min_length)
    while True:
        matches = _scan(pattern, text, width)
        heapq.heapify(matches)
        while matches and np.count_nonzero(pattern.free) >= width:
            neg_length, pattern_start, text_start = heapq.heappop(matches)
            pattern_span = slice(pattern_start, pattern_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            if pattern.free[pattern_span].all() and text.free[text_span].all():
                pattern.free[pattern_span] = text.free[text_span] = False
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                continue
            for submatch in _find_uncovered_matches(
                pattern, text, text_start - pattern_start, width
            ):
                if pattern_span.start <= submatch[1] < pattern_span.stop:
                    heapq.heappush(matches, submatch)
        if width == min_length:
            return tiles
        width = max(width // 2, min_length)


class IndexedText:
    """A text indexed for tiling many patterns, each at a cost that scales only with the overlap."""

    def __init__(self, tokens: np.ndarray, min_length: int):
        self._tokens, self._width = tokens, min_length
        seeds = self._seeds_of(tokens)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, pattern_tokens: np.ndarray) -> list[Tile]:
        """Return the full text's `greedy_string_tiling`, scanning only spans with shared seeds."""
        pattern_seeds = np.unique(self._seeds_of(pattern_tokens))
        low, high = (
            np.searchsorted(self._seeds, pattern_seeds, side)
            for side in ("left", "right")
        )
        starts = self._starts[arrays.concat_ranges(low, high - low)]
        positions = np.unique(starts[:, None] + np.arange(self._width))
        gaps = 1 + np.flatnonzero(np.diff(positions) > 1)
        excerpt, positions = np.insert(
            self._tokens[positions], gaps, _GAP_TOKEN
        ), np.insert(positions, gaps, -1)
        excerpt_tiles = greedy_string_tiling(pattern_tokens, excerpt, self._width)
        return [
            tile._replace(text_start=int(positions[tile.text_start]))
            for tile in excerpt_tiles
        ]

    def _seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        return KarpRabin(tokens).of(
            np.arange(len(tokens) - self._width + 1), self._width
        )

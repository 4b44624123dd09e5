"""Recompression of word sequences (Jeż), tracking the context that each symbol depends on.

Phases alternate between replacing runs of one symbol and replacing pairs of a "left" and a "right"
symbol with new symbols. A symbol's id is a hash of its parts and its side is a hash of its id, so
all tasks assign the same ids without a shared dictionary. Equal substrings may be parsed
differently at their boundaries, but a symbol whose context lies inside one occurrence is produced
in every occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from starload.llm.batches import find_run_bounds
from starload.llm.words import combine_hashes, mix_hash

_GRADE_BITS = 6


@dataclass(frozen=True)
class Symbols:
    """One level of the parse.

    ``names`` holds the symbol ids. Each symbol depends only on its context, the word range
    ``[low, high)``. ``settings`` holds a hash of each symbol together with the neighbours that
    the phases inspected.
    """

    level: int
    names: np.ndarray
    settings: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def with_runs_named(self) -> "Symbols":
        bounds = find_run_bounds(self.names)
        # Drop the first and last runs, which may continue beyond the ends of the sequence.
        starts, ends = bounds[1:-2], bounds[2:-1]
        return self._next(
            combine_hashes(self.names[starts], ends - starts), starts - 1, ends
        )

    def with_pairs_named(self) -> "Symbols":
        is_left = mix_hash(self.names, self.level) >> 63 == 1
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
        # A left symbol's context includes the next symbol, and a right symbol's the previous one.
        last = starts + is_left[starts]
        in_bounds = slice(*np.searchsorted(last, [1, len(is_left)]))
        starts, last = starts[in_bounds], last[in_bounds]
        symbol_ids = self.names[starts]
        pair_idx = np.flatnonzero(is_pair_start[starts])
        symbol_ids[pair_idx] = combine_hashes(
            symbol_ids[pair_idx], self.names[starts[pair_idx] + 1], seed=1
        )
        return self._next(symbol_ids, last - 1, last)

    def _next(
        self, symbol_ids: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> "Symbols":
        context_hashes = combine_hashes(
            self.settings[first], symbol_ids, self.settings[last]
        )
        return Symbols(
            self.level + 1, symbol_ids, context_hashes, self.low[first], self.high[last]
        )


def recompress(words: np.ndarray, max_context_words: int) -> Iterator[Symbols]:
    """Yield parse levels while at least one symbol's context fits in ``max_context_words``."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(0, words, words, positions, positions + 1)
    for level in count():
        if not (symbols.high - symbols.low <= max_context_words).any():
            return
        yield symbols
        symbols = symbols.with_pairs_named() if level % 2 else symbols.with_runs_named()


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return an anchor for the window starting at each word.

    An anchor is a high-level symbol that depends only on words in the window, so equal windows
    have equal anchors. The preferred context is just over half a window: long enough to be rare
    in other texts, yet short enough to be shared by several neighbouring windows.
    """
    starts_by_level = []
    widths_by_level = []
    hashes_by_level = []
    for symbols in recompress(words, window):
        width = symbols.high - symbols.low
        eligible_idx = np.flatnonzero(width <= window)
        starts_by_level.append(symbols.low[eligible_idx])
        widths_by_level.append(width[eligible_idx])
        hashes_by_level.append(symbols.settings[eligible_idx] >> _GRADE_BITS)

    anchors = np.zeros(len(words), np.uint64)
    ideal_width = window // 2 + 1
    for width in range(1, window + 1):
        priority = width if width < ideal_width else window + ideal_width - width
        priority_bits = np.uint64(
            (priority << _GRADE_BITS) // (window + 1) << 64 - _GRADE_BITS
        )
        anchors[:-1] = np.maximum(anchors[:-1], anchors[1:])
        for starts, widths, hashes in zip(
            starts_by_level, widths_by_level, hashes_by_level
        ):
            match_idx = np.flatnonzero(widths == width)
            np.maximum.at(anchors, starts[match_idx], hashes[match_idx] | priority_bits)
    return anchors

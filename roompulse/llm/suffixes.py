"""Task-local repeat detection: split texts into segments and scan suffix arrays built over small groups of them.

A *window* is a substring of the minimum repeat length. Its *seed* is the substring with the smallest hash among
those starting at its first ``seeds_per_window`` positions (a minimizer; Roberts et al., 2004). A *segment* is a
maximal run of consecutive windows that share the same seed occurrence. Equal windows have equal seeds, so a string
within one segment can only recur in segments with the same seed, and each seed can be searched independently.

Whole-word repeats are found the same way, using *word pairs* instead of bytes as symbols. A pair is two adjacent
words and the whitespace between them. Two passages of n words are equal if their n - 1 pairs are equal.

Segments that share a seed can be partitioned further around one of them, the *pivot*. Each window either occurs in
the pivot or, reading outwards from the seed, diverges from it. Equal windows diverge at the same offset and symbol.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

Symbols = bytes | list[bytes]

_WINDOWS_PER_BLOCK = 1 << 15
# Odd multiplier for the rolling hash: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
# Sentinel for a suffix with no preceding symbol, or an interval whose suffixes do not all share the same one.
_LEFT_DIVERSE = -1
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


class Segment(NamedTuple):
    """A distinct segment with its symbols, seed offset and occurrence count in the corpus."""

    data: Symbols
    anchor: int
    weight: int


class Repeat(NamedTuple):
    """A repeated string with its corpus occurrence count and some or all of its ``(segment, start)`` positions."""

    data: Symbols
    n_occurrences: int
    places: list[tuple[int, int]]


class AlignedSegment(NamedTuple):
    """A segment's symbols, their start and end byte offsets, and the index of the seed's first symbol."""

    data: Symbols
    starts: Sequence[int]
    ends: Sequence[int]
    anchor: int


class TextSegmenter:
    """Splits texts into segments of at most ``seeds_per_window`` windows, each ``window_size`` symbols long."""

    def __init__(self, window_size: int, seeds_per_window: int):
        self._window = window_size
        self._reach = seeds_per_window
        self._seed_length = window_size - seeds_per_window + 1
        size = _WINDOWS_PER_BLOCK + window_size
        self._powers = np.cumprod(np.full(size, _HASH_BASE, dtype=np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_bits = np.uint64((1 << size.bit_length()) - 1)

    def cut(self, text: Symbols) -> tuple[np.ndarray, ...]:
        """Return each segment's start, end, seed offset and seed hash. ``text`` must span at least one window."""
        data = _encode_symbols(text)
        n_windows = len(text) - self._window + 1
        blocks = [
            self._cut_block(data, offset)
            for offset in range(0, n_windows, _WINDOWS_PER_BLOCK)
        ]
        starts, anchors, seeds = map(np.concatenate, zip(*blocks))
        run_starts = _find_run_starts(anchors)
        ends = np.concatenate([starts[run_starts[1:]], [n_windows]]) + self._window - 1
        return (
            starts[run_starts],
            ends,
            anchors[run_starts],
            seeds[run_starts].view(np.int64),
        )

    def cut_thinly(self, text: Symbols) -> tuple[np.ndarray, ...]:
        """Like ``cut``, but prune each run of identical segments to its first, its last and enough to cover the rest.

        Text with a short period would otherwise produce a duplicate segment for every period.
        """
        starts, ends, _, seeds = segments = self.cut(text)
        same_seed = np.flatnonzero(seeds[1:] == seeds[:-1])
        if len(same_seed) == 0:
            return segments
        bounds = zip(
            starts[same_seed].data,
            ends[same_seed].data,
            starts[same_seed + 1].data,
            ends[same_seed + 1].data,
        )
        equals_next = np.zeros(len(starts) - 1, dtype=bool)
        equals_next[same_seed] = [
            text[start:end] == text[next_start:next_end]
            for start, end, next_start, next_end in bounds
        ]
        is_close = np.diff(starts[:-1] // self._seed_length) == 0
        redundant = 1 + np.flatnonzero(equals_next[:-1] & equals_next[1:] & is_close)
        return tuple(np.delete(values, redundant) for values in segments)

    def cut_at_words(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Like ``cut_thinly``, but over word pairs and for text of any length. Offsets are still in bytes."""
        pairs = _extract_word_pairs(text)
        if len(pairs.data) < self._window:
            return (np.empty(0, dtype=np.int64),) * 4
        starts, ends, anchors, seeds = self.cut_thinly(pairs.data)
        return pairs.starts[starts], pairs.ends[ends - 1], pairs.starts[anchors], seeds

    def _cut_block(self, data: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        block = data[offset : offset + _WINDOWS_PER_BLOCK + self._window - 1]
        prefix_sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[self._seed_length :] - prefix_sums[: -self._seed_length]
        hashes *= self._inverses[: len(hashes)]
        # Pack the position into the low bits so each minimum carries its offset and ties go to the leftmost.
        minima = hashes & ~self._position_bits | self._positions[: len(hashes)]
        covered = 1
        while step := min(covered, self._reach - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = _find_run_starts(minima)
        anchors = (minima[starts] & self._position_bits).view(np.int64)
        return starts + offset, anchors + offset, hashes[anchors]


def maximal_repeats(
    stretches: Sequence[Segment], min_length: int, nested: bool
) -> Iterator[Repeat]:
    """Yield the repeats in same-seed segments that cannot be extended either way without losing an occurrence.

    These are the left-diverse intervals of the longest common prefix (LCP) interval tree (Abouelhoda, Kurtz and
    Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004). Unless ``nested`` is set, occurrences
    contained in a longer repeat are counted but their positions are omitted.
    """
    suffixes = _build_suffix_array(stretches, min_length)
    lcp = [
        0,
        *(_common_prefix_length(a.data, b.data) for a, b in pairwise(suffixes)),
        0,
    ]
    left_symbols = [
        stretches[s.stretch].data[s.start - 1] if s.start else _LEFT_DIVERSE
        for s in suffixes
    ]
    intervals = [
        interval
        for interval in _left_diverse_intervals(lcp, left_symbols)
        if interval[0] >= min_length
    ]
    interval_ranks = (
        [range(first, end) for _, first, end in intervals]
        if nested
        else _find_outermost_ranks(suffixes, intervals)
    )
    cum_weights = [0, *accumulate(suffix.weight for suffix in suffixes)]
    for (length, first, end), ranks in zip(intervals, interval_ranks):
        if ranks:
            positions = {
                (suffixes[rank].stretch, suffixes[rank].start) for rank in ranks
            }
            yield Repeat(
                suffixes[first].data[:length],
                cum_weights[end] - cum_weights[first],
                list(positions),
            )


def maximal_word_repeats(
    stretches: Sequence[Segment], min_pairs: int
) -> Iterator[Repeat]:
    """Yield the outermost whole-word ``maximal_repeats`` in segments from ``cut_at_words``, with byte offsets."""
    pairs = [_extract_word_pairs(segment.data) for segment in stretches]
    pair_segments = [
        Segment(
            segment_pairs.data,
            int(segment_pairs.starts.searchsorted(segment.anchor)),
            segment.weight,
        )
        for segment_pairs, segment in zip(pairs, stretches)
    ]
    for data, n_occurrences, positions in maximal_repeats(
        pair_segments, min_pairs, False
    ):
        source, first = positions[0]
        passage = stretches[source].data[
            pairs[source].starts[first] : pairs[source].ends[first + len(data) - 1]
        ]
        yield Repeat(
            passage,
            n_occurrences,
            [(index, int(pairs[index].starts[start])) for index, start in positions],
        )


def aligned_bytes(data: bytes, anchor: int) -> AlignedSegment:
    """Prepare a segment from ``cut`` or ``cut_thinly`` for comparison with others that share its seed."""
    return AlignedSegment(data, range(len(data)), range(1, len(data) + 1), anchor)


def aligned_pairs(data: bytes, anchor: int) -> AlignedSegment:
    """Like ``aligned_bytes``, for a segment from ``cut_at_words``."""
    pairs, starts, ends = _extract_word_pairs(data)
    return AlignedSegment(
        pairs, starts.tolist(), ends.tolist(), bisect_left(starts, anchor)
    )


def select_pivot(stretches: Sequence[AlignedSegment]) -> int:
    """Return the index of the segment that best matches the rest of a small same-seed group; shortest on a tie."""
    match_lengths = [0] * len(stretches)
    for i, j in combinations(range(len(stretches)), 2):
        start, end = _find_matching_span(stretches[i], stretches[j])
        match_lengths[i] += end - start
        match_lengths[j] += end - start
    return max(
        range(len(stretches)),
        key=lambda index: (match_lengths[index], -stretches[index].ends[-1]),
    )


def split_by_pivot(
    segment: AlignedSegment, pivot: AlignedSegment, window_size: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Partition a segment's windows into at most three ``(start, end, branch)`` byte ranges.

    The ranges hold the windows that diverge before the seed, those shared with the pivot, and those that only
    diverge later. ``branch`` encodes the offset and symbol of the mismatch, and is None for shared windows.
    """
    data, starts, ends, anchor = segment
    match_start, match_end = _find_matching_span(segment, pivot)

    def branch_key(position: int) -> bytes:
        return b"%d %r" % (position - anchor, data[position])

    if match_start > 0:
        yield starts[0], ends[
            min(match_start - 1 + window_size, len(data)) - 1
        ], branch_key(match_start - 1)
    if match_end - match_start >= window_size:
        yield starts[match_start], ends[match_end - 1], None
    if (
        tail_start := max(match_start, match_end - window_size + 1)
    ) + window_size <= len(data):
        yield starts[tail_start], ends[-1], branch_key(match_end)


def _find_matching_span(
    segment: AlignedSegment, other: AlignedSegment
) -> tuple[int, int]:
    """Return the ``(start, end)`` span of ``segment`` that matches ``other`` when their seeds are aligned."""
    left_length = _common_prefix_length(
        *sorted(s.data[: s.anchor][::-1] for s in (segment, other))
    )
    right_length = _common_prefix_length(
        *sorted(s.data[s.anchor :] for s in (segment, other))
    )
    return segment.anchor - left_length, segment.anchor + right_length


class _WordPairs(NamedTuple):
    data: list[bytes]
    starts: np.ndarray
    ends: np.ndarray


def _extract_word_pairs(text: bytes) -> _WordPairs:
    """Return adjacent word pairs with their start and end byte offsets. Words are split on ASCII whitespace."""
    boundaries = (
        _find_run_starts(_IS_SPACE[_encode_symbols(b" " + text + b" ")])[1:] - 1
    )
    starts, ends = boundaries[:-2:2], boundaries[3::2]
    return _WordPairs(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        starts,
        ends,
    )


def _encode_symbols(text: Symbols) -> np.ndarray:
    """Return an array of byte values or word-pair hashes."""
    if isinstance(text, bytes):
        return np.frombuffer(text, dtype=np.uint8)
    return np.fromiter(map(xxh3_64_intdigest, text), dtype=np.uint64, count=len(text))


class _Suffix(NamedTuple):
    data: Symbols
    stretch: int
    start: int
    weight: int


def _build_suffix_array(stretches: Sequence[Segment], min_length: int) -> list[_Suffix]:
    """Return the suffixes that can start a maximal repeat, in sorted order.

    All occurrences of a repeat start the same distance before their seeds, where two segments diverge or one
    ends. A segment with duplicates gets two entries: one for itself and one weighted by its duplicate count.
    """
    entries = [
        (index, weight)
        for index, s in enumerate(stretches)
        for weight in (1, s.weight - 1)
        if weight
    ]
    reversed_prefixes = sorted(
        stretches[index].data[: stretches[index].anchor][::-1] for index, _ in entries
    )
    distances = {_common_prefix_length(a, b) for a, b in pairwise(reversed_prefixes)}
    suffixes = []
    for index, weight in entries:
        data, anchor, _ = stretches[index]
        starts = [
            anchor - distance
            for distance in distances
            if 0 <= anchor - distance <= len(data) - min_length
        ]
        suffixes += [_Suffix(data[start:], index, start, weight) for start in starts]
    return sorted(suffixes)


def _left_diverse_intervals(
    lcp: list[int], left_symbols: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding left-diverse intervals as ``(length, first rank, end rank)``.

    ``lcp[r]`` is the LCP length of suffixes ``r - 1`` and ``r``; ``left_symbols[r]`` is the symbol before suffix ``r``.
    """
    stack = [[0, 0, _LEFT_DIVERSE]]
    for rank, left in enumerate(left_symbols):
        first, depth = rank, lcp[rank + 1]
        while depth < stack[-1][0]:
            length, first, interval_left = stack.pop()
            left = left if left == interval_left else _LEFT_DIVERSE
            if left == _LEFT_DIVERSE:
                yield length, first, rank + 1
        if depth > stack[-1][0]:
            stack.append([depth, first, left])
        elif left != stack[-1][2]:
            stack[-1][2] = _LEFT_DIVERSE


def _find_outermost_ranks(
    suffixes: list[_Suffix], intervals: list[tuple[int, int, int]]
) -> list[list[int]]:
    """For each interval, return the suffix ranks where its repeat is not contained in a longer one."""
    deepest: list[int | None] = [None] * len(suffixes)
    for index in reversed(range(len(intervals))):
        _, first, end = intervals[index]
        deepest[first:end] = [index] * (end - first)
    interval_ranks: list[list[int]] = [[] for _ in intervals]
    max_end = (-1, 0)
    for segment, start, rank in sorted(
        (suffix.stretch, suffix.start, rank) for rank, suffix in enumerate(suffixes)
    ):
        if (
            deepest[rank] is not None
            and (end := (segment, start + intervals[deepest[rank]][0])) > max_end
        ):
            interval_ranks[deepest[rank]].append(rank)
            max_end = end
    return interval_ranks


def _common_prefix_length(a: Symbols, b: Symbols) -> int:
    """Return the length of the common prefix in symbols. Requires ``a <= b``."""
    if isinstance(a, list):
        return next((index for index, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if b.startswith(a):
        return len(a)
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]

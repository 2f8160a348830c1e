"""Suffix arrays by two-stage sorting (Itoh and Tanaka, 1999), and their LCP arrays.

Only *S-type* suffixes, which sort before the suffix at the next position, are sorted directly. The
remaining *L-type* suffixes are placed by induced sorting: in a left-to-right scan, each suffix
writes its predecessor, if L-type, to the next free slot in the bucket for that predecessor's first
byte.
"""

import numpy as np
import pyarrow.compute as pc

from daybook.llm import arrays

# A symbol encodes a byte and its S-type flag. Six symbols are packed into one sort key.
_SYMBOL_BITS, _KEY_SYMBOLS = 10, 6


def s_type_suffix_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of suffixes that sort before the next one. The last suffix is always L-type."""
    offsets = arrays.run_offsets(data)
    values = data[offsets[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(offsets))


class _Ranking:
    """Incrementally refined sort ranks. Tied items share the starting rank of their group."""

    def __init__(self, keys: np.ndarray):
        self.ranks = np.zeros(len(keys), np.int64)
        self.tied = self._places = np.arange(len(keys))
        self._split(keys)

    def refine(self, keys: np.ndarray) -> None:
        """Sort the ``tied`` items within their groups using 31-bit keys."""
        self._split((self.ranks[self.tied] << 32) | keys)

    def _split(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        items = self.tied[order]
        is_group_start = arrays.run_start_mask(keys[order])
        self.ranks[items] = np.maximum.accumulate(self._places * is_group_start)
        tied_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        self.tied, self._places = items[tied_indices], self._places[tied_indices]


def _sort_s_type_suffixes(data: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Return the start offsets of the S-type suffixes in lexicographic order.

    Suffixes are ranked by their symbols up to the next S-type suffix, then by prefix doubling over
    the S-type suffixes only.
    """
    starts = np.flatnonzero(is_s_type)
    symbols = np.append(2 * data.astype(np.int64) + is_s_type + 1, [0] * _KEY_SYMBOLS)
    keys = np.zeros(len(data) + 1, np.int64)
    for offset in range(_KEY_SYMBOLS):
        keys = (keys << _SYMBOL_BITS) | symbols[offset : offset + len(keys)]

    ranking = _Ranking(keys[starts])
    ranking.refine(_tail_ranks(symbols, starts)[ranking.tied])
    stride = 1
    while len(ranking.tied):
        ranking.refine(ranking.ranks[ranking.tied + stride])
        stride *= 2
    sorted_suffixes = np.empty_like(starts)
    sorted_suffixes[ranking.ranks] = starts
    return sorted_suffixes


def _tail_ranks(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rank the few substrings between S-type positions that are too long for one sort key."""
    lengths = np.diff(starts, append=len(symbols) - _KEY_SYMBOLS) + 1
    long = np.flatnonzero(lengths > _KEY_SYMBOLS)
    content = (
        symbols[arrays.ranges(starts[long], lengths[long])]
        .astype(">u2")
        .view(np.uint16)
    )
    substrings = arrays.binaries(content, arrays.lengths_to_offsets(lengths[long]))
    ranks = np.zeros(len(starts), np.int64)
    ranks[long] = pc.rank(substrings, tiebreaker="dense").to_numpy()
    return ranks


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each suffix of the byte array ``data``, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = s_type_suffix_mask(data)
    bucket_offsets = arrays.lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_suffixes = _sort_s_type_suffixes(data, is_s_type)
    s_type_counts = np.bincount(data[s_type_suffixes], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffixes = np.empty(len(data), np.int64)
    suffixes[arrays.ranges(s_type_starts, s_type_counts)] = s_type_suffixes

    follows_l_type = np.append(False, ~is_s_type[:-1])
    bucket_heads = bucket_offsets[:-1].copy()
    # The last suffix is induced from the empty suffix, which sorts before all others.
    suffixes[bucket_heads[data[-1]]] = len(data) - 1
    bucket_heads[data[-1]] += 1

    def induce(start: int, stop: int) -> None:
        scanned = suffixes[start:stop]
        induced = scanned[follows_l_type[scanned]] - 1
        first_bytes = data[induced]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[arrays.ranges(bucket_heads, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # A run of this byte appends to the current bucket while it is being scanned.
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_stop := bucket_heads[byte]):
            induce(scan_start, scan_stop)
            scan_start = scan_stop
        induce(s_type_starts[byte], bucket_offsets[byte + 1])
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one.

    If two adjacent suffixes are preceded by the same byte, their predecessors are also adjacent and
    have an LCP one byte longer. Only the remaining pairs are compared, eight bytes at a time.
    """
    size = len(data)
    starts = np.arange(size)
    prev_suffix = np.full(size, size)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]]).astype(np.int16)
    pending = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])

    windows = arrays.read_uint64_windows(data)
    match_ends = np.zeros(size, np.int64)
    left, right = pending, prev_suffix[pending]
    while len(pending):
        diff_bits = windows[left] ^ windows[right]
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[pending] = left + step
        matching = np.flatnonzero(step == 8)
        pending = pending[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    return (np.maximum.accumulate(match_ends) - starts)[suffixes]


def find_repeated_windows(
    data: np.ndarray, occurrences: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of positions whose ``width``-byte window occurs more than once.

    ``occurrences`` gives the weight of each position. Positions with zero weight are never marked.
    """
    suffixes = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffixes) < width)
    group_counts = np.bincount(group_ids, occurrences[suffixes])
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffixes] = (group_counts > 1)[group_ids]
    return is_repeated & (occurrences > 0)

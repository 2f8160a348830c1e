"""Approximate search for short passages: a lossless q-gram filter, then banded alignment.

If a passage of ``m`` characters matches with at most ``k`` edits, then at least
``m + 1 - q * (k + 1)`` of its q-grams are intact, and they lie on at most ``k + 1`` neighbouring
diagonals (Jokinen and Ukkonen, 1991). Whole items are indexed, and shared q-grams are counted in a
sliding window along diagonal bands that overlap by more than ``k``. A passage is aligned from every
offset at which that count reaches the threshold.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm import arrays

# Batch sizes for sorting q-gram hits and for aligning passages.
HITS_PER_RUN = 1_000_000
PASSAGES_PER_RUN = 4096

# Finished alignments are pruned from the batch at intervals of this many characters.
ROWS_PER_STEP = 12

# One alignment can rule out this many neighbouring start positions.
STARTS_PER_GROUP = 32

_BARRIER, _SPACE = 1, ord(" ")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item against a text.

    Both sides are lower-cased, and each run of non-alphanumeric characters collapses to one space.
    A passage is any substring of an item with at least ``passage_chars`` characters: by default
    about 13 words. A shorter item is one passage, unless it has fewer than ``min_chars``
    characters, in which case it is skipped to avoid chance matches. A passage matches a text if its
    Levenshtein distance to some substring is within its :meth:`budget`.
    """

    passage_chars: int = 72
    min_chars: int = 20
    error_percent: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        if not 3 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 3 <= q <= min_chars <= passage_chars")

    def budget(self, length: int) -> int:
        """Return the maximum edits for a passage, capped so that one q-gram always stays intact."""
        return min(length * self.error_percent // 100, length // self.q - 1)

    def deciding_lengths(self) -> list[int]:
        """Return the passage lengths that are sufficient to detect every match.

        Any matching passage contains a matching passage of one of these lengths: it can be trimmed
        to the shortest length with the same edit budget, and a long one can be split after a whole
        number of q-grams, which leaves one of the two parts within its own budget.
        """
        min_length = self.passage_chars
        longer_lengths = range(
            min_length + 1, min_length + math.ceil(min_length / self.q) * self.q
        )
        return [
            min_length,
            *(n for n in longer_lengths if self.budget(n) > self.budget(n - 1)),
        ]


class NormalisedTexts(NamedTuple):
    """Concatenated normalised texts, separated by barrier characters that no match can cross.

    ``origins`` and ``text_starts`` are positions in the same texts before normalisation.
    """

    chars: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray
    text_lengths: np.ndarray


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lower case and others to a space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.view("U1")
    is_upper = np.strings.isupper(characters)
    is_alnum = np.strings.isalnum(characters)
    characters[is_upper] = np.strings.lower(characters[is_upper])
    return np.where(is_alnum, table, _SPACE)


def normalise_texts(texts: Sequence[str], barrier_length: int) -> NormalisedTexts:
    """Normalise ``texts``, padding each with ``barrier_length`` characters that match nothing."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = arrays.lengths_to_offsets(lengths + barrier_length)
    joined = (" " * barrier_length).join([*texts, ""]).encode("utf-32-le")
    chars = _build_normalisation_table().take(np.frombuffer(joined, np.uint32))
    chars[offsets[1:, None] - 1 - np.arange(barrier_length)] = _BARRIER
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] > _SPACE
    original_positions = np.flatnonzero(keep_mask)
    return NormalisedTexts(
        chars.take(original_positions), original_positions, offsets[:-1], lengths
    )


def normalise_item(text: str) -> np.ndarray:
    """Return the normalised code points of one benchmark item."""
    chars = normalise_texts([text], 0).chars
    return chars[:-1] if len(chars) and chars[-1] == _SPACE else chars


class PassageIndex:
    """An inverted index from hashed q-grams to their positions in the concatenated items."""

    def __init__(self, items: Iterable[tuple[int | None, str]], config: MatchConfig):
        normalised = ((item_id, normalise_item(text)) for item_id, text in items)
        valid_items = [
            (item_id, chars)
            for item_id, chars in normalised
            if len(chars) >= config.min_chars
        ]
        lengths = np.array([len(chars) for _, chars in valid_items], np.int64)
        self.matching = config
        self.item_ids = pa.array([item_id for item_id, _ in valid_items], pa.int64())
        self.chars = np.concatenate(
            [np.zeros(0, np.uint32), *(chars for _, chars in valid_items)]
        )
        self.offsets = arrays.lengths_to_offsets(lengths)
        self.shortest = np.minimum(lengths, config.passage_chars)

        # Edit budget and minimum number of intact q-grams, indexed by passage length.
        self.widths = config.deciding_lengths()
        self.budgets = np.array([config.budget(n) for n in range(self.widths[-1] + 1)])
        self.needed = np.arange(len(self.budgets)) + 1 - config.q * (self.budgets + 1)
        self.least_needed = self.needed[np.append(self.shortest, self.widths)].min()
        self.slack = config.budget(self.widths[-1])
        # A band spans two bins of diagonals, and a bin is wider than any edit budget.
        self.bin_bits = self.slack.bit_length()

        item_positions = arrays.ranges(self.offsets[:-1], lengths - config.q + 1)
        self.slot_bits = (4 * len(item_positions) + 1).bit_length()
        slots = self._slots(self.chars)[item_positions]
        slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.is_used = slot_sizes > 0
        self.slot_offsets = arrays.lengths_to_offsets(slot_sizes).astype(np.int32)
        self.postings = item_positions[np.argsort(slots)]

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = arrays.hash_windows(chars, self.matching.q)
        return (hashes >> (64 - self.slot_bits)).view(np.int64)

    def _items(self, item_positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, item_positions, "right") - 1

    def _candidates(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate starts for passages that may match in ``chars``.

        Hits and starts pack the band into the high 32 bits and the item position into the low 32.
        """
        slots = self._slots(chars)
        text_positions = np.flatnonzero(self.is_used.take(slots))
        slots = slots.take(text_positions)
        slot_starts = self.slot_offsets.take(slots)
        slot_sizes = self.slot_offsets.take(slots + 1) - slot_starts
        for batch in arrays.bounded_slices(slot_sizes, HITS_PER_RUN):
            batch = slice(batch.start, batch.stop + self.widths[-1] + self.slack)
            item_positions = self.postings.take(
                arrays.ranges(slot_starts[batch], slot_sizes[batch])
            )
            bins = (
                np.repeat(text_positions[batch], slot_sizes[batch]) - item_positions
            ) >> self.bin_bits
            hits = (bins << 32) + item_positions
            # Each bin belongs to two bands.
            hits = np.sort(np.concatenate([hits, hits - (1 << 32)]))
            yield from self._screen(chars, *self._starts(hits))

    def _starts(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ranges (first, count) of starts up to each hit that meet the q-gram threshold."""
        q = self.matching.q
        shifted_hits = hits[self.least_needed - 1 :]
        first_indices = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)] <= self.widths[-1] - q
        )
        item_positions = hits[first_indices] % (1 << 32)
        bands = hits[first_indices] - item_positions
        item_indices = self._items(item_positions)
        item_starts = self.offsets[item_indices]
        item_ends = self.offsets[item_indices + 1]
        min_starts = item_positions + 1
        for width in self.widths:
            lengths = np.minimum(width, item_ends - item_starts)
            last_indices = first_indices + self.needed[lengths] - 1
            window_ends = hits.take(last_indices, mode="clip") - bands + q
            has_enough_hits = (last_indices < len(hits)) & (window_ends <= item_ends)
            np.minimum(
                min_starts, window_ends - lengths, out=min_starts, where=has_enough_hits
            )
        np.maximum(
            min_starts,
            hits[first_indices - 1] - bands + 1,
            out=min_starts,
            where=first_indices > 0,
        )
        min_starts = np.maximum(min_starts, item_starts)
        counts = (
            np.minimum(item_positions, item_ends - self.shortest[item_indices])
            + 1
            - min_starts
        )
        return (bands + min_starts)[counts > 0], counts[counts > 0]

    def _screen(
        self, chars: np.ndarray, first_starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield starts, pruning groups that exceed the edit budget from their last start onward."""
        group_counts = -(-counts // STARTS_PER_GROUP)
        group_offsets = (
            arrays.ranges(np.zeros_like(group_counts), group_counts) * STARTS_PER_GROUP
        )
        first_starts = np.repeat(first_starts, group_counts) + group_offsets
        prefix_lengths = (
            np.minimum(
                np.repeat(counts, group_counts) - group_offsets, STARTS_PER_GROUP
            )
            - 1
        )
        for matched_groups, *_ in self._alignments(
            chars, first_starts + prefix_lengths, prefix_lengths
        ):
            yield arrays.ranges(
                first_starts[matched_groups], prefix_lengths[matched_groups] + 1
            )

    def _extend(self, costs: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
        """Return the edit distances on each diagonal after one more passage character."""
        next_costs = costs + mismatches
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        for gap in (1 << bit for bit in range(self.bin_bits)):
            np.minimum(next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:])
        return next_costs

    def _alignments(
        self, chars: np.ndarray, starts: np.ndarray, prefix_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidate index, length, end and edits of the shortest match from each start.

        The ``prefix_lengths`` characters before a start are assumed to match, and count towards the
        length that determines its edit budget.
        """
        for batch_start in range(0, len(starts), PASSAGES_PER_RUN):
            indices = np.arange(
                batch_start, min(batch_start + PASSAGES_PER_RUN, len(starts))
            )
            if matches := list(
                self._align(chars, indices, starts[indices], prefix_lengths[indices])
            ):
                yield np.concatenate(matches, axis=1)

    def _align(
        self,
        chars: np.ndarray,
        indices: np.ndarray,
        starts: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> Iterator[np.ndarray]:
        band_width = 2 << self.bin_bits
        max_width = self.widths[-1]
        costs = np.zeros((band_width, len(starts)), np.int16)
        for row_offset in range(0, max_width, ROWS_PER_STEP):
            item_positions = starts % (1 << 32)
            item_indices = self._items(item_positions)
            text_positions = item_positions + (starts >> 32 << self.bin_bits)
            min_lengths = self.shortest[item_indices] - prefix_lengths
            max_lengths = np.minimum(
                self.offsets[item_indices + 1] - item_positions, max_width
            )
            char_offsets = row_offset + np.arange(band_width + ROWS_PER_STEP)[:, None]
            # Out-of-bounds positions read the last character, which is a barrier.
            text_chars = chars.take(
                (text_positions + char_offsets).clip(-1, len(chars) - 1)
            )
            item_chars = self.chars.take(
                item_positions + char_offsets[:ROWS_PER_STEP], mode="clip"
            )
            is_active = np.ones(len(starts), bool)
            for row in range(ROWS_PER_STEP):
                costs = self._extend(
                    costs, text_chars[row : row + band_width] != item_chars[row]
                )
                length = row_offset + row + 1
                edits = costs.min(axis=0)
                within_budget = edits <= self.budgets.take(
                    length + prefix_lengths, mode="clip"
                )
                matched = np.flatnonzero(
                    is_active & (min_lengths <= length) & within_budget
                )
                if len(matched):
                    ends = (
                        text_positions[matched]
                        + length
                        + costs[:, matched].argmin(axis=0)
                    )
                    yield np.stack(
                        [
                            indices[matched],
                            np.full_like(ends, length),
                            ends,
                            edits[matched],
                        ]
                    )
                is_active[matched] = False
                is_active &= length < max_lengths
            is_active &= edits <= self.budgets.take(
                max_lengths + prefix_lengths, mode="clip"
            )
            if not is_active.any():
                return
            indices = indices[is_active]
            starts = starts[is_active]
            prefix_lengths = prefix_lengths[is_active]
            costs = costs.compress(is_active, axis=1)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the items matched in each text, with their span and minimum edit distance."""
        normalised = normalise_texts(arrays.to_python_list(texts), self.slack + 1)
        alignments = [np.zeros((4, 0), np.int64)]
        for starts in self._candidates(normalised.chars):
            for indices, *rest in self._alignments(
                normalised.chars, starts, np.zeros_like(starts)
            ):
                alignments.append(
                    np.stack([self._items(starts[indices] % (1 << 32)), *rest])
                )
        item_indices, lengths, ends, edits = np.concatenate(alignments, axis=1)
        first, middle, last = normalised.origins.take(
            [ends - lengths, ends - 1 - lengths // 2, ends - 1], mode="clip"
        )
        text_indices = np.searchsorted(normalised.text_starts, middle, "right") - 1
        spans = np.stack([first, last + 1]) - normalised.text_starts[text_indices]
        start, end = spans.clip(0, normalised.text_lengths[text_indices])
        matches = (
            pa.table(
                [text_indices, self.item_ids.take(item_indices), start, end, edits],
                ["text", "item_id", "start", "end", "edits"],
            )
            .group_by(["text", "item_id"], use_threads=False)
            .aggregate([("start", "min"), ("end", "max"), ("edits", "min")])
            .rename_columns(["text", "item_id", "start", "end", "edits"])
            .sort_by("text")
        )
        offsets = np.searchsorted(matches["text"].to_numpy(), np.arange(len(texts) + 1))
        fields = {
            name: matches[name].combine_chunks() for name in matches.column_names[1:]
        }
        return arrays.lists(arrays.to_struct_array(**fields), offsets)

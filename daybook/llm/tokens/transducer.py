"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair re-encodes to the
same two tokens in isolation. This defines a nondeterministic transducer over token boundaries. Each
deterministic state is the buffer of bytes read but not yet emitted, which represents all remaining
candidate tokenizations. An arc emits the common prefix of those candidates, so the lookahead
depends on the vocabulary and not on the input length.
"""

from collections.abc import Mapping
from itertools import pairwise
from math import inf
from os.path import commonprefix

Tokens = tuple[int, ...]

# Above this many arcs, the cached states and arcs are cleared and rebuilt on demand.
MAX_ARCS = 300_000


class Transducer:
    """BPE encoder. ``ranks`` maps each token to its id, and lower ids are merged first."""

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._reset()

    def _reset(self) -> None:
        # State ids are multiples of 256, so state + byte is a unique arc key.
        self._arcs.clear()
        self._states: dict[bytes, int] = {b"": 0}
        self._pending: list[bytes] = [b""]
        self._finals: list[Tokens] = [()]
        self._stable: dict[Tokens, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Encode a pre-tokenized piece. A piece in the vocabulary maps directly to its token id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._arcs) > self._max_arcs:
            self._reset()
        return self._run(piece)

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any cached state."""
        return max(map(len, self._pending))

    def _run(self, content: bytes) -> list[int]:
        arcs, state, ids = self._arcs, 0, []
        for byte in content:
            state, emitted = arcs.get(state + byte) or self._add_arc(state, byte)
            ids += emitted
        ids += self._finals[state >> 8]
        return ids

    def _add_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Build an arc, with one candidate per possible start of the token containing ``byte``."""
        pending = self._pending[state >> 8] + bytes([byte])
        candidates = [
            (tuple(self._run(pending[:start])), pending[start:])
            for start in range(len(pending))
            if pending[start:] in self._prefixes
        ]
        encoded_ids = next(
            (*prefix_ids, self._ranks[suffix])
            for prefix_ids, suffix in candidates
            if suffix in self._ranks
            and self._is_stable((*prefix_ids[-1:], self._ranks[suffix]))
        )
        emitted = commonprefix([prefix_ids for prefix_ids, _ in candidates])
        buffered_ids = encoded_ids[len(emitted) :]
        buffered_bytes = b"".join(map(self._tokens.get, buffered_ids))
        if buffered_bytes not in self._states:
            self._states[buffered_bytes] = len(self._pending) << 8
            self._pending.append(buffered_bytes)
            self._finals.append(buffered_ids)
        arc = self._arcs[state + byte] = (self._states[buffered_bytes], emitted)
        return arc

    def _is_stable(self, ids: Tokens) -> bool:
        """Return whether the bytes of these one or two tokens re-encode to the same tokens."""
        if ids not in self._stable:
            tokens = [self._tokens[rank] for rank in ids]
            parts = [bytes([byte]) for byte in b"".join(tokens)]
            while len(parts) > 1:
                ranks = [
                    self._ranks.get(left + right, inf)
                    for left, right in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == inf:
                    break
                merge_index = ranks.index(min_rank)
                parts[merge_index] += parts.pop(merge_index + 1)
            self._stable[ids] = parts == tokens
        return self._stable[ids]

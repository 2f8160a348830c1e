"""Decoding of token ids to text, handling tokens that end partway through a UTF-8 character."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from daybook.llm import arrays

REPLACEMENT_BYTES = "\ufffd".encode()

# Maximum token ids per decoding batch. A single list is never split across batches.
DECODE_BATCH_IDS = 200_000

# UTF-8 decoder states: the number of continuation bytes remaining and the valid range of the next
# byte. The narrower ranges reject overlong encodings, surrogates and values above U+10FFFF.
_INITIAL_STATE = (0, 0, 0)
_STATE_AFTER_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, 0x80, 0xBF)),
    **dict.fromkeys(range(0xE1, 0xF0), (2, 0x80, 0xBF)),
    **dict.fromkeys(range(0xF1, 0xF4), (3, 0x80, 0xBF)),
    0xE0: (2, 0xA0, 0xBF),
    0xED: (2, 0x80, 0x9F),
    0xF0: (3, 0x90, 0xBF),
    0xF4: (3, 0x80, 0x8F),
}


class Utf8StateMachine:
    """Incremental UTF-8 validator that emits complete characters, or U+FFFD for invalid input."""

    def __init__(self) -> None:
        self._state = _INITIAL_STATE
        self._held = bytearray()

    def feed(self, data: bytes) -> bytes:
        """Consume ``data`` and return valid UTF-8, buffering any incomplete trailing character."""
        output = bytearray()
        for byte in data:
            remaining, low, high = self._state
            if remaining and low <= byte <= high:
                self._held.append(byte)
                self._state = (remaining - 1, 0x80, 0xBF)
                if remaining == 1:
                    output += self._held
                    self._held.clear()
                continue
            output += self.finish()
            if byte in _STATE_AFTER_LEAD_BYTE:
                self._held.append(byte)
                self._state = _STATE_AFTER_LEAD_BYTE[byte]
            elif byte < 0x80:
                output.append(byte)
            else:
                output += REPLACEMENT_BYTES
        return bytes(output)

    def finish(self) -> bytes:
        """Flush any incomplete character as U+FFFD and reset to the initial state."""
        output = REPLACEMENT_BYTES if self._held else b""
        self._state = _INITIAL_STATE
        self._held.clear()
        return output


class Decoder:
    """Decodes token ids using the ``ranks`` vocabulary. Unknown ids decode to U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        self._tokens = [REPLACEMENT_BYTES] * (self._unknown + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._table = pa.array(self._tokens, pa.binary())
        self._is_fragment = np.array(
            [Utf8StateMachine().feed(token) != token for token in self._tokens]
        )

    def stream(self, token_ids: Iterable[int]) -> Iterator[str]:
        """Yield the text completed by each token id (possibly empty), then flush the buffer."""
        state_machine = Utf8StateMachine()
        for token_id in token_ids:
            token = (
                self._tokens[token_id]
                if 0 <= token_id < self._unknown
                else REPLACEMENT_BYTES
            )
            yield state_machine.feed(token).decode()
        yield state_machine.finish().decode()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, equivalent to concatenating its :meth:`stream` output.

        Tokens that are valid UTF-8 leave the state machine in its initial state, so they are copied
        in bulk. Only the runs of fragments between them go through the state machine.
        """
        row_slices = arrays.bounded_slices(
            id_lists.value_lengths().to_numpy(), DECODE_BATCH_IDS
        )
        return pa.concat_arrays(
            [self._decode(id_lists[row_slice]) for row_slice in row_slices]
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        token_ids, offsets = arrays.flatten_lists(id_lists)
        token_ids = np.minimum(token_ids.astype(np.uint32), self._unknown)
        fragment_indices = np.flatnonzero(self._is_fragment.take(token_ids))
        is_run_end = (np.diff(fragment_indices, append=-1) != 1) | np.isin(
            fragment_indices + 1, offsets
        )
        state_machine = Utf8StateMachine()
        decoded_fragments = [
            state_machine.feed(self._tokens[token_id])
            + (state_machine.finish() if is_last else b"")
            for token_id, is_last in zip(
                token_ids[fragment_indices].tolist(), is_run_end.tolist()
            )
        ]
        token_ids[fragment_indices] = len(self._table) + np.arange(
            len(fragment_indices)
        )
        lookup_table = pa.concat_arrays(
            [self._table, pa.array(decoded_fragments, pa.binary())]
        )
        data, token_offsets = arrays.flatten_bytes(lookup_table.take(token_ids))
        return arrays.binaries(data, token_offsets[offsets]).cast(pa.string())

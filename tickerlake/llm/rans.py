"""A static range asymmetric numeral system (rANS) codec for one block of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Token ``i`` is assigned
to lane ``i mod n_lanes``. Each lane has a 64-bit state, and all lanes share one stream of 32-bit words, so each step
is vectorised across lanes. A block is split into segments of ``SEGMENT_STEPS`` steps. Each segment has a checkpoint
with its lane states and stream offset, so it can be decoded without the preceding segments.
"""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

PRECISION = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512

_LOWEST_STATE = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when the stream is truncated or the decoded ids do not match their checksum."""


class FrequencyTable:
    """Token frequencies, quantised to a total of ``2 ** PRECISION`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Give each observed id one slot, then allocate the rest proportionally by the largest remainder method."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"a table holds at most {1 << PRECISION} distinct ids")
        if not counts.any():
            return cls(counts)
        remainders, allocated = np.modf(counts / counts.sum() * free_slots)
        allocated[
            np.argsort(-remainders, kind="stable")[: free_slots - int(allocated.sum())]
        ] += 1
        return cls(allocated + (counts > 0))

    @cached_property
    def slot_ids(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.int64),
        )


class Checkpoint(NamedTuple):
    """A segment's initial lane states, its word offset, and the CRC-32 of its ids as little-endian 32-bit integers."""

    states: bytes
    word: int
    crc32: int


def lane_count(n_tokens: int) -> int:
    """Return the number of lanes for a block. Short blocks use fewer, as each costs eight bytes per checkpoint."""
    return min(MAX_LANES, n_tokens // SEGMENT_STEPS + 1)


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[Checkpoint]]:
    """Encode a block and return its stream and checkpoints. Encoding runs in reverse so that decoding runs forwards."""
    n_lanes = lane_count(len(ids))
    segment_size = n_lanes * SEGMENT_STEPS
    frequencies = table.frequencies[ids]
    cumulative_freqs = table.first_slots[ids]
    if not frequencies.all():
        raise ValueError("the frequency table lacks an id of this block")

    states = np.full(n_lanes, _LOWEST_STATE, "<u8")
    emitted, n_emitted, snapshots = [np.empty(0, "<u4")], 0, []
    for start in reversed(range(0, len(ids), n_lanes)):
        frequency = frequencies[start : start + n_lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (64 - PRECISION) >= frequency)
        emitted.append(state[renorm_lanes].astype("<u4"))
        n_emitted += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << PRECISION)
            + remainder
            + cumulative_freqs[start : start + n_lanes]
        )
        if start % segment_size == 0:
            snapshots.append(
                (
                    states.tobytes(),
                    n_emitted,
                    zlib.crc32(ids[start : start + segment_size].astype("<u4")),
                )
            )

    checkpoints = [
        Checkpoint(state_bytes, n_emitted - n_remaining, crc32)
        for state_bytes, n_remaining, crc32 in reversed(snapshots)
    ]
    return np.concatenate(emitted[::-1]).tobytes(), checkpoints


def decode(
    stream: bytes,
    checkpoints: list[Checkpoint],
    n_tokens: int,
    table: FrequencyTable,
    positions: range | None = None,
) -> np.ndarray:
    """Decode a block of ``n_tokens`` ids, or only those at ``positions``. Segments outside that range are skipped."""
    positions = range(n_tokens) if positions is None else positions
    segment_size = lane_count(n_tokens) * SEGMENT_STEPS
    start_segment = positions.start // segment_size
    stop_segment = -(-positions.stop // segment_size)
    words = np.frombuffer(stream, "<u4", len(stream) // 4)
    segments = [
        _decode_segment(
            words,
            checkpoints[index],
            min(segment_size, n_tokens - index * segment_size),
            table,
        )
        for index in range(start_segment, stop_segment)
    ]
    return np.concatenate([np.empty(0, "<u4"), *segments])[
        positions.start - start_segment * segment_size :
    ][: len(positions)]


def _decode_segment(
    words: np.ndarray, checkpoint: Checkpoint, n_tokens: int, table: FrequencyTable
) -> np.ndarray:
    states = np.frombuffer(checkpoint.states, "<u8")
    word_offset = checkpoint.word
    ids = np.empty(n_tokens, "<u4")
    for start in range(0, n_tokens, len(states)):
        states = states[: n_tokens - start]
        slots = states & ((1 << PRECISION) - 1)
        symbols = table.slot_ids[slots.view(np.int64)].astype(np.int64)
        ids[start : start + len(symbols)] = symbols
        states = (
            table.frequencies[symbols] * (states >> PRECISION)
            + slots
            - table.first_slots[symbols]
        )
        renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
        if word_offset + len(renorm_lanes) > len(words):
            raise CorruptBlockError("the stream ends before its ids do")
        states[renorm_lanes] = (
            states[renorm_lanes] << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint.crc32:
        raise CorruptBlockError("a segment does not match its checksum")
    return ids

"""A static range asymmetric numeral system coder (Duda 2013), interleaved as in Giesen (2014).

Ids are split into blocks that share only a frequency table. Within a block, ``LANES`` coder states
are interleaved into one stream of 32-bit words. Each block's checkpoint stores the initial decoder
states, so blocks can be decoded independently or in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from vacancylake.llm.tasks import offsets
from vacancylake.llm.tokenizing import ID_TYPE

LANES = 64
BLOCK_IDS = LANES * 1024

_WORD, _STATE = np.dtype("<u4"), np.dtype("<u8")
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class EncodedBlock(NamedTuple):
    """Up to ``BLOCK_IDS`` encoded ids. ``crc32`` is the checksum of the ids as 32-bit integers."""

    n_ids: int
    checkpoint: bytes
    words: bytes
    crc32: int


@dataclass(frozen=True)
class FrequencyTable:
    """Distinct ids in ascending order, with positive frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """Build the table from a non-empty array of ids."""
        unique_ids, counts = np.unique(ids, return_counts=True)
        total = 1 << max(len(unique_ids).bit_length() + 4, 16)
        frequencies = 1 + counts * (total - len(unique_ids)) // len(ids)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(unique_ids, frequencies.astype(np.uint64))

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        deltas, frequencies = np.frombuffer(zlib.decompress(data), _WORD).reshape(2, -1)
        return cls(np.cumsum(deltas).astype(ID_TYPE), frequencies.astype(np.uint64))

    def to_bytes(self) -> bytes:
        """Serialize the delta-encoded ids, then the frequencies, as zlib-compressed 32-bit words."""
        deltas = np.diff(self.ids, prepend=0)
        return zlib.compress(
            np.stack([deltas.astype(_WORD), self.frequencies.astype(_WORD)])
        )

    @property
    def bits(self) -> np.uint64:
        return np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


def encode(ids: np.ndarray, table: FrequencyTable) -> list[EncodedBlock]:
    """Encode a non-empty array of ids, vectorized across all blocks and lanes."""
    num_blocks = -(-len(ids) // BLOCK_IDS)
    num_steps = -(-min(len(ids), BLOCK_IDS) // LANES)
    scale_bits = table.bits
    pad_symbol = len(table.ids)
    # Pad the last block with a symbol of probability one, which leaves the state unchanged.
    frequencies = np.append(table.frequencies, np.uint64(1) << scale_bits)
    starts = np.append(table.starts, np.uint64(0))
    id_to_symbol = np.zeros(int(table.ids[-1]) + 1, np.int32)
    id_to_symbol[table.ids] = np.arange(pad_symbol)
    symbols = np.full(num_blocks * num_steps * LANES, pad_symbol, np.int32)
    symbols[: len(ids)] = id_to_symbol[ids]
    symbols = symbols.reshape(num_blocks, num_steps, LANES)

    state = np.full((num_blocks, LANES), _STATE_LOWER_BOUND)
    words = np.empty(symbols.shape, _WORD)
    emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(num_steps)):
        symbol = symbols[:, step].astype(np.intp)
        frequency = frequencies.take(symbol)
        needs_renorm = state >= frequency << (np.uint64(63) - scale_bits)
        words[:, step], emitted[:, step] = state, needs_renorm
        quotient, remainder = np.divmod(state >> (needs_renorm * _WORD_BITS), frequency)
        state = (quotient << scale_bits) + remainder + starts.take(symbol)

    id_chunks = np.split(
        ids.astype(ID_TYPE, copy=False), range(BLOCK_IDS, len(ids), BLOCK_IDS)
    )
    return [
        EncodedBlock(
            len(chunk),
            final_state.astype(_STATE).tobytes(),
            block_words[mask].tobytes(),
            zlib.crc32(chunk),
        )
        for chunk, final_state, block_words, mask in zip(
            id_chunks, state, words, emitted
        )
    ]


def decode(blocks: Sequence[EncodedBlock], table: FrequencyTable) -> np.ndarray:
    """Decode and concatenate blocks that share a table. Raises ``ValueError`` for a corrupt block."""
    scale_bits, starts = table.bits, table.starts
    slot_mask = (np.uint64(1) << scale_bits) - np.uint64(1)
    slot_to_symbol = np.repeat(
        np.arange(len(starts), dtype=np.int32), table.frequencies.astype(np.intp)
    )
    streams = [np.frombuffer(block.words, _WORD) for block in blocks]
    words = np.concatenate([*streams, np.zeros(1, _WORD)])
    last_read = offsets([len(stream) for stream in streams])[:-1, None] - 1
    state = np.stack([np.frombuffer(block.checkpoint, _STATE) for block in blocks])

    num_steps = -(-max(block.n_ids for block in blocks) // LANES)
    decoded = np.empty((len(blocks), num_steps, LANES), ID_TYPE)
    for step in range(num_steps):
        slot = state & slot_mask
        symbol = slot_to_symbol.take(slot.view(np.int64)).astype(np.intp)
        decoded[:, step] = table.ids.take(symbol)
        state = (
            table.frequencies.take(symbol) * (state >> scale_bits)
            + slot
            - starts.take(symbol)
        )
        needs_renorm = state < _STATE_LOWER_BOUND
        read_offsets = last_read + needs_renorm.cumsum(axis=1)
        state = (state << (needs_renorm * _WORD_BITS)) | (
            words.take(read_offsets, mode="clip") * needs_renorm
        )
        last_read = read_offsets[:, -1:]

    id_chunks = [chunk.ravel()[: block.n_ids] for chunk, block in zip(decoded, blocks)]
    if any(zlib.crc32(chunk) != block.crc32 for chunk, block in zip(id_chunks, blocks)):
        raise ValueError("A block of token ids does not match its checksum.")
    return np.concatenate(id_chunks)

"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, with escapes and block offsets.

The top four bits of each 64-bit word are a selector that divides the other 60 into equal-width
slots, filled from the least significant bit. An all-ones slot marks an escape: the id is stored in
a separate array, so a rare large id does not widen the neighbouring slots. Each block of ids starts
a new word and has its offsets recorded, which allows vectorised encoding and random access.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pricewright.llm.arrays import lengths_to_offsets, positions_in_row

IDS_PER_BLOCK = 512
# Slot count and bit width, indexed by selector. The first two selectors encode runs of zeros.
SLOTS_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
BITS_PER_SLOT = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)

_SLOT_MASKS = (np.uint64(1) << BITS_PER_SLOT) - np.uint64(1)
# Smallest id that does not fit in a slot, indexed by selector.
_ESCAPE_THRESHOLDS = np.maximum(_SLOT_MASKS, 1)
_SELECTOR_SHIFT = np.uint64(60)
_IDS_PER_BATCH = 512 * IDS_PER_BLOCK


class PackedIds(NamedTuple):
    """Encoded ids. Offsets ``b`` and ``b + 1`` delimit the words and escapes of block ``b``."""

    n_ids: int
    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids in ``[0, 2**32)``. Escapes are 16-bit if all ids fit, otherwise 32-bit."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= 2**32:
        raise ValueError("token ids must be unsigned 32-bit numbers")
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    batches = [
        _pack_blocks(
            ids[start : start + _IDS_PER_BATCH].astype(np.uint64), escape_dtype
        )
        for start in range(0, max(1, len(ids)), _IDS_PER_BATCH)
    ]
    words, n_words, escapes, n_escapes = map(np.concatenate, zip(*batches))
    return PackedIds(
        len(ids),
        words,
        lengths_to_offsets(n_words),
        escapes,
        lengths_to_offsets(n_escapes),
    )


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    if not 0 <= start <= stop <= packed.n_ids:
        raise IndexError(f"no ids from {start} to {stop} among {packed.n_ids}")
    if start == stop:
        return np.zeros(0, "<u4")
    first_block = start // IDS_PER_BLOCK
    end_block = (stop - 1) // IDS_PER_BLOCK + 1
    offsets = packed.word_offsets[first_block : end_block + 1].astype(np.int64)
    words = packed.words[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)

    # The last word of a block may have unused slots.
    used_slots = SLOTS_PER_SELECTOR[selectors]
    block_sizes = np.minimum(
        IDS_PER_BLOCK, packed.n_ids - np.arange(first_block, end_block) * IDS_PER_BLOCK
    )
    used_slots[offsets[1:] - 1] -= (
        np.add.reduceat(used_slots, offsets[:-1]) - block_sizes
    )

    ids = np.repeat(words, used_slots) >> _compute_bit_shifts(
        selectors, used_slots
    ) & np.repeat(_SLOT_MASKS[selectors], used_slots)
    is_escape = ids == np.repeat(_ESCAPE_THRESHOLDS[selectors], used_slots)
    ids[is_escape] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids[
        start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK
    ].astype("<u4")


def _pack_blocks(ids: np.ndarray, escape_dtype: np.dtype) -> tuple[np.ndarray, ...]:
    """Return the packed words, word counts per block, escapes, and escape counts per block."""
    starts, selectors = _choose_selectors(ids, 8 * escape_dtype.itemsize)
    used_slots = np.diff(starts, append=len(ids))
    slots = np.minimum(
        ids, np.repeat(_SLOT_MASKS[selectors], used_slots)
    ) << _compute_bit_shifts(selectors, used_slots)
    words = (
        np.bitwise_or.reduceat(slots, starts)
        | selectors.astype(np.uint64) << _SELECTOR_SHIFT
    )
    escape_indices = np.flatnonzero(
        ids >= np.repeat(_ESCAPE_THRESHOLDS[selectors], used_slots)
    )
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    return (
        words,
        np.diff(np.searchsorted(starts, block_bounds)),
        ids[escape_indices].astype(escape_dtype),
        np.diff(np.searchsorted(escape_indices, block_bounds)),
    )


def _choose_selectors(
    ids: np.ndarray, escape_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, greedily minimising bits per id.

    The loop is vectorised across blocks: each iteration advances every block by one word.
    """
    # The uint8 prefix sums overflow, but differences stay correct as a word has at most 240 ids.
    escape_cumsum = np.zeros((len(SLOTS_PER_SELECTOR), len(ids) + 1), np.uint8)
    np.cumsum(
        ids >= _ESCAPE_THRESHOLDS[:, None],
        axis=1,
        dtype=np.uint8,
        out=escape_cumsum[:, 1:],
    )
    row_offsets = np.arange(len(SLOTS_PER_SELECTOR)) * escape_cumsum.shape[1]
    # Zero-run selectors have no slot bits to mark an escape, so make the cost prohibitive.
    escape_costs = np.where(BITS_PER_SLOT > 0, escape_bits, 2**20).astype(np.float32)

    selectors = np.full(len(ids), -1, np.int8)
    cursors = np.arange(0, len(ids), IDS_PER_BLOCK)
    block_ends = np.minimum(cursors + IDS_PER_BLOCK, len(ids))
    while len(cursors):
        used_slots = np.minimum(SLOTS_PER_SELECTOR, (block_ends - cursors)[:, None])
        flat_indices = row_offsets + cursors[:, None]
        n_escapes = escape_cumsum.take(flat_indices + used_slots) - escape_cumsum.take(
            flat_indices
        )
        selectors[cursors] = np.argmin(
            (64 + n_escapes * escape_costs) / used_slots, axis=1
        )
        cursors = cursors + SLOTS_PER_SELECTOR[selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    starts = np.flatnonzero(selectors >= 0)
    return starts, selectors[starts].astype(np.intp)


def _compute_bit_shifts(selectors: np.ndarray, used_slots: np.ndarray) -> np.ndarray:
    return positions_in_row(used_slots).view(np.uint64) * np.repeat(
        BITS_PER_SLOT[selectors], used_slots
    )

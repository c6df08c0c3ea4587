"""A minimal perfect hash over one shard of digests.

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys move on to the next level's
smaller bitmap. A key's slot is its rank (the number of set bits before its own), so n keys fill exactly n slots,
at under four bits per key (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

import math

import numpy as np

from linkdrift.llm.arrays import mix64

BITS_PER_KEY = 2


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build one bitmap per level. `keys` must be distinct, each a row of unsigned 64-bit words."""
    levels = []
    while len(keys):
        num_bits = 64 * math.ceil(BITS_PER_KEY * len(keys) / 64)
        positions = _hash_positions(keys, len(levels), num_bits)
        is_singleton = np.bincount(positions, minlength=num_bits) == 1
        levels.append(np.packbits(is_singleton).tobytes())
        keys = keys[~is_singleton[positions]]
    return levels


def find_slots(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Return the slot of each key. A key outside the original key set gets an arbitrary slot."""
    slots = np.zeros(len(keys), np.int64)
    unresolved, slot_offset = np.arange(len(keys)), 0
    for level, bitmap in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        positions = _hash_positions(keys[unresolved], level, len(bits))
        found = bits[positions]
        slots[unresolved[found]] = slot_offset + np.cumsum(bits)[positions[found]] - 1
        unresolved = unresolved[~found]
        slot_offset = slot_offset + int(bits.sum())
    return slots


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes = mix64(hashes + word)
    return (hashes % num_bits).astype(np.int64)

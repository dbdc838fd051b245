"""A minimal perfect hash function over distinct digests.

This follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets"
(2017). Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys
are rehashed at the next level. A key's slot is its rank: the number of set bits before its own.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazecast.llm.batches import sizes_to_offsets, hash_values

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to the slots 0 to n - 1, using about 3.3 bits per key."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: pa.Array) -> "PerfectHash":
        """Build a perfect hash function for the given binary keys, which must be distinct."""
        if len(keys.unique()) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            bit_positions = _places(keys, len(levels), size)
            levels.append(np.bincount(bit_positions, minlength=size) == 1)
            keys = keys.filter(~levels[-1][bit_positions])
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *levels]))
        return cls([len(level) for level in levels], bits.tobytes())

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to an arbitrary slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            pairwise(sizes_to_offsets(self.level_sizes))
        ):
            bit_positions = start + _places(keys.take(pending), level, stop - start)
            slots[pending] = self._slot_of_bit[bit_positions]
            pending = pending[slots[pending] < 0]
        return slots

    @cached_property
    def _slot_of_bit(self) -> np.ndarray:
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8))
        return np.cumsum(is_set, dtype=np.int32) * is_set - 1


def _places(keys: pa.Array, level: int, size: int) -> np.ndarray:
    return (hash_values(keys, seed=level) % np.uint64(size)).astype(np.int64)

"""A minimal perfect hash function built from cascading bit arrays (Limasset et al., 2017)."""

from collections.abc import Sequence

import numpy as np

from larder.llm.hashing import mix64

# Bits allocated per remaining key at each level. The total across levels is about 3.3 bits per key.
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct 128-bit keys, the rows of an unsigned ``(n, 2)`` array, to ``range(n)``.

    Each key sets a bit in the first level where it has no collision. Its slot is the rank of that
    bit, i.e. the number of set bits before it. The keys themselves are not stored.
    """

    def __init__(self, words: np.ndarray, level_words: Sequence[int]):
        self.words = words
        self.level_words = list(level_words)
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ones_before = popcounts.cumsum() - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = [np.empty(0, np.uint64)]
        while len(keys):
            if len(levels) > 64:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _bit_positions(keys, len(levels) - 1, n_words).astype(np.int64)
            has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(np.concatenate(levels), [len(level) for level in levels[1:]])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, word_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words):
            word, bit = np.divmod(
                _bit_positions(keys[pending], level, n_words), np.uint64(64)
            )
            word = word.astype(np.int64) + word_offset
            mask = np.uint64(1) << bit
            is_set = self.words[word] & mask != 0
            ranks = self._ones_before[word] + np.bitwise_count(
                self.words[word] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(
        64 * n_words
    )

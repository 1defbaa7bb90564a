"""Words of a text for matching: lower case, punctuation as separators."""

from __future__ import annotations

import string

import numpy as np

_FOLD = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fold(raw: bytes) -> bytes:
    """UTF-8 text with A-Z in lower case and ASCII punctuation as spaces; offsets stay."""
    return raw.translate(_FOLD)


def gram_keys(ids: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit key for each run of k word numbers; equal runs have equal keys."""
    n = len(ids) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(k):
        keys = (keys ^ ids[i : i + n].astype(np.uint64)) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys


class KeySet:
    """Membership of many 64-bit keys at once: a bit table first, then the sorted keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bits = np.zeros(1 << 20, bool)
        self.bits[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Positions in `keys` whose key is in the set."""
        near = np.flatnonzero(self.bits[(keys >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, keys[near]), len(self.keys) - 1)
        return near[self.keys[place] == keys[near]]

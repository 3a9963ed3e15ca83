"""Counting numeric keys in tasks before they are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HELD = 1 << 22


class Tally:
    """Counts of 64-bit keys; adds up what it holds whenever that grows past a few million keys."""

    def __init__(self):
        self.keys, self.counts, self.held = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys.astype(np.int64))
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > HELD:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.keys) != 1:
            keys, at = np.unique(np.concatenate([np.zeros(0, np.int64), *self.keys]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([np.zeros(0), *self.counts]), len(keys)).astype(np.int64)
            self.keys, self.counts, self.held = [keys], [counts], 0
        return self.keys[0], self.counts[0]

    def batches(self, names: list[str], rows: int = 1 << 18):
        keys, counts = self.merge()
        for i in range(0, len(keys), rows):
            yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + rows]), pa.array(counts[i:i + rows])], names)

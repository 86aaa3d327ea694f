"""Split whole Arrow batches of text into hashed words with array operations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = 0x0D6E8FEB86659FD9, 0x20761D6478BD642F  # of two independent hashes
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _factors(bits: int, seed: int) -> np.ndarray:
    """Random odd numbers for the first 2^bits places of a sequence."""
    return mixed(np.arange(1 << bits, dtype=np.uint64) * _STEP + np.uint64(seed)) | np.uint64(1)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes of separate ranges of any length: sums of values times random numbers, one for each place.

    The factors follow no rule, unlike powers of a base, so regular sequences don't cancel out.
    """
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    items = np.arange(sizes.sum())
    factors = _factors(int(sizes.max(initial=0)).bit_length(), seed)
    terms = values[items + np.repeat(starts - begins, sizes)] * factors[items - np.repeat(begins, sizes)]
    found, full = np.zeros(len(sizes), np.uint64), sizes > 0
    if full.any():
        found[full] = np.add.reduceat(terms, begins[full])
    return mixed(found + sizes.astype(np.uint64) * _STEP)


def run_hashes(values: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of ``size`` values, put together from runs of 1, 2, 4, ... values."""
    runs, width, found, done = mixed(values + np.uint64(seed)), 1, None, 0
    count = max(len(values) - size + 1, 0)
    while count:
        if size & width:
            part = runs[done:done + count]
            found = part if found is None else mixed(found * np.uint64(3) + part)
            done += width
        if 2 * width > size:
            return found
        runs = mixed(runs[:-width] * np.uint64(3) + runs[width:])
        width *= 2
    return np.zeros(0, np.uint64)


@dataclass
class Words:
    """The words of some texts: hashes, byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def whole(self, second: bool = False) -> np.ndarray:
        """The hash of each text's word sequence; ``second`` gives an independent one."""
        return sequence_hashes(self.hashes, self.bounds[:-1], self.bounds[1:], _SEEDS[second])

    def runs(self, starts: np.ndarray, ends: np.ndarray, size: int, second: bool = False) -> np.ndarray:
        """Hashes of the runs that ``windows(size)`` gives, or of some of them."""
        found, full = np.empty(len(starts), np.uint64), ends - starts == size
        if full.any():
            found[full] = run_hashes(self.hashes, size, _SEEDS[second])[starts[full]]
        found[~full] = sequence_hashes(self.hashes, starts[~full], ends[~full], _SEEDS[second])
        return found

    def windows(self, size: int, shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``size`` words inside one text, and where each text's begin.

        With ``shorter``, a text of fewer words has its whole sequence as one run.
        """
        words = np.diff(self.bounds)
        counts = np.maximum(words - size + 1, (words > 0) if shorter else 0)
        begins = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(begins[-1]) + np.repeat(self.bounds[:-1] - begins[:-1], counts)
        return starts, np.minimum(starts + size, np.repeat(self.bounds[1:], counts)), begins


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of texts without nulls; ``lower`` folds A to Z."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    folded = _LOWER[data] if lower else data
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word ends where its text ends
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return Words(data, sequence_hashes(_BYTES[folded], starts, ends), starts, ends, np.searchsorted(starts, offsets))

"""Hash the word shingles of many texts at once.

Texts come as Arrow strings, so all steps run over the raw bytes of a batch
with NumPy.  Words are runs of anything but ASCII white space; only A-Z is
read without regard to case.  A shingle is ``width`` words in a row; a text
with fewer words is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillsight.executor import ship_by_value

ship_by_value(__name__)

#: Bytes hashed at once, about; a longer text is hashed alone.
CHUNK = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
IS_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
# A random number per byte, and an odd base with its inverse, all modulo 2^64.
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Shingler:
    """Hashes shingles; keeps the powers it needs for the longest chunk so far."""

    def __init__(self, width: int):
        self.width = width
        self.up = self.down = np.ones(1, np.uint64)
        self.weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text, in order."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
            yield from self._chunk(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last

    def _chunk(self, data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        if len(self.up) <= len(data):
            self.up, self.down = _powers(BASE, len(data) + 1), _powers(INVERSE, len(data) + 1)
        space = np.ones(len(data) + 1, bool)
        space[:-1] = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[ends[:-1]] = True
        after_space = np.r_[True, space[:-1]]
        starts = np.flatnonzero(~space & (after_space | begins))
        begins[ends[-1]] = True
        stops = np.flatnonzero(~space[:-1] & (space[1:] | begins[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * self.up[: len(data)], out=sums[1:], dtype=np.uint64)
        words = mix((sums[stops] - sums[starts]) * self.down[starts] + (stops - starts).astype(np.uint64))
        of_text = np.searchsorted(starts, ends)
        count = max(0, len(words) - self.width + 1)
        joined = np.zeros(count, np.uint64)
        for k, weight in enumerate(self.weights):
            joined += words[k : k + count] * weight
        joined = mix(joined)
        for a, b in zip(of_text[:-1], of_text[1:]):
            if b - a >= self.width:
                yield np.unique(joined[a : b - self.width + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * self.weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)

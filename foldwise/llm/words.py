"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than the ASCII white space (space and 0x09 to
0x0D) in the UTF-8 text after A-Z are lower-cased.  Hashes depend only on the
bytes, so every task and every run gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

SHINGLE = 5
#: Texts are hashed in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class WordList:
    """The words of a list of texts: hashes, byte positions and where each text's words begin."""

    def __init__(self, texts: Iterable[str | bytes | None], lower: bool = True):
        raw = [t.encode("utf-8", "replace") if isinstance(t, str) else bytes(t or b"") for t in texts]
        self.buffer = b"\n".join(raw) + b"\n"
        data = self.buffer.lower() if lower else self.buffer
        codes = np.frombuffer(data, np.uint8)
        edge = np.flatnonzero(np.diff(~_SPACE[codes], prepend=False))
        self.starts, self.ends = edge[::2], edge[1::2]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        self.text_starts = np.concatenate(([0], np.cumsum(sizes)))
        #: Word i of text t is self.hashes[self.offsets[t] + i].
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        terms = (codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        shift = _powers(_INVERSE, len(codes))[self.starts]
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * shift)

    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
        """Hash and position of every window of `size` words that lies within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * _BASE + self.hashes[i : i + n]
        owner = self.owners()
        at = np.flatnonzero(owner[:n] == owner[size - 1 :])
        return mix(total[at]), at

    def shingle_sets(self, size: int = SHINGLE) -> list[np.ndarray]:
        """Each text's distinct shingles, sorted.

        A text with fewer words than `size` has its whole word sequence as its only
        shingle; a text without words has none.
        """
        hashes, at = self.windows(size)
        cuts = np.searchsorted(at, self.offsets)
        out = []
        for t in range(len(self.offsets) - 1):
            first, last = self.offsets[t], self.offsets[t + 1]
            if last - first >= size:
                out.append(np.unique(hashes[cuts[t] : cuts[t + 1]]))
            elif last > first:
                whole = np.array([last - first], np.uint64)
                for i in range(first, last):
                    whole = mix(whole * _BASE + self.hashes[i : i + 1])
                out.append(whole)
            else:
                out.append(np.empty(0, np.uint64))
        return out


def slices(frames: Iterator[pd.DataFrame], text_col: str = "text") -> Iterator[pd.DataFrame]:
    """Cut incoming frames so that the texts of each slice take about SLICE_BYTES at most."""
    for frame in frames:
        sizes = frame[text_col].str.len().fillna(0).to_numpy(np.int64)
        group = np.cumsum(sizes) // SLICE_BYTES
        for first, last in _runs(group):
            yield frame.iloc[first:last]


def _runs(group: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    return ((a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)

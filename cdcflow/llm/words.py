"""Words of whole columns of texts as 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_classes(separators: bytes) -> np.ndarray:
    """A table from UTF-8 byte to word byte: 0 for the separators, A-Z lower-cased, others as they are.

    A NUL that is no separator becomes 255, which no text holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs without ASCII white space.
SPACED = byte_classes(bytes([32, *range(9, 14)]))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTERED = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[0] = 0
_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    if _powers.get("n", 0) < n:
        n = max(n, 2 * _STEP)
        tables = []
        for x in (_BASE, _INVERSE):
            t = np.full(n, x, dtype=np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        _powers.update(n=n, tables=tables)
    return _powers["tables"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """hashes: one per word of all texts in order; first: index of each text's first word, and the total at the end;
    start, end: byte positions of each word within its own text."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words that lie in one text, by first word, and whether each word starts such a run."""
        if len(self.hashes) < n:
            return np.zeros(len(self.hashes), np.uint64), np.zeros(len(self.hashes), bool)
        h = np.zeros(len(self.hashes), np.uint64)
        m = len(h) - n + 1
        for i in range(n):
            h[:m] = h[:m] * np.uint64(_BASE) + self.hashes[i : m + i]
        counts = np.diff(self.first)
        left = np.repeat(self.first[1:], counts) - np.arange(len(h))
        return mix(h), left >= n


def hashed_words(texts: pa.Array | pa.ChunkedArray, classes: np.ndarray) -> Words:
    """Split all texts at the separators of `classes` and hash each lower-cased word. A null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at, stop, found = int(bounds[0]), int(bounds[-1]), []
    while at < stop:
        step = _STEP
        while True:
            to = min(at + step, stop)
            c = classes[data[at:to]]
            opens = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, to, "left")] - at
            if to < stop:  # cut behind the last separator or before the last text's start
                gaps = np.flatnonzero(c == 0)
                cut = max(gaps[-1] + 1 if len(gaps) else 0, opens[-1] if len(opens) else 0)
                if not cut:
                    step *= 2
                    continue
                c, opens = c[:cut], opens[opens < cut]
            break
        inside = c != 0
        breaks = np.zeros(len(c) + 1, bool)
        breaks[0] = breaks[-1] = True
        breaks[opens] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | breaks[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | breaks[1:-1]
        s, e = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        powers, inverses = _power_tables(len(c) + 1)
        sums = np.zeros(len(c) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[c] * powers[: len(c)], out=sums[1:])
        found.append((mix((sums[e] - sums[s]) * inverses[s]), s + at, e + at))
        at += len(c)
    hashes, s, e = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    first = np.searchsorted(s, bounds, "left")
    base = np.repeat(bounds[:-1], np.diff(first))
    return Words(hashes, first, s - base, e - base)


def in_parts(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so memory doesn't follow the length of texts."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
            stop = max(stop, at + 1)
            yield batch.slice(at, stop - at)
            at = stop

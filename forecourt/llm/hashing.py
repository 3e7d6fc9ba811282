"""Vectorised 64-bit hashes of words, shingles and byte strings within a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread one-to-one function of 64-bit numbers for each seed."""
    x = x.astype("u8") + np.uint64((int(seed) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(256), 7)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    n = 1 << bits
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n, base, dtype="u8")
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    power, inverse = _powers(max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype="u8")
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype("u8"))


def chunks(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``size`` bytes of its column ``text``, never inside a text."""
    if batch.num_rows:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // size
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)

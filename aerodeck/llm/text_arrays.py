"""Words and hashes of whole columns of texts as numpy arrays.

A column's UTF-8 bytes lie in one array, so words are found and hashed for
many documents at once. Hashes are polynomials over random byte codes modulo
2**64: one running sum gives the hash of any span, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(7)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones((2, 1), dtype=np.uint64)

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
NOT_LETTER_OR_DIGIT = NOT_LETTER & ~np.isin(np.arange(256), range(48, 58))


def blocks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``limit`` bytes.

    Yields the first row's index, the bytes, and where each document begins
    (with the end as last entry). A null is an empty text.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, ...]:
    """Start, end and document of every run of bytes that are not separators."""
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def running_hash(data: np.ndarray) -> np.ndarray:
    """The sums from which ``span_hash`` takes the hash of any span of ``data``."""
    global _powers
    if _powers.shape[1] <= len(data):
        factors = np.full((2, max(len(data) + 1, 1 << 20)), _BASE, dtype=np.uint64)
        factors[1] = pow(_BASE, -1, 2**64)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0, : len(data)], out=sums[1:])
    return sums


def inverse_powers(count: int) -> np.ndarray:
    """Factors that make hashes at positions 0 to ``count`` comparable; call ``running_hash`` first."""
    return _powers[1, :count]


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes."""
    return mix((sums[ends] - sums[starts]) * _powers[1, starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, document: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``size`` words; a shorter text is one shingle of all its words."""
    counts = np.bincount(document) if len(document) else np.zeros(0, dtype=np.int64)
    n = len(hashes)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        same = np.zeros(n, dtype=bool)
        same[: n - k] = document[k:] == document[: n - k] if k else True
        total[same] += mix(hashes[k:][same[: n - k]] + np.uint64(k + 1))
    first = np.ones(n, dtype=bool)
    first[1:] = document[1:] != document[:-1]
    last = np.cumsum(counts)[document] if n else np.zeros(0, dtype=np.int64)
    keep = (np.arange(n) + size <= last) | (first & (counts[document] < size) if n else first)
    return mix(total[keep]), document[keep]


def windows(texts: pa.Array, separator: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``blocks``, but a text far over ``limit`` comes in several parts, each ending at a separator.

    The parts follow each other with the same first row.
    """
    for row, data, offsets in blocks(texts, limit):
        at = 0
        while len(data) - at > 2 * limit:
            end = at + limit
            while end < len(data) and not (found := separator[data[end : end + limit]]).any():
                end += limit
            end = min(len(data), end + int(np.argmax(found)) if end < len(data) else end)
            yield row, data[at:end], np.array([0, end - at])
            at = end
        yield row, data[at:], offsets if at == 0 else np.array([0, len(data) - at])


def expand(begins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of the lists ``rows``: to which of ``rows`` each belongs, and its place; list i begins at ``begins[i]``."""
    sizes = begins[rows + 1] - begins[rows]
    owner = np.repeat(np.arange(len(rows)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[rows][owner]

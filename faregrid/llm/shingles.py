"""Hashed word shingles of whole texts, computed on arrays for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: ASCII white space separates words: tab, line feed, vertical tab, form feed, carriage return, space.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 16
#: Texts are hashed together up to this many bytes, which bounds the arrays.
BLOCK_BYTES = 1 << 20


def _powers(base: int) -> np.ndarray:
    return np.array([pow(base, i, 1 << 64) for i in range(_STEP)], dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``data`` (A-Z lower-cased), and the byte where each word starts."""
    a = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[a], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Prefix sums of byte * BASE^(position in block); a word's hash is a difference of two, shifted back.
    # Positions restart at every block, so the sums of a word over a block border are put together below.
    n = len(a)
    weighted = (a.astype(np.uint64) + np.uint64(1)) * np.resize(_POWERS, n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * _INVERSES[starts % _STEP]
    crossing = np.flatnonzero(starts // _STEP != (ends - 1) // _STEP) if len(starts) else starts
    for w in crossing:
        piece = a[starts[w] : ends[w]].astype(np.uint64) + np.uint64(1)
        total, shift = 0, 1
        for at in range(0, len(piece), _STEP):
            part = int((piece[at : at + _STEP] * _POWERS[: len(piece) - at]).sum(dtype=np.uint64))
            total = (total + part * shift) & (2**64 - 1)
            shift = shift * pow(_BASE, _STEP, 1 << 64) & (2**64 - 1)
        hashes[w] = total
    return mix(hashes), starts


def _blocks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def shingle_sets(texts: Sequence[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer than ``words`` words has one shingle, the whole
    sequence; a null text or one without words has none.
    """
    weights = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(words)]
    for block in _blocks(texts):
        hashes, starts = word_hashes(b" ".join(block))
        offsets = np.concatenate(([0], np.cumsum([len(b) + 1 for b in block])))
        bounds = np.searchsorted(starts, offsets)
        full = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i, weight in enumerate(weights):
            full += hashes[i : i + len(full)] * weight
        full = mix(full)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            n = hi - lo
            if n >= words:
                s = np.sort(full[lo : hi - words + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif n:
                total = sum(int(h) * int(w) for h, w in zip(hashes[lo:hi], weights)) & (2**64 - 1)
                yield mix(np.array([total], dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)

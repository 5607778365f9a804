"""Hashed word shingles of whole texts, computed over a block of texts at once.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, after A-Z are
lower-cased. A text's set holds its distinct runs of ``width`` words; a text
of fewer words has its whole word sequence as one shingle; a text without
words, or a null text, has an empty set.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.random.default_rng(20_250_106).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next block."""
    global _powers
    if len(_powers[0]) < size:
        steps = np.ones((2, 1 << size.bit_length()), np.uint64)
        steps[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        _powers = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The sorted 64-bit shingle hashes of each text."""
    parts = [b"" if text is None else text.encode("utf-8", "surrogatepass").lower() for text in texts]
    raw = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    if not len(raw):
        return [np.zeros(0, np.uint64) for _ in texts]
    blank = _BLANK[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    power, inverse = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * power[: len(raw)], dtype=np.uint64, out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    first = np.searchsorted(starts, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k : k + len(runs)]
    runs = mixed(runs)
    found = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            found.append(np.unique(runs[low : high - width + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            with np.errstate(over="ignore"):
                for word in words[low:high]:
                    whole = whole * _STEP + word
            found.append(mixed(np.array([whole])))
        else:
            found.append(np.zeros(0, np.uint64))
    return found

"""Hashing, winnowing and span utilities for a single sequence of bytes or words."""

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values to scramble their order."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window that depends only on the window's contents."""
    hashes = values.astype(np.uint64, copy=False)
    for step in _doubling_steps(window_size):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def winnow(hashes: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the minimum hash in each sliding window, taking the leftmost on a tie.

    Returns the selected positions and the first window that selected each. Identical windows make
    the same selection at any offset (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).
    """
    packed = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        packed = np.minimum(packed[:-step], packed[step:])
    first_windows = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    return (packed[first_windows] & _LOW_32_BITS_MASK).astype(
        np.int32
    ), first_windows.astype(np.int32)


def _doubling_steps(window_size: int) -> Iterator[int]:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        yield step
        covered += step


def compute_digests(strings: Iterable[bytes]) -> np.ndarray:
    """Return 128-bit hashes as two rows of 64-bit halves. Collisions are negligible at this width."""
    digests = b"".join(map(xxhash.xxh3_128_digest, strings))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each pair of start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def without_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return `data` with `spans` removed. The spans must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

"""Word-shingle sets as 64-bit hashes, and their fast similarity sketches.

A sketch has `size` coordinates. In round r every element of the set is thrown
into one hashed bin with the value (r, hash); each bin keeps its smallest value.
The first `size` rounds throw elements at random bins and the next `size` rounds
throw all elements into one bin each, so every coordinate is filled after at most
2 * size rounds, and after one or two for sets much larger than the sketch. Two
sets agree in each coordinate with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import xxhash

U64 = np.uint64
EMPTY = U64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser applied to every element (wrap-around arithmetic)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the `width`-word shingles of `text`.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer than
    `width` words is one shingle; a NULL text or one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, U64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), U64, len(tokens))
    span = min(width, len(tokens))
    count = len(tokens) - span + 1
    total = np.full(count, U64(span))
    for offset in range(span):
        total = mix(total + hashed[offset:offset + count])
    return np.unique(total)


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a non-empty set of hashes: `size` values, `size` a power of two."""
    bins = np.full(size, EMPTY)
    step = max(1, 2 * size // len(elements))
    start = 0
    while start < 2 * size:
        stop = min(start + step, size if start < size else 2 * size)
        rounds = np.arange(start, stop, dtype=U64)[:, None]
        thrown = mix(elements[None, :] + mix(rounds + U64(1)))
        value = (rounds << U64(48)) | (thrown >> U64(16))
        if start < size:
            np.minimum.at(bins, (thrown & U64(size - 1)).astype(np.intp).ravel(), value.ravel())
        else:
            lowest = value.min(axis=1)
            bins[start - size:stop - size] = np.minimum(bins[start - size:stop - size], lowest)
        if bins.max() != EMPTY:
            break
        start = stop
    return bins


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of `rows` consecutive coordinates; the band's number is part of it."""
    bands = sketch.reshape(-1, rows)
    key = np.arange(len(bands), dtype=U64)
    for column in range(rows):
        key = mix(key + bands[:, column])
    return key

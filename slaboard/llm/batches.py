"""Arrow helpers that the text operators share inside Python workers.

Operators get columns of texts batch by batch. They cut each batch into slices of about
a megabyte, so that working memory follows the slice and not the batch, and hash words with array
arithmetic over the UTF-8 bytes instead of a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

# For each byte: itself for digits, lower-case letters and parts of non-ASCII characters, the
# lower-case letter for A-Z, and 0 for everything that separates words.
WORD_BYTES = np.array(
    [b if b >= 0x80 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], dtype=np.uint8
)
_TO_WORDS = bytes(b or 32 for b in WORD_BYTES.tolist())
_STRETCH = 1 << 16


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, nulls as empty texts, cut after about ``size`` bytes (one text at least).
    What earlier batches took then goes back to the system, as workers outlive their tasks."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array end to end, and the offsets of the texts in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not offsets[-1] - offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def plain_words(text: str) -> bytes:
    """The text's words (see :func:`word_hashes`) with a space before, between and after them."""
    return b" %s " % b" ".join(text.encode().translate(_TO_WORDS).split())


def _first_powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


# A power is the product of one from each of a base's two short tables: for the place in a stretch
# of the data, and for the stretch. So no table grows with the longest text that a worker has met.
_LOW = {int(base): _first_powers(base, _STRETCH) for base in (_BASE, _INVERSE)}


def _stretches(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of each of the ``n`` first places' stretch starts."""
    return _first_powers((_LOW[int(base)][-1:] * base)[0], n // _STRETCH + 1)


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    return np.multiply.outer(_stretches(base, n), _LOW[int(base)]).ravel()[:n]


def _power_at(base: np.uint64, places: np.ndarray, n: int) -> np.ndarray:
    """``base`` to the powers ``places``, all at most ``n``."""
    return _stretches(base, n)[places // _STRETCH] * _LOW[int(base)][places % _STRETCH]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and n+1 offsets that say which words each text has.

    A word is a longest run of letters, digits and non-ASCII characters, compared without the
    case of A-Z; another table of ``word_bytes`` makes other words. The hash is a polynomial over its bytes: with running sums of byte times power,
    each word costs one subtraction and one product, however long it is.
    """
    data, offsets = text_bytes(texts)
    data = word_bytes[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    first = inside[1:] & ~inside[:-1]
    first[offsets[:-1]] |= inside[1:][offsets[:-1]]  # a text's start ends the word before it
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    last[cut] |= inside[cut]
    ends = np.flatnonzero(last)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_at(_INVERSE, starts, len(data)))
    return hashes, np.searchsorted(starts, offsets)

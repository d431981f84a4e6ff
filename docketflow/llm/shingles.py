"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed with numpy."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240607)
#: A random value for each byte; upper-case ASCII letters share the value of their lower-case form.
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything but ASCII letters, digits and characters beyond ASCII.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grown(factor: int, size: int) -> np.ndarray:
    """factor ** 0 .. factor ** (size - 1), modulo 2 ** 64."""
    steps = np.full(size, factor, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; quicker than ``numpy.unique`` on short arrays."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def word_hashes(text: str | None, separators: np.ndarray = WHITE_SPACE, stem: int = 0) -> np.ndarray:
    """A hash for each word of the text, in order; words are runs without separators.

    ``separators`` marks bytes, by default ASCII white space.  With ``stem``, only so many leading bytes
    of each word count.  A word's hash is a polynomial in its bytes, read off running sums, so no Python
    loop runs over the words.
    """
    global _powers, _inverses
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    if len(data) >= len(_powers):
        size = max(1 << 16, 2 * len(data))
        _powers, _inverses = _grown(_BASE, size), _grown(_BASE_INVERSE, size)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if stem:
        ends = np.minimum(ends, starts + stem)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _inverses[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of so many words, sorted by hash.

    A text with fewer words gives its whole word sequence as its only shingle; one without words,
    or null, gives none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    rolled = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(_BASE) + hashes[i : i + len(rolled)]
    return distinct_sorted(mixed(rolled))

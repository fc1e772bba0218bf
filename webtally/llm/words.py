"""Hashes of the words and word shingles of a text, computed over whole byte arrays.

Words are the runs between ASCII white space (space and \\x09-\\x0D), with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses modulo 2**64
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse, kept as far as the longest slice so far needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up = _powers(_BASE, size)
            cls.down = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), size)
        return cls.up, cls.down


def mixed(h: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of `h`; distinct inputs stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each of the byte spans from `starts` to `ends`."""
    up, down = _Powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def slices(data: bytes) -> Iterator[bytes]:
    """`data` in slices of about a megabyte that end at white space, to bound the arrays made from one."""
    at = 0
    while len(data) - at > _SLICE:
        end = max(data.rfind(c, at, at + _SLICE) for c in (b" ", b"\n"))
        if end <= at:
            found = [x for c in (b" ", b"\n") if (x := data.find(c, at + _SLICE)) >= 0]
            end = min(found, default=len(data))
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word, in order; none for null or empty text."""
    found = []
    for part in slices((text or "").encode("utf-8", "surrogatepass").lower()):
        codes = np.frombuffer(part, np.uint8)
        word = np.concatenate(([False], ~_SPACE[codes], [False]))
        edges = np.flatnonzero(word[1:] != word[:-1])
        if len(edges):
            found.append(span_hashes(codes, edges[::2], edges[1::2]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of `words` words; of the whole text if it has fewer."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = runs * _BASE + hashes[i : i + n]
    return np.unique(mixed(runs))

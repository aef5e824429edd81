"""Fast per-word work inside tasks.

Running text repeats its words, so whatever depends on one word alone (its
hash, its token ids) is worked out once per distinct word and worker process
and then looked up. The tables are emptied when full and leave out very long words,
and a worker keeps the tables of one kind of work at a time. That bounds memory and
changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


#: Longer words, such as whole texts without blanks, aren't remembered.
LONGEST_WORD = 100

_held: dict = {}


def held(make: Callable, *args):
    """What `make(*args)` returns, made once per worker process. Workers outlive
    stages, so what they held for other work is let go first."""
    if (make, args) not in _held:
        _held.clear()
        _held[make, args] = make(*args)
    return _held[make, args]


class WordValues(dict):
    """A dictionary that works out a missing word's value and remembers it."""

    def __init__(self, value: Callable, most: int = 300_000):
        super().__init__()
        self.value, self.most = value, most

    def __missing__(self, word):
        if len(word) > LONGEST_WORD:
            return self.value(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = found = self.value(word)
        return found


def _hashes() -> WordValues:
    return WordValues(lambda word: xxhash.xxh3_64_digest(word.encode("utf-8", "surrogatepass")))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.frombuffer(b"".join(map(held(_hashes).__getitem__, words)), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def word_shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` lower-cased words.
    A shorter text is one run; a text without words has none."""
    hashes = word_hashes((text or "").lower().split())
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    runs = hashes[:n]
    for i in range(1, width):
        runs = mix(runs) + hashes[i : i + n]
    return distinct(mix(runs))


def byte_lengths(texts: pa.Array) -> list[int]:
    """The size of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_pylist()


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Cuts consecutive items into runs of at most `most` in total size; a
    larger item is a run of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)

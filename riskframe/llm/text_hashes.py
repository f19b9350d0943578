"""Word and shingle hashes of many texts at once, on numpy arrays of their bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
_SHINGLE_ODD = 0xC2B2AE3D27D4EB4F
_WORD_SPACE = np.zeros(256, bool)
_WORD_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: How to drop what this process remembers for its next tasks, by the kind of work that needs it.
_remembered: dict[str, Callable[[], None]] = {}


def _make_room(kind: str, forget: Callable[[], None] | None) -> None:
    """Drop what other kinds of work remember."""
    for other in [name for name in _remembered if name != kind]:
        _remembered.pop(other)()
    if forget:
        _remembered[kind] = forget


def _return_free_memory() -> None:
    """Hand the C library's free memory to the system, where the library can do that."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(work: Callable[..., Iterator], forget: Callable[[], None] | None = None) -> Callable[..., Iterator]:
    """Give memory back when a task's work ends.

    Arrow and the C library keep what batches of long texts took, and worker
    processes live on: over many jobs each would hold the most that any of them needed. What
    the work remembers between its own tasks is dropped by ``forget`` when the
    process turns to other work.
    """
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        _make_room(work.__qualname__, forget)
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            _return_free_memory()

    return run


def in_blocks(texts: Sequence[str | None], max_chars: int = 400_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``max_chars`` characters together; a longer text is a range of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > max_chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between white space, A-Z in lower case, and where each text's words begin in them.

    The second array has one entry more than there are texts. Null texts have no words.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = _LOWER[np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)]
    ends_at = 1 + np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    space = _WORD_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # polynomial hashes from running sums: a word's value is its part of the sum, shifted back to the first power
    powers = np.full(len(data), _ODD, np.uint64)
    powers[0] = 1
    back = np.full(len(data), pow(_ODD, -1, 1 << 64), np.uint64)
    back[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers))])
    hashes = mix((sums[stops] - sums[starts]) * np.cumprod(back)[starts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends_at)])


def shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a text with fewer words is one run."""
    words, bounds = hash_words(texts)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_SHINGLE_ODD) + words[i: i + len(runs)]
    runs = mix(runs)
    found = []
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        if stop - start >= size:
            found.append(np.unique(runs[start: stop - size + 1]))
        else:
            whole = np.full(min(1, stop - start), stop - start, np.uint64)
            for i in range(start, stop):
                whole = whole * np.uint64(_SHINGLE_ODD) + words[i]
            found.append(mix(whole))
    return found

"""Word shingles of texts as 64-bit numbers, for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cyclotab.llm.common import mixed

WORDS = 5
GROUP_BYTES = 1 << 20

_BYTES = np.arange(256)
_GAP = np.isin(_BYTES, [32, *range(9, 14)])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, with A-Z as a-z: a polynomial of its bytes."""
    inside = ~_GAP[text]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, lengths = edges[::2], np.diff(edges)[::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _FACTOR))
    return starts, mixed(np.add.reduceat(_LOWER[text[inside]] * powers[place], first) + lengths.astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``words`` words as sorted numbers. A text of
    fewer words has one shingle, all of its words; without words it has none."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield from _sets(group, words)
            group, size = [], 0
    yield from _sets(group, words)


def _sets(group: list[bytes], words: int) -> Iterator[np.ndarray]:
    starts, hashes = _word_hashes(np.frombuffer(b" ".join(group), np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(raw) + 1 for raw in group]))
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * _FACTOR + hashes[k:k + len(runs)]
    runs = mixed(runs)
    start = 0
    for end in ends.tolist():
        if end - start >= words:
            yield np.unique(runs[start:end - words + 1])
        else:
            run = np.zeros(1, np.uint64)
            for h in hashes[start:end]:
                run = run * _FACTOR + h
            yield mixed(run + np.uint64(end - start)) if end > start else np.empty(0, np.uint64)
        start = end

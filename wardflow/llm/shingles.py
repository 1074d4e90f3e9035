"""Sets of word n-grams of texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardflow.llm.common import mixed, span_hashes

_GAP = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_TURN = np.uint64(0x9E3779B97F4A7C15)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with A-Z lower-cased, each word's start and end, and each text's bounds among the words."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_GAP[data]
    starts = solid[1:-1] & ~solid[:-2]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    starts[inner] = solid[1:-1][inner]
    starts = np.flatnonzero(starts)
    ends = np.flatnonzero(solid[1:-1] & ~solid[2:]) + 1
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    cut = np.unique(cut[solid[1:-1][cut] & solid[1:-1][cut - 1]])  # texts that meet without white space
    ends = np.sort(np.concatenate([ends, cut])) if len(cut) else ends
    return _LOWER[data], starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams, sorted.  Fewer words count as one n-gram."""
    data, starts, ends, at = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    rolled = words
    parts = [words]
    for k in range(1, n):
        rolled = mixed(rolled[:-1] * _TURN + words[k:]) if len(words) > k else np.zeros(0, np.uint64)
        parts.append(rolled)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        size = min(b - a, n)
        yield np.unique(parts[size - 1][a:b - size + 1]) if size else words[:0]

"""Burrows-Wheeler transforms of shards of text, merged to find the strings that they share."""

from __future__ import annotations

import numpy as np


def sorted_places(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text``, closed to a ring, in the order of at least the ``depth`` bytes from there."""
    n, span = len(text), 8
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.roll(text, -k)
    while True:
        order = np.argsort(key, kind="stable")
        found = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate(([0], np.cumsum(found[1:] != found[:-1]))).astype(np.uint64)
        if span >= depth or rank[order[-1]] == n - 1:
            return order
        key = rank * np.uint64(n) + np.roll(rank, -span)
        span *= 2


def _letters(shards: list[np.ndarray], orders: list[np.ndarray], width: int) -> tuple[np.ndarray, int]:
    """The transforms of all shards, one after the other, and how many bytes one of their letters stands for.

    A letter is what precedes a place: as many bytes as divide ``width`` and leave at most 65,536 different letters.
    """
    for size in range(min(8, width), 0, -1):
        if width % size == 0:
            before = [sum(np.roll(shard, k).astype(np.uint64) << np.uint64(8 * (k - 1)) for k in range(1, size + 1))[order]
                      for shard, order in zip(shards, orders)]
            kinds, letters = np.unique(np.concatenate(before), return_inverse=True)
            if len(kinds) <= 1 << 16:
                break
    return letters.astype(np.uint16), size


def equal_strings(shards: list[np.ndarray], width: int) -> np.ndarray:
    """A number for every place of all shards, the same where the ``width`` bytes from there are the same.

    Each of at most 256 shards is sorted by itself.  Merging starts from one shard after the other; a round orders this
    interleave by one more letter in front, read from the shards' transforms, so that after k rounds it is
    ordered by the first k letters, and common prefixes that end within those have a border.  Suffixes are not compared
    again.  Strings that run over the end of a shard go on at its start.
    """
    orders = [sorted_places(shard, width) for shard in shards]
    letters, size = _letters(shards, orders, width)
    sizes = np.array([len(shard) for shard in shards])
    owner = np.repeat(np.arange(len(shards), dtype=np.uint8), sizes)
    group = np.zeros(len(owner), np.int32)
    for _ in range(width // size):
        front = np.empty_like(letters)
        front[np.argsort(owner, kind="stable")] = letters
        order = np.argsort(front, kind="stable")
        owner, front, group = owner[order], front[order], group[order]
        group = np.concatenate(([0], np.cumsum((front[1:] != front[:-1]) | (group[1:] != group[:-1]), dtype=np.int32)))
    found = np.empty(len(owner), np.int32)
    found[np.concatenate(orders) + np.repeat(np.cumsum(sizes) - sizes, sizes)] = group[np.argsort(owner, kind="stable")]
    return found

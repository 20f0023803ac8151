"""A lexicon of words and their token ids as a minimal acyclic transducer.

Words with equal endings share states. Each transition carries a number; the numbers along a
word's path add up to its place in the sorted lexicon, where its ids are found. All states
lie in flat arrays of one byte string, which can be mapped into memory and read as it is.
"""

from __future__ import annotations

import mmap
import os

import numpy as np


def compile_words(entries: dict[str, list[int]]) -> bytes:
    """Compile words and their ids; the result is the same for any order of ``entries``."""
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    sizes: list[int] = []
    known: dict[tuple, int] = {}

    def finish(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The one state with this meaning: equal states are merged as soon as they close."""
        state = (final, tuple(arcs))
        if state not in known:
            known[state] = len(states)
            states.append(state)
            sizes.append(final + sum(sizes[to] for _, to in arcs))
        return known[state]

    # The path of the latest word: (label into the state, is final, finished arcs)
    path: list[list] = [[0, False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            label, final, arcs = path.pop()
            path[-1][2].append((label, finish(final, arcs)))

    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        path.extend([label, False, []] for label in word[shared:])
        path[-1][1], last = True, word
    close(0)
    root = finish(path[0][1], path[0][2])

    first = np.cumsum([0, *(len(arcs) for _, arcs in states)], dtype=np.uint32)
    labels, targets, skips = bytearray(), [], []
    for final, arcs in states:
        before = int(final)
        for label, to in arcs:
            labels.append(label)
            targets.append(to)
            skips.append(before)
            before += sizes[to]
    ids_from = np.cumsum([0, *(len(ids) for _, ids in words)], dtype=np.uint32)
    parts = [np.array([root, len(states), len(labels), len(words)], "<u4"), first, np.array(targets, "<u4"),
             np.array(skips, "<u4"), ids_from, np.array([i for _, ids in words for i in ids], "<u4"),
             np.array([final for final, _ in states], "u1"), np.frombuffer(bytes(labels), "u1")]
    return b"".join(p.tobytes() for p in parts)


class WordTransducer:
    """Looks words up in a compiled lexicon that is mapped into memory."""

    def __init__(self, compiled: bytes):
        self._map = mmap.mmap(-1, len(compiled))
        self._map.write(compiled)
        numbers = memoryview(self._map)[:len(compiled) // 4 * 4].cast("I")
        self._root, states, arcs, words = numbers[:4]
        at = 4
        views = []
        for size in (states + 1, arcs, arcs, words + 1):
            views.append(numbers[at:at + size])
            at += size
        self._first, self._targets, self._skips, self._ids_from = views
        total = self._ids_from[words]
        self._ids = numbers[at:at + total]
        self._final = 4 * (at + total)
        self._labels = self._final + states

    def find(self, word: str) -> list[int] | None:
        """The ids of a word, or None if the lexicon lacks it."""
        state, place, labels = self._root, 0, self._labels
        for label in word.encode("utf-8", "surrogatepass"):
            arc = self._map.find(label.to_bytes(), labels + self._first[state], labels + self._first[state + 1])
            if arc < 0:
                return None
            place += self._skips[arc - labels]
            state = self._targets[arc - labels]
        if not self._map[self._final + state]:
            return None
        return self._ids[self._ids_from[place]:self._ids_from[place + 1]].tolist()

"""Context-tree weighting of bytes.

Each byte is coded bit by bit. A bit is predicted from what stood before its byte: from
nothing, from the last byte, from the last two, and so on. Every such context has its own
Krichevsky-Trofimov estimate, and the tree mixes all depths by how well each has coded the
training text, which gives the probability that the full mixture of all context sets would.
"""

from __future__ import annotations

import numpy as np

from salescope.llm.text_blocks import TextBlock, Words

DEPTH = 5
#: What ends a word, and what ends a text; neither occurs in words.
WORD_END, TEXT_END = 0x20, 0x0A


def text_events(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The coded bytes of each text, with the bytes before them.

    A text is coded as its words, each with an end, and its own end. Returns one number for
    each byte (five bytes of context, the latest first, then the byte) and its text.
    """
    size = words.end - words.start + 1
    lengths = np.bincount(words.row, size, len(block)).astype(np.int64) + 1
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(block)), lengths)

    spelled = np.full(len(text), WORD_END, np.uint64)
    spelled[ends - 1] = TEXT_END
    word = np.repeat(np.arange(len(size)), size - 1)
    letter = np.arange(len(word)) - (np.cumsum(size - 1) - size + 1)[word]
    spelled[(np.cumsum(size) - size + words.row)[word] + letter] = block.data[words.start[word] + letter]

    event = spelled.copy()
    for back in range(1, DEPTH + 1):
        event[back:] |= spelled[:-back] << np.uint64(8 * (DEPTH + 1 - back))
    # a text begins as if a word had just ended, with nothing before
    for own in range(DEPTH):
        at = (ends - lengths + own)[lengths > own]
        known = ((1 << 8 * own) - 1) << 8 * (DEPTH + 1 - own) | 0xFF
        event[at] = event[at] & np.uint64(known) | np.uint64(WORD_END << 8 * (DEPTH - own))
    return event, text


def at_depth(event: np.ndarray, depth: int) -> np.ndarray:
    """Forget all context beyond ``depth`` bytes and note the depth in front."""
    known = ((1 << 8 * depth) - 1) << 8 * (DEPTH + 1 - depth) | 0xFF
    return event & np.uint64(known) | np.uint64(depth << 8 * (DEPTH + 1))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of all bits seen in a context."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _bit_node(event: np.ndarray, bit: int) -> np.ndarray:
    """The context of one bit: that of its byte, and the higher bits of the byte."""
    symbol = event & np.uint64(0xFF)
    return event & ~np.uint64(0xFF) | np.uint64(1 << bit) | symbol >> np.uint64(8 - bit)


def _bit(event: np.ndarray, bit: int) -> np.ndarray:
    return (event >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


def _bit_counts(event: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of all bits, in order, with the zeros and ones that followed each."""
    event, where = np.unique(event, return_inverse=True)
    count, parts = np.bincount(where, count, len(event)), []
    for bit in range(8):
        node = _bit_node(event, bit)  # still in order
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(node)), bool), node[1:] != node[:-1])))
        ones = np.add.reduceat(count * _bit(event, bit), first) if len(node) else np.zeros(0)
        parts.append((node[first], (np.add.reduceat(count, first) if len(node) else ones) - ones, ones))
    node, zeros, ones = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(node, kind="stable")
    return node[order], zeros[order], ones[order]


def _shorter(node: np.ndarray, depth: int) -> np.ndarray:
    """The bit contexts of ``depth`` that longer ones belong to."""
    return at_depth(node & ~np.uint64(7 << 8 * (DEPTH + 1)), depth)


class ContextTree:
    """Predicts bytes; ``node`` and ``one`` hold each bit context and its chance of a one.

    A large tree is built in parts. Its branches, each with all contexts that continue some
    shorter ones, first tell their ``branch_lengths``. With these the tree of the shorter contexts
    is complete, and each branch can be built on it (``above``).
    """

    def __init__(self, event: np.ndarray, count: np.ndarray, above: ContextTree | None = None, below: tuple[np.ndarray, np.ndarray] | None = None):
        """Learn from events at all depths of this part (see ``at_depth``) and how often each occurred.

        ``below`` holds the deepest bit contexts, in order, and the code lengths of their branches.
        """
        depth = event >> np.uint64(8 * (DEPTH + 1))
        levels = [(d, *_bit_counts(event[depth == d], count[depth == d])) for d in np.unique(depth).tolist()]
        parents, stop = [], []
        for d, node, zeros, ones in reversed(levels):
            total = code_length(zeros, ones)
            stop.append(np.ones(len(node)))
            if below is not None:
                deeper = np.bincount(np.searchsorted(node, below[0]), below[1], len(node))
                alone, total = total - np.log(2), np.logaddexp(total, deeper) - np.log(2)
                stop[-1] = np.exp(alone - total)
            parents.append(_shorter(node, d - 1) if d else node)
            below = parents[-1], total
        self.branch_lengths = below

        self.node, self.one = (above.node, above.one) if above else (np.zeros(0, np.uint64), np.zeros(0))
        self.deepest = above.deepest if above else None
        for (_, node, zeros, ones), parent, stays in zip(levels, reversed(parents), reversed(stop), strict=True):
            mixed, rest = np.zeros(len(node)), np.ones(len(node))
            if self.deepest:
                at = np.searchsorted(self.deepest[0], parent)
                mixed, rest = self.deepest[1][at], self.deepest[2][at]
            own = (ones + 0.5) / (zeros + ones + 1)
            self.node, self.one = np.append(self.node, node), np.append(self.one, mixed + rest * own)
            self.deepest = node, mixed + rest * stays * own, rest * (1 - stays)

    def log_probability(self, event: np.ndarray) -> np.ndarray:
        """Decimal logarithm of each byte's probability, from its longest known context."""
        total = np.zeros(len(event))
        for bit in range(8):
            one, open_ = np.full(len(event), 0.5), np.arange(len(event))
            for depth in range(DEPTH, -1, -1):
                node = _bit_node(at_depth(event[open_], depth), bit)
                at = np.minimum(np.searchsorted(self.node, node), max(0, len(self.node) - 1))
                known = self.node[at] == node if len(self.node) else np.zeros(len(node), bool)
                one[open_[known]] = self.one[at[known]]
                open_ = open_[~known]
            total += np.log10(np.where(_bit(event, bit), one, 1 - one))
        return total

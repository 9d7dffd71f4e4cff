"""A context tree over bytes, weighted over all its depths.

Every byte is coded as eight binary decisions. For each decision, the tree has
a node per context (the last 0, 1, .. ``depth`` bytes) with the counts of zeros
and ones seen there, and the Krichevsky-Trofimov estimate of those counts. The
context-tree weighting recursion gives a node half the weight of its own
estimate and half that of its longer contexts, so each decision is predicted by
a mixture over all depths, by how well each would have coded the training data.

Contexts seen less often than a given count have no node of their own: below
each node they form one leaf together, which also predicts contexts never seen.

All contexts that end in the same bytes form a subtree. The passes up and down
the tree can therefore be run on one subtree after another: :func:`weigh` gives
what the shorter contexts need from a subtree, and :func:`mix` continues from
what they hand down.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0xFF  # closes every text; no UTF-8 text has this byte


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x > 0, by Stirling's series after a shift."""
    shift = sum(np.log(x + k) for k in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of zeros and ones at the 255 decisions of a byte, from counts of bytes."""
    zeros, ones = [], []
    for level in range(8):
        halves = counts.reshape(len(counts), 2 << level, 128 >> level).sum(axis=2)
        zeros.append(halves[:, ::2])
        ones.append(halves[:, 1::2])
    return np.concatenate(zeros, axis=1), np.concatenate(ones, axis=1)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of the counted decisions, and the estimated probability of a one.

    Most decisions of a context never came up. Their log probability is exactly 0, and
    their estimate one half, so only the others are worked out.
    """
    came_up = np.nonzero(zeros + ones)
    coded, estimate = np.zeros_like(zeros), np.full_like(zeros, 0.5)
    zero, one = zeros[came_up], ones[came_up]
    coded[came_up] = log_gamma(zero + 0.5) + log_gamma(one + 0.5) - log_gamma(zero + one + 1) - np.log(np.pi)
    estimate[came_up] = (one + 0.5) / (zero + one + 1)
    return coded, estimate


@dataclass
class ContextTree:
    """``older[node, byte]`` is the node of a context one byte longer, or 0; ``cost[node, byte]``
    is the log2 probability of a byte where the longest known context is the node's."""

    depth: int
    older: np.ndarray
    cost: np.ndarray

    def log2(self, data: np.ndarray) -> np.ndarray:
        """The log2 probability of every byte of ``data`` but the first ``depth``."""
        symbol = data[self.depth:]
        node = np.zeros(len(symbol), np.int32)
        known = np.ones(len(symbol), bool)
        for back in range(1, self.depth + 1):
            longer = self.older[node, data[self.depth - back:len(data) - back]]
            known &= longer > 0
            node = np.where(known, longer, node)
        return self.cost[node, symbol]


def weighted_tree(depth: int, level: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTree:
    """Build the tree from counts of bytes after contexts.

    ``gram`` holds a context of ``level`` bytes and the byte after it, oldest
    byte first. Every context's parent, one byte shorter, must be there too.
    """
    contexts, counts = [], []
    for d in range(depth + 1):
        own = level == d
        names, at = np.unique(gram[own] >> 8, return_inverse=True)
        table = np.zeros((max(len(names), d == 0), 256), np.float64)
        np.add.at(table, (at, gram[own] & 255), n[own])
        contexts.append(names if len(names) or d else np.zeros(1, np.int64))
        counts.append(table)
    parents = [np.zeros(1, np.int64)] + [
        np.searchsorted(contexts[d - 1], contexts[d] & ((1 << 8 * (d - 1)) - 1)) for d in range(1, depth + 1)]

    nodes = weigh(counts, parents)[1]
    costs = [_byte_costs(ones) for ones in mix(nodes, parents, *untouched(1))[0]]
    first = np.cumsum([0, *map(len, contexts)])
    older = np.zeros((first[-1], 256), np.int32)
    for d in range(1, depth + 1):
        older[first[d - 1] + parents[d], contexts[d] >> 8 * (d - 1)] = first[d] + np.arange(len(contexts[d]))
    return ContextTree(depth, older, np.concatenate(costs))


def counted(gram: np.ndarray, n: np.ndarray, shortest: int, longest: int,
            least: float) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Contexts of each length that occur ``least`` times, the counts of bytes after them, and their parents.

    ``gram`` holds contexts of at least ``longest`` bytes and the byte after them, oldest byte first.
    """
    contexts, counts, parents = [], [], []
    for d in range(shortest, longest + 1):
        names, at = np.unique((gram >> 8) & ((1 << 8 * d) - 1), return_inverse=True)
        table = np.bincount(at * 256 + (gram & 255), n, 256 * len(names)).reshape(-1, 256)
        often = table.sum(axis=1) >= least
        names, table = names[often], table[often]
        parents.append(np.searchsorted(contexts[-1], names & ((1 << 8 * (d - 1)) - 1)) if contexts
                       else np.zeros(len(names), np.int64))
        contexts.append(names)
        counts.append(table)
    return contexts, counts, parents


def weigh(counts: list[np.ndarray], parents: list[np.ndarray],
          deeper: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, list[tuple]]:
    """From the longest contexts up: how well each node codes its decisions, alone and weighted.

    Returns the weighted log probabilities of the shortest contexts, and per
    length each node's own weight, its estimate and that of its rare contexts.
    ``deeper`` has the summed counts and log probabilities of contexts one byte
    longer than the longest given here.
    """
    weighted, nodes = np.zeros((0, 255)), []
    for d in range(len(counts) - 1, -1, -1):
        coded, ones = _estimate(*_decisions(counts[d]))
        if d + 1 == len(counts) and deeper is None:
            stop, rest, weighted = np.ones_like(ones), ones, coded
        else:
            if d + 1 == len(counts):
                known, below = deeper
            else:
                known, below = np.zeros_like(counts[d]), np.zeros_like(coded)
                np.add.at(known, parents[d + 1], counts[d + 1])
                np.add.at(below, parents[d + 1], weighted)
            rest_coded, rest = _estimate(*_decisions(np.maximum(counts[d] - known, 0)))
            came_up = np.nonzero(coded)
            weighted, stop = np.zeros_like(coded), np.full_like(coded, 0.5)
            weighted[came_up] = np.logaddexp(coded[came_up], (below + rest_coded)[came_up]) - np.log(2)
            stop[came_up] = np.exp(coded[came_up] - np.log(2) - weighted[came_up])
        nodes.insert(0, tuple(values.astype(np.float32) for values in (stop, ones, rest)))
    return weighted, nodes


def untouched(nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the way down starts: all weight is left and nothing is mixed in yet."""
    return np.ones((nodes, 255), np.float32), np.zeros((nodes, 255), np.float32)


def mix(nodes: list[tuple], parents: list[np.ndarray], share: np.ndarray,
        mixture: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """From the shortest contexts down: the probability of a one at each decision, by the mixture along the path.

    ``share`` is the weight left for the first nodes and ``mixture`` what shorter
    contexts predict; both are returned for the contexts below the last nodes.
    """
    ones = []
    for d, (stop, own, rest) in enumerate(nodes):
        if d:
            share, mixture = share[parents[d]], mixture[parents[d]]
        mixture = mixture + share * stop * own
        share = share * (1 - stop)
        ones.append(np.clip(mixture + share * rest, 1e-9, 1 - 1e-7))
    return ones, share, mixture


def looked_up(gram: np.ndarray, shortest: int, contexts: list[np.ndarray], ones: list[np.ndarray],
              out: np.ndarray) -> None:
    """Set ``out`` to the log2 probability of each gram's byte after its longest known context, if there is one."""
    for d, (names, predicted) in enumerate(zip(contexts, ones), shortest):
        if len(names):
            context = (gram >> 8) & ((1 << 8 * d) - 1)
            at = np.minimum(np.searchsorted(names, context), len(names) - 1)
            known = np.flatnonzero(names[at] == context)
            at, byte = at[known], gram[known] & 255
            cost = np.zeros(len(known), np.float32)
            for level in range(8):
                one = predicted[at, (1 << level) - 1 + (byte >> (8 - level))]
                cost += np.log2(np.where((byte >> (7 - level)) & 1, one, 1 - one))
            out[known] = cost


def _byte_costs(ones: np.ndarray) -> np.ndarray:
    """The log2 probability of each byte from those of its eight decisions."""
    total = np.zeros((len(ones), 1), np.float32)
    for level in range(8):
        one = ones[:, (1 << level) - 1:(2 << level) - 1]
        step = np.stack([np.log2(1 - one), np.log2(one)], axis=2)
        total = (total[:, :, None] + step).reshape(len(ones), 2 << level)
    return total

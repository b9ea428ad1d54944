"""A non-recursive ternary search tree over integer sequences (Bentley and Sedgewick, 1997)."""

from collections.abc import Iterator, Sequence

ROOT = 0


def median_first_order(count: int) -> Iterator[int]:
    """Yield the indices in ``range(count)``, visiting each range's midpoint before its two halves."""
    ranges = [(0, count)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


class TernaryTree:
    """A ternary search tree in which each node represents a prefix.

    ``equal`` points to a prefix's extensions, which form a binary search tree through ``lower`` and ``higher``.
    Nodes are integer indices. ``ROOT`` is the empty prefix and also serves as the null pointer.
    """

    def __init__(self, root_weight: int = 0):
        self.symbols, self.weights = [0], [root_weight]
        self.lower = [ROOT]
        self.equal = [ROOT]
        self.higher = [ROOT]

    def __len__(self) -> int:
        return len(self.symbols)

    def insert(self, symbols: Sequence[int], weights: Sequence[int]) -> list[int]:
        """Insert a sequence with per-symbol weights, and return the nodes of all its prefixes."""
        prefixes = [ROOT]
        for symbol, weight in zip(symbols, weights):
            node, links = prefixes[-1], self.equal
            while (child := links[node]) and self.symbols[child] != symbol:
                node = child
                links = self.lower if symbol < self.symbols[child] else self.higher
            if not child:
                links[node] = child = self._add(symbol, weight)
            prefixes.append(child)
        return prefixes

    def descend(self) -> Iterator[tuple[int, int]]:
        """Yield each non-root node with its parent prefix in preorder, so parents come first."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                ]

    def _add(self, symbol: int, weight: int) -> int:
        self.symbols.append(symbol)
        self.weights.append(weight)
        for links in (self.lower, self.equal, self.higher):
            links.append(ROOT)
        return len(self.symbols) - 1

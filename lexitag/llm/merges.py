"""Byte-pair merging, and the test that makes exact prefix-by-prefix encoding possible.

A sequence of pieces is what merging gives for its text exactly when every two neighbours in it
are what merging gives for those two alone. An encoding can therefore be built from left to right:
the last piece of a prefix is the one piece that fits the last piece of the shorter prefix before it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Remembered neighbour tests; beyond this many the memory starts afresh.
CACHE_SIZE = 1_000_000


class Neighbours(dict):
    """Tells by ``[left, right]`` whether merging leaves two adjacent pieces as they are.

    ``left`` is empty at the start of a word: then ``right`` alone must come out whole.

    In a vocabulary built by merging, a piece ranks after the pieces it is made of. So a merge across
    the border happens exactly when some pair of parts that lie at the border ranks before the merges
    that take these parts further into their own pieces.
    """

    def __init__(self, rank: Callable[[str, str], float | None], symbols: Callable[[str], list[str]]):
        super().__init__()
        self.rank, self.symbols = rank, symbols
        self.edges: dict[tuple[str, int], list[tuple[str, float]] | None] = {}

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """Parts of ``piece`` at its left (0) or right (-1) end, each with the rank of the merge that absorbs
        it; None if merging does not give this piece for its own text."""
        found = self.edges.get((piece, side), 0)
        if found == 0:
            absorbed: dict[str, tuple[str, str]] = {}
            parts = self.symbols(piece)
            first = parts[side]
            while len(parts) > 1:
                ranked = [(r, i) for i in range(len(parts) - 1) if (r := self.rank(parts[i], parts[i + 1])) is not None]
                if not ranked:
                    break
                i = min(ranked)[1]
                if i == (0 if side == 0 else len(parts) - 2):
                    absorbed[parts[side]] = (parts[i], parts[i + 1])
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            found = None
            if len(parts) == 1:
                found, part = [], first
                while part in absorbed:
                    left, right = absorbed[part]
                    found.append((part, self.rank(left, right)))
                    part = left + right
                found.append((part, float("inf")))
            self.edges[piece, side] = found
        return found

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= CACHE_SIZE:
            self.clear()
        answer = self[pair] = self.fit(*pair)
        return answer

    def fit(self, left: str, right: str) -> bool:
        """The answer for two pieces, worked out anew."""
        after = self._edge(right, 0)
        if not left or after is None:
            return after is not None
        rank = self.rank
        for a, a_ends in self._edge(left, -1) or ():
            for b, b_ends in after:
                r = rank(a, b)
                if r is not None and r < a_ends and r <= b_ends:
                    return False
        return True


class Recent(dict):
    """Solutions by question, solved on first use. Beyond twice ``size`` of them, those not asked for lately go."""

    def __init__(self, solve: Callable, size: int):
        super().__init__()
        self.solve, self.size, self.older = solve, size, {}

    def __missing__(self, question):
        answer = self.older.pop(question, None)
        if answer is None:
            answer = self.solve(question)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[question] = answer
        return answer

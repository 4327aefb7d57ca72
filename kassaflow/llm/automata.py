"""Probabilistic automata learned from example strings by merging states of their prefix tree.

Characters are first reduced to classes, so that an automaton describes a
format rather than the examples.  Two states are compatible when the rates at
which strings end and continue there differ by less than a Hoeffding bound, and
the same holds for the states they lead to; compatible states are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

_CLASS = {c: "9" for c in "0123456789"} | {c: "a" for c in "abcdef"} | {c: "A" for c in "ABCDEF"}
_CLASS |= {c: "g" for c in "ghijklmnopqrstuvwxyz"} | {c: "G" for c in "GHIJKLMNOPQRSTUVWXYZ"}
CLASSES = str.maketrans(_CLASS)
#: Share of probability kept for continuations that no example shows, over so many classes.
UNSEEN, N_CLASSES = 1e-3, 12


class Automaton:
    """States as (visits, ends, {class: (next state, uses)}), the first one the start."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.05) -> None:
        self.visits, self.ends, self.to, self.uses = [0], [0], [{}], [{}]
        for s in strings:
            at = 0
            for c in s.translate(CLASSES):
                self.visits[at] += 1
                self.uses[at][c] = self.uses[at].get(c, 0) + 1
                if c not in self.to[at]:
                    self.to[at][c] = len(self.to)
                    self.visits.append(0), self.ends.append(0), self.to.append({}), self.uses.append({})
                at = self.to[at][c]
            self.visits[at] += 1
            self.ends[at] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        return bool(n1 and n2) and abs(f1 / n1 - f2 / n2) > self._bound * (n1**-0.5 + n2**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.uses[a].keys() | self.uses[b].keys():
                if self._differ(self.uses[a].get(c, 0), n, self.uses[b].get(c, 0), m):
                    return False
                if c in self.to[a] and c in self.to[b]:
                    todo.append((self.to[a][c], self.to[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, n in self.uses[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + n
                if c in self.to[a]:
                    todo.append((self.to[a][c], self.to[b][c]))
                else:
                    self.to[a][c] = self.to[b][c]

    def _merge_states(self) -> None:
        kept, seen = [0], {0}
        edge = [(0, c) for c in sorted(self.to[0])]
        while edge:
            at, c = edge.pop(0)
            b = self.to[at][c]
            if b in seen:
                continue
            for a in kept:
                if self._compatible(a, b):
                    self.to[at][c] = a
                    self._fold(a, b)
                    # folding reaches states beyond ``a``, and may give any of them a new continuation
                    edge += [(k, x) for k in kept for x in sorted(self.to[k]) if self.to[k][x] not in seen and (k, x) not in edge]
                    break
            else:
                kept.append(b)
                seen.add(b)
                edge += [(b, x) for x in sorted(self.to[b])]
        number = {a: i for i, a in enumerate(kept)}
        keep = lambda column: [column[a] for a in kept]
        self.visits, self.ends, self.uses = keep(self.visits), keep(self.ends), keep(self.uses)
        self.to = [{c: number[b] for c, b in self.to[a].items()} for a in kept]

    def log_likelihood(self, s: str) -> float:
        """Natural logarithm of the probability of a string's format."""
        at, total, unseen = 0, 0.0, math.log(UNSEEN / N_CLASSES)
        for c in s.translate(CLASSES):
            used = self.uses[at].get(c, 0)
            if used:
                total += math.log((1 - UNSEEN) * used / self.visits[at])
                at = self.to[at][c]
            else:
                total += unseen
        return total + (math.log(self.ends[at] / self.visits[at]) if self.ends[at] else unseen)

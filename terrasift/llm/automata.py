"""Probabilistic automata inferred from example strings by merging states.

The examples form a prefix tree whose states count how often they are reached, left by
each symbol, and ended in. States whose counts, and those of all states below them,
differ no more than chance allows are merged, so the automaton generalises the format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

CONFIDENCE = 0.01  # chance to keep two equal states apart
LONGEST = 200  # symbols of an example that are read; how a longer one goes on is left open
UNSEEN = 0.001  # probability of a symbol never seen in a state

#: Symbols of strings: characters of one kind count as equal.
KINDS = [("digit", "0123456789"), ("hex", "abcdef"), ("lower", "ghijklmnopqrstuvwxyz"), ("HEX", "ABCDEF"),
         ("UPPER", "GHIJKLMNOPQRSTUVWXYZ")]
SYMBOL = {ord(c): chr(ord("a") + i) for i, (_, members) in enumerate(KINDS) for c in members}


def symbols(value: str) -> str:
    """The string with each character replaced by its kind; signs stand for themselves."""
    return value.translate(SYMBOL)


class Automaton:
    """States are numbers; state 0 is the start."""

    def __init__(self, examples: Iterable[str]):
        self.reached, self.ended = [0], [0]
        self.left: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            self._add(symbols(example[:LONGEST]), len(example) > LONGEST)
        self.examples = self.reached[0]
        self._merge()

    def _add(self, word: str, cut: bool) -> None:
        state = 0
        self.reached[0] += 1
        for symbol in word:
            self.left[state][symbol] = self.left[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.reached)
                self.reached.append(0)
                self.ended.append(0)
                self.left.append({})
                self.next.append({})
            state = self.next[state][symbol]
            self.reached[state] += 1
        if cut:
            self.reached[state] -= 1  # neither its end nor its next symbol is known
        else:
            self.ended[state] += 1

    def _merge(self) -> None:
        """Settle states breadth first: each new one joins a settled state like it, or is settled itself."""
        settled, frontier = [0], [(0, symbol) for symbol in sorted(self.next[0])]
        while frontier:
            source, symbol = frontier.pop(0)
            state = self.next[source][symbol]
            if state in settled:
                continue
            # A state of which nothing is known goes on like the one before it.
            twin = next((other for other in settled if self._alike(other, state)), None) if self.reached[state] else source
            if twin is None:
                settled.append(state)
                frontier += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[source][symbol] = twin
                self._fold(twin, state)
                known = set(frontier)
                frontier += [(s, x) for s in settled for x in sorted(self.next[s])
                             if self.next[s][x] not in settled and (s, x) not in known]

    def _alike(self, one: int, two: int) -> bool:
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self.ended[a], self.reached[a], self.ended[b], self.reached[b]):
                return False
            for symbol in self.left[a].keys() | self.left[b].keys():
                if self._differ(self.left[a].get(symbol, 0), self.reached[a], self.left[b].get(symbol, 0), self.reached[b]):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    @staticmethod
    def _differ(a: int, of_a: int, b: int, of_b: int) -> bool:
        """Whether two shares differ by more than Hoeffding's bound allows for equal chances."""
        if not of_a or not of_b:
            return False
        return abs(a / of_a - b / of_b) > math.sqrt(math.log(2 / CONFIDENCE) / 2) * (of_a ** -0.5 + of_b ** -0.5)

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of a tree state, and of all below it, to a settled state."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.reached[a] += self.reached[b]
            self.ended[a] += self.ended[b]
            for symbol, count in self.left[b].items():
                self.left[a][symbol] = self.left[a].get(symbol, 0) + count
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def likelihood(self, value: str) -> float:
        """Log-probability that the automaton makes the string's kinds of characters and ends there."""
        state, total = 0, 0.0
        for symbol in symbols(value):
            if state is None or symbol not in self.next[state]:
                total += math.log(UNSEEN)
                state = None
                continue
            total += math.log(self.left[state][symbol] / self.reached[state])
            state = self.next[state][symbol]
        ended = 0 if state is None else self.ended[state] / self.reached[state]
        return total + math.log(max(ended, UNSEEN))

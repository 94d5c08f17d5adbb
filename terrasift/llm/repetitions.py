"""Periodic runs of words: phrases, lines or records that a text repeats back to back.

A run is a stretch of words with smallest period q, at least two periods long, that
neither neighbouring word extends. Every stretch of 2m - 1 words holds a whole block of m
words that starts at a multiple of m, m a power of two. So the first period of a run holds
such a block, and the same words recur one period later. Each completed block therefore
keeps a catcher for the words that follow: it compares the latest m words with its block
while they are between 2m - 1 and 4m - 2 words away. A match is a new square; comparing
word by word to both sides makes it a run, which stays open while appended words extend it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from terrasift.llm.sketches import U64, mix
from terrasift.llm.tables import map_texts

LEAST = 12  # words in a run
STEP = 1 << 16  # words appended at once
DENSE = 8  # periods from which a run is remembered, so that multiples of its period are passed over
FACTOR = U64(0x9E3779B97F4A7C15)
UNDONE = U64(pow(int(FACTOR), -1, 1 << 64))  # undoes a multiplication by FACTOR modulo 2 ** 64

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class RunFinder:
    """The runs of a sequence of word numbers that grows by `append`."""

    def __init__(self, least: int = LEAST):
        self.least = max(2, least)
        self.size = 0
        self.words = np.empty(0, np.int64)
        self.powers = np.empty(0, U64)
        self.sums = np.zeros(1, U64)  # hash of the words before each position
        self.compared: dict[int, int] = {}  # block size: first position whose words it still has to compare
        self.open: dict[int, int] = {}  # period: start of the stretch that has it and reaches the last word
        self.reached: dict[int, int] = {}  # period: end of the latest stretch that has it
        self.closed: list[tuple[int, int, int]] = []
        self.dense: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Add words, given as numbers that are equal for equal words."""
        before = self.size
        self._store(np.asarray(words, np.int64))
        for period, start in list(self.open.items()):
            end = self._same_until(before, period)
            self.reached[period] = end
            if end < self.size:
                del self.open[period]
                self._close(start, end, period)
        # Stretches of at least half the least length must hold a block of the first size.
        block = 1
        while 4 * block - 1 <= (self.least + 1) // 2:
            block *= 2
        nearest = 1
        while 2 * nearest <= self.size:
            self._catch(block, nearest)
            block *= 2
            nearest = 2 * block - 1

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start, then period."""
        found = self.closed + [run for period, start in self.open.items() if (run := self._run(start, self.size, period))]
        return sorted((start, end - start, period) for start, end, period in found)

    def _store(self, words: np.ndarray) -> None:
        old, self.size = self.size, self.size + len(words)
        if self.size > len(self.words):
            room = max(2 * len(self.words), self.size)
            self.words = np.concatenate([self.words[:old], np.empty(room - old, np.int64)])
            self.sums = np.concatenate([self.sums[:old + 1], np.empty(room - old, U64)])
            self.powers = np.cumprod(np.full(room + 1, FACTOR)) * UNDONE
        self.words[old:self.size] = words
        valued = mix(words.astype(U64) + U64(1)) * self.powers[old:self.size]
        self.sums[old + 1:self.size + 1] = self.sums[old] + np.cumsum(valued, dtype=U64)

    def _catch(self, block: int, nearest: int) -> None:
        """Compare words not seen yet with the blocks between `nearest` and 4 * block - 2 words before them."""
        start, stop = max(self.compared.get(block, 0), nearest), self.size - block + 1
        if start >= stop:
            return
        self.compared[block] = stop
        at = np.arange(start, stop)
        latest = self.sums[start + block:stop + block] - self.sums[start:stop]
        caught, periods = [], []
        held = (at - nearest) // block * block
        for _ in range(-(-(4 * block - 1 - nearest) // block)):
            first = int(np.searchsorted(held, 0))
            blocks, apart = held[first:], at[first:] - held[first:]
            same = (self.sums[blocks + block] - self.sums[blocks]) * self.powers[apart] == latest[first:]
            hits = np.flatnonzero(same)
            if len(hits):
                caught.append(at[first:][hits])
                periods.append(apart[hits])
            held = held - block
        if not caught:
            return
        ends, apart = np.concatenate(caught), np.concatenate(periods)
        fresh = (apart <= 4 * block - 2) & ~self._covered(ends - apart, ends + block, block)
        ends, apart = ends[fresh], apart[fresh]
        order = np.lexsort((ends, apart))
        for period, position in zip(apart[order].tolist(), ends[order].tolist()):
            if position >= self.reached.get(period, 0):
                self._square(position, period, block)

    def _covered(self, starts: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
        """Whether each span lies in a long run whose period is at most `block`: a match there has a multiple of it."""
        runs = [run for run in self.dense if run[2] <= block]
        runs += [(start, self.size, period) for period, start in self.open.items()
                 if period <= block and self.size - start >= DENSE * period]
        if not runs:
            return np.zeros(len(starts), bool)
        first, last = np.array(sorted((start, end) for start, end, _ in runs)).T
        at = np.searchsorted(first, starts, "right") - 1
        return (at >= 0) & (np.maximum.accumulate(last)[at] >= ends)

    def _square(self, position: int, period: int, block: int) -> None:
        """Grow the match of `block` words at `position` with those a period before it."""
        end = self._same_until(position, period)
        if end < position + block:
            return  # equal hashes of different words
        start = self._same_from(position, period) - period
        self.reached[period] = end
        if end == self.size:
            self.open[period] = start
        else:
            self._close(start, end, period)

    def _close(self, start: int, end: int, period: int) -> None:
        if run := self._run(start, end, period):
            self.closed.append(run)
            if end - start >= DENSE * period:
                self.dense.append(run)

    def _run(self, start: int, end: int, period: int) -> tuple[int, int, int] | None:
        """The stretch if it is long enough and has no smaller period."""
        if end - start < max(self.least, 2 * period):
            return None
        once = self.words[start:start + period]
        for part in _prime_factors(period):
            shift = period // part
            if np.array_equal(once, self.words[start + shift:start + shift + period]):
                return None
        return start, end, period

    def _same_until(self, position: int, period: int) -> int:
        """The first position from `position` on whose word differs from the one a period before, or the end."""
        step = 16
        while position < self.size:
            stop = min(self.size, position + step)
            differs = self.words[position:stop] != self.words[position - period:stop - period]
            if differs.any():
                return position + int(differs.argmax())
            position, step = stop, 4 * step
        return self.size

    def _same_from(self, position: int, period: int) -> int:
        """The first position of the stretch before `position` whose words equal those a period before."""
        step = 16
        while position > period:
            start = max(period, position - step)
            differs = self.words[start:position] != self.words[start - period:position - period]
            if differs.any():
                return position - int(differs[::-1].argmax())
            position, step = start, 4 * step
        return position


def _prime_factors(number: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return found + [number] * (number > 1)


def text_runs(text: str | None, least: int = LEAST) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and the text with each run cut to its first period, words joined by one space."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    numbered = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    finder = RunFinder(least)
    for start in range(0, len(words), STEP):
        finder.append(numbered[start:start + STEP])
    runs = finder.runs()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(documents: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
              least: int = LEAST) -> DataFrame:
    """Add `runs`, an array of (start, length, period) in words from 0, and `collapsed`, the text
    without what its runs repeat.

    Words end at ASCII white space. A NULL text, or one without words, has no runs and collapses
    to an empty string. Columns of the input that have one of the two names are replaced.
    """
    def convert(value: str | None) -> tuple:
        found, short = text_runs(value, least)
        return [{"start": start, "length": length, "period": period} for start, length, period in found], short

    return map_texts(documents, text, [StructField(runs, ArrayType(RUN)), StructField(collapsed, StringType())],
                     lambda: convert)

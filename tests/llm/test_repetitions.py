"""Periodic runs against a brute-force version, word by word and in Spark."""

import random

import numpy as np
import pytest

from corpora import corpus, odd_texts
from terrasift.llm.repetitions import RunFinder, find_runs, text_runs


def brute_runs(words, least):
    """Every maximal stretch with smallest period q and at least max(least, 2q) words, by trying each period."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        at = q
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - q]:
                at += 1
            start, length = first - q, at - first + q
            smaller = any(q % p == 0 and all(words[i] == words[i - p] for i in range(start + p, at)) for p in range(1, q))
            if length >= max(least, 2 * q) and not smaller:
                found.append((start, length, q))
            at += at == first
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_equal_brute_force_however_words_arrive(letters):
    draw = random.Random(letters)
    for _ in range(250):
        words = [draw.randrange(letters) for _ in range(draw.randrange(90))]
        if len(words) > 6:  # a stretch with a period of its own, broken once
            start, period = draw.randrange(len(words) - 5), draw.randrange(1, 12)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
            words[draw.randrange(len(words))] = 0
        least, finder, at = draw.choice([2, 5, 12, 20]), RunFinder(), 0
        finder.least = least
        while at < len(words):
            step = draw.choice([1, 3, 50])
            finder.append(np.array(words[at:at + step]))
            at += step
        assert finder.runs() == brute_runs(words, least)


def test_long_texts_take_one_run():
    assert text_runs("so " * 300_000)[0] == [(0, 300_000, 1)]
    line = " ".join(f"w{i}" for i in range(1000))
    assert text_runs(f"{line}\n" * 80) == ([(0, 80_000, 1000)], line)


def test_runs_and_collapsed_texts_of_a_corpus(spark):
    repeated = "start " + "one two three " * 5 + "end"
    texts = odd_texts() + [repeated, repeated]
    rows = sorted(find_runs(corpus(spark, texts)).collect(), key=lambda row: row.doc_id)
    assert [row.text for row in rows] == texts and rows[0].spans == "x"
    for row in rows:
        words = (row.text or "").encode().split()
        if len(words) < 2_000:
            runs = brute_runs(words, 12)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(run) for run in row.runs] == runs
            assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in gone)
    assert rows[0].collapsed == rows[1].collapsed == "" and rows[-1].collapsed == "start one two three end"
    assert find_runs(corpus(spark, [])).count() == 0

"""Small made-up corpora for the tests, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, _words int"
WORDS = "river stone lamp quiet morning garden letter wind paper bridge violet harbour candle winter meadow silver".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of a given length."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", ",", ".\n"]) for _ in range(words))


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with the given texts, and columns whose names clash with those that operators use."""
    rows = [(i, text, "en", ["a", "b", None][i % 3], len(text or ""), "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, tiny, repeated, foreign and very long texts."""
    base = prose(1, 120)
    return [None, "", " \n\t ", "word", base, base, base + " one more end", prose(2, 60), "日本語の文章です", "é" * 50, "a b c d",
            prose(3, 30_000), "x " * 400, "!!! ???", "İstanbul and　more"]

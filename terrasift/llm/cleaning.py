"""Line-first text cleaning, in SQL functions only.

Rules look at one line at a time: navigation bars, boilerplate phrases, symbol litter
and shouting. Menus with one item to a line are told by several such lines in a row.
Failing lines are removed, and a document that loses too much of its text is rejected.
Documents that are too short, or mostly repeat the same runs of words, are rejected by the
whole-text rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.tables import beside
from terrasift.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in three-word runs that occur twice or more
MAX_LOST = 50  # percent of characters in removed lines
#: Phrases of page furniture, in lower case.
BOILERPLATE = ("accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "sign in", "log in", "sign up", "subscribe to our", "click here",
               "read more", "share this", "follow us", "skip to content", "back to top", "lorem ipsum")


#: A line that could be a menu's item: up to three words, one with a letter, and no punctuation at its end or between.
ITEM = r"^(?=.*\p{L})\s*+(?:[\p{L}\p{M}\p{N}&'’/-]++\s*+){1,3}+$"
LONGEST_ITEM = 40
#: An item ("i") among three or more in a row, where up to two blank lines ("b") may stand between neighbours.
IN_MENU = "(?<=ib{0,2}ib{0,2})i|(?<=ib{0,2})i(?=b{0,2}i)|i(?=b{0,2}ib{0,2}i)"


def clean_lines(documents: DataFrame, text: str = "text", cleaned: str = "cleaned", lost: str = "lost") -> DataFrame:
    """Add `cleaned`, the text without failing lines, and `lost`, the percentage of characters removed.

    NULL counts as an empty text, which loses nothing. Lines without words are kept.
    """
    return beside(documents, text, lambda texts: _cleaned(texts, cleaned, lost))


def _cleaned(texts: DataFrame, cleaned: str, lost: str) -> DataFrame:
    whole = F.coalesce("text", F.lit(""))
    found = texts.withColumn("_lines", F.split(whole, "\n", -1))
    found = found.withColumn("_marks", F.array_join(F.transform("_lines", _mark), ""))
    found = found.withColumn("_marks", F.split(F.regexp_replace("_marks", IN_MENU, "m"), ""))
    kept = F.filter("_lines", lambda line, i: (F.get("_marks", i) != "m") & ~_fails(line))
    found = found.withColumn(cleaned, F.array_join(kept, "\n")).drop("_lines", "_marks")
    return found.withColumn(lost, F.when(whole == "", 0.0).otherwise(100 * (1 - F.length(cleaned) / F.length(whole))))


def _mark(line: Column) -> Column:
    """"i" for a line that could be a menu's item, "b" for a blank one, "x" for others."""
    return (F.when(F.length(line) > LONGEST_ITEM, "x").when(line.rlike(ITEM), "i")
            .when(line.rlike(WORD), "x").otherwise("b"))


def _fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, symbol litter or shouting."""
    words = F.regexp_count(line, F.lit(WORD))
    symbols = F.regexp_count(line, F.lit(r"[#*$%&|<>{}=~^]|!!"))
    furniture = (words <= 12) & F.lower(line).rlike("|".join(BOILERPLATE))
    shouting = (words >= 4) & (~line.rlike(r"\p{Ll}")) & line.rlike(r"\p{Lu}")
    return (symbols >= 3) & (4 * symbols >= words) | furniture | shouting


def text_figures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all bigint) of each whole text.

    n_repeat_words counts the words inside three-word runs that occur at least twice.
    NULL counts as an empty text.
    """
    return beside(documents, text, _figures)


def _figures(texts: DataFrame) -> DataFrame:
    whole = F.coalesce("text", F.lit(""))
    found = texts.withColumn("_words", F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
    found = found.withColumn("n_words", F.size("_words").cast("bigint"))
    # Equal runs stand side by side once the runs are sorted by hash.
    steps = {
        "_hashes": "transform(_words, w -> xxhash64(w))",
        "_runs": """sort_array(transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) ->
            struct(xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)) AS run, i AS place)))""",
        "_repeated": "filter(_runs, (r, i) -> r.run = get(_runs, i + 1).run OR r.run = get(_runs, i - 1).run)",
        "_places": "sort_array(_repeated.place)",
        "n_repeat_words": """aggregate(transform(_places, (p, i) -> cast(least(3, coalesce(get(_places, i + 1) - p, 3)) AS bigint)),
            0L, (total, covered) -> total + covered)""",
    }
    for name, step in steps.items():
        found = found.withColumn(name, F.expr(step))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    found = found.withColumn("_lines", lines)
    return found.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    }).drop("_words", "_lines", *[name for name in steps if name.startswith("_")])


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the figures of `text_figures`, the columns of `clean_lines`, `base_failed` and `kept`."""
    judged = clean_lines(text_figures(documents, text), text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= MAX_LOST))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")

"""Document fingerprints by winnowing, in SQL functions only.

Every run of `GRAM` letters is hashed, and in each window of `WINDOW` consecutive hashes
the smallest is selected, the rightmost of equals. Selected hashes keep their position.
Two texts that share a run of GRAM + WINDOW - 1 letters share a selected hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasift.llm.tables import beside

GRAM = 5
WINDOW = 4
PLACES = 1 << 31  # a selection is hash * PLACES + (PLACES - 1 - position), so ties pick the rightmost
#: White space, controls and punctuation: in ASCII, Latin-1 and the general and ideographic blocks.
BETWEEN = r"[\u0000-/:-`{-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u2000-\u206F\u3000-\u303F]+"
#: The run that starts at each letter; a shorter text is one run.
RUNS = rf"(?s)(?=(.{{{GRAM}}}|\A.+\z))."


def winnow(documents: DataFrame, text: str = "text", selected: str = "selected") -> DataFrame:
    """Add `selected`: array of (hash, position) packed into longs, in text order.

    Letters and digits are compared in lower case, without what stands between them, and
    positions count them from 0. A text with fewer than GRAM of them is one gram, one with
    fewer than WINDOW grams one window. A text without any is compared as it is, and a NULL
    or empty text selects nothing.
    """
    return beside(documents, text, lambda texts: with_selected(texts, selected))


def with_selected(texts: DataFrame, selected: str) -> DataFrame:
    """`winnow` for a column `text` in a table without columns of the names used on the way here.

    Other columns pass as they are, so Spark knows that the rows are still dealt and sorted as before.
    """
    whole = F.lower(F.coalesce("text", F.lit("")))
    found = texts.withColumn("_letters", F.regexp_replace(whole, BETWEEN, ""))
    found = found.withColumn("_runs", F.regexp_extract_all(
        F.when(F.col("_letters") == "", whole).otherwise(F.col("_letters")), F.lit(RUNS), F.lit(1)))
    # Windows of four hashes are built up by doubling.
    steps = {
        "_hashes": f"transform(_runs, (r, i) -> hash(r) * {PLACES}L + ({PLACES - 1} - i))",
        "_low_two": "zip_with(_hashes, slice(_hashes, 2, size(_hashes)), (h, after) -> least(h, after))",
        "_windows": f"greatest(size(_low_two) - {WINDOW - 1}, least(size(_low_two), 1))",
        "_low": "zip_with(slice(_low_two, 1, _windows), slice(_low_two, 3, _windows), (h, after) -> least(h, after))",
    }
    for name, step in steps.items():
        found = found.withColumn(name, F.expr(step))
    return found.withColumn(selected, F.array_distinct("_low")).drop("_letters", "_runs", *steps)


def fingerprint(selected: str) -> Column:
    """The selections as text, six base64 characters each: 3 * 2**34 + 4 * hash + 3 - position % 4.

    That tells every position: the first is below `WINDOW`, and no two neighbours are further apart than that.
    """
    digits = F.array_join(F.expr(f"transform({selected}, s -> hex(shiftright(s, 31) * {WINDOW} + (s & {WINDOW - 1}) + {3 << 34}L))"), "")
    # Nine hexadecimal digits each; an odd number of them would be filled up on the left.
    packed = F.base64(F.unhex(F.concat(digits, F.when(F.size(selected) % 2 == 1, "0").otherwise(""))))
    return F.replace(packed, F.lit("\r\n"), F.lit(""))  # Spark may break the text into lines


def likeness(left: str, right: str) -> Column:
    """Jaccard similarity of the selected hashes, positions aside; 1 for two empty selections."""
    hashes = [F.expr(f"array_distinct(transform({side}, s -> shiftright(s, 31)))") for side in (left, right)]
    both = F.size(F.array_intersect(*hashes))
    either = F.size(hashes[0]) + F.size(hashes[1]) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def with_next(rows: DataFrame, order: str, columns: dict[str, str],
              derive: Callable[[DataFrame], DataFrame] = lambda placed: placed) -> DataFrame:
    """Add to each row values of the next row in `order`; the last row gets those of the first.

    `columns` maps each new name to the column it is read from. That may be one that `derive`
    adds row by row: it is made once a row, after the rows have moved.

    Rows are cut into ranges of about equal counts, each range also receives the first
    row of the following one, and the next row is looked up within the range. The order
    column should be unique; rows with NULL there share one range before all others.
    """
    spark = rows.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(order)
    cuts = keys.select(F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(cut) for cut in cuts}), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_at", outputCol="_range", handleInvalid="keep")

    def ranged(df: DataFrame) -> DataFrame:
        at = df.withColumn("_at", F.coalesce(F.col(order).cast("double"), F.lit(-float("inf"))))
        return placed.transform(at).withColumn("_range", F.col("_range").cast("int")).drop("_at")

    firsts = sorted(tuple(r) for r in ranged(keys).groupBy("_range").agg(F.min(order)).collect() if r[1] is not None)
    if not firsts:
        return derive(rows).withColumns({name: F.col(source) for name, source in columns.items()})
    earlier = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    # The first row of each range is sent to the range before it too, where it stands last.
    before = F.create_map(*[F.lit(x) for pair in earlier.items() for x in pair])[F.col(order)]
    sent = ranged(rows).withColumn("_sent", F.explode(F.when(
        F.col(order).isin(list(earlier)), F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                                                  F.struct(before.alias("range"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))))))
    sent = sent.withColumns({"_range": F.col("_sent.range"), "_guest": F.col("_sent.guest")}).drop("_sent")
    window = Window.partitionBy("_range").orderBy("_guest", order)
    placed = derive(sent.repartition("_range").sortWithinPartitions("_range", "_guest", order))
    found = placed.withColumns({name: F.lead(source).over(window) for name, source in columns.items()})
    return found.where("NOT _guest").drop("_range", "_guest")

"""Mixing sources to target weights by weighted fair queueing, in DataFrame functions only.

Each source is a queue of its shuffled documents, repeated a few times. A document's
virtual finish time is the number of words its queue has served when half of it is
out, divided by the source's weight; so the end of the mix rounds to whole documents. Serving all queues in the order of finish times gives every
source its weight's share of the words, at any point; the mix ends at the word budget.
A source that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.tables import running_total, stored
from terrasift.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
REPEATS = 3  # a source serves each document so many times at most
SEED = 42


def n_words(text: str) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, weight, source_size, target), one row per source of `sized` (columns source, size).

    Sources in code-point order, NULL last, take the weights in turn. All words are
    shared by weight; no target exceeds `repeats` times its source, and what exceeds it
    is shared among the others by weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_none", F.col("source").isNull())
    ranked = running_total(sizes, ["_none", "source"], F.lit(1).cast("bigint"), "_rank")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("_rank", F.lit(len(weights))) + 1).cast("int"))
    capped = (ranked.withColumn("weight", turn).withColumn("_cap", repeats * F.col("source_size"))
              .withColumn("_full_at", F.col("_cap") / F.col("weight")))
    order = ["_full_at", "_none", "source"]
    capped = running_total(capped, order, F.col("_cap"), "_caps")
    capped = running_total(capped, order, F.col("weight").cast("bigint"), "_weights")
    budget, total = capped.agg(F.sum("source_size"), F.sum("weight")).first()
    # If the sources before this one are full, the others are served up to this level.
    level = (F.lit(budget or 0) - F.col("_caps")) / (F.lit(total or 1) - F.col("_weights"))
    reached = capped.where(level <= F.col("_full_at")).agg(F.max(level)).first()[0]
    target = F.least(F.col("_cap").cast("double"), F.col("weight") * F.lit(float(reached or 0)))
    return capped.select("source", "weight", "source_size", target.alias("target"))


def mix(documents: DataFrame, size: str = "size", source: str = "source", id_column: str = "doc_id",
        weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, repeat, source_size, target, times), one row per document.

    `times` says how often the mix takes the document; the words taken are as many as
    all documents hold. NULL sizes count as 0, and a document without words is taken
    once. The order of documents depends on `seed` and their ids, so reruns agree. Rows
    equal in id, source and size are documents of their own, which `repeat` numbers from 1.
    """
    rows = stored(documents.select(F.col(id_column).alias("doc_id"), F.col(source).alias("source"),
                                   F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"))
                  .groupBy("doc_id", "source", "size").count()
                  .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1).cast("bigint"), "count")).alias("repeat")), "sizes")
    targets = stored(source_targets(rows, weights, repeats), "targets")
    shuffled = rows.withColumn("_drawn", F.xxhash64("doc_id", F.lit(seed)))
    queued = running_total(shuffled, ["_drawn", "doc_id", "size", "repeat"], F.col("size"), "_served", ["source"])
    queued = queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    served = queued.withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    finish = (F.col("_round") * F.col("source_size") + F.col("_served") + F.col("size") / 2) / F.col("weight")
    order = ["_finish", "_drawn", "source", "doc_id", "repeat", "_round"]
    merged = running_total(served.where("size > 0").withColumn("_finish", finish), order, F.col("size"), "_before")
    budget = rows.agg(F.sum("size")).first()[0] or 0
    taken = merged.where(F.col("_before") + F.col("size") / 2 <= budget)
    same = ["doc_id", "source", "size", "repeat", "source_size", "target"]
    empty = queued.where("size = 0").select(*same, F.lit(1).alias("_one"))
    all_rows = queued.where("size > 0").select(*same, F.lit(0).alias("_one"))
    return (taken.select(*same, F.lit(1).alias("_one")).union(all_rows).union(empty)
            .groupBy(*same).agg(F.sum("_one").cast("int").alias("times")))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", n_words("text").alias("size"))
    return mix(documents).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("times")).alias("taken"))

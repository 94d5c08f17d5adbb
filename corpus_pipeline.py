"""Corpus preparation for language-model training, stage by stage.

Each stage takes (spark, docs, root), works on all documents that the stage before it
kept, and returns a DataFrame. `run` applies them to the `documents` table under `root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.llm import byte_bpe, mixing, near_dedup, secrets, toxicity
from terrasift.llm.tables import stored
from terrasift.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity, learned from the `labels` under `root`, is below one half."""
    scored = toxicity.score(docs, toxicity.corpus_model(spark, root, docs), column="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Ids may recur: each text under an id is judged by itself, and rows equal in both count once.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(keyed, "_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = (keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id")
            .agg(smallest.alias("first")).select("first._key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    hidden = secrets.hide_secrets(docs, secrets.learn_formats(docs))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, or not at all."""
    sized = docs.select("doc_id", "source", mixing.n_words("text").alias("size"))
    times = mixing.mix(sized).where("times > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                                                        F.col("size").alias("_size"), F.col("repeat").alias("_repeat"), "times")
    alike = Window.partitionBy("doc_id", "source", "_words_held").orderBy(F.xxhash64("text"))
    numbered = docs.withColumn("_words_held", mixing.n_words("text")).withColumn("_number", F.row_number().over(alike))
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("_words_held") == F.col("_size")) & (F.col("_number") == F.col("_repeat")))
    return (numbered.join(times, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids) of every document in the mix."""
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), byte_bpe.default_vocabulary())
    return encoded.select("doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, each written to the session's shared folder before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs

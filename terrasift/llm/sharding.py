"""Sharding by a weighted hash tree: regions hold racks, and racks hold shards.

A row descends the tree. At each level it draws one hashed number per child, an
exponential variable whose rate is the child's weight, and goes to the smallest; so
each child receives its share of the rows. A child's draw depends on the row's id and
the child's name alone. When weights change, rows move only into or within subtrees
whose weight changed; a shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.tables import running_total
from terrasift.session import read_table

Tree = Mapping[str, "Tree | tuple[int, float]"]  # a leaf is (shard number, weight)


def weight(tree: Tree | tuple) -> float:
    """The weight of a subtree: the sum of its shards' weights."""
    return tree[1] if isinstance(tree, tuple) else sum(map(weight, tree.values()))


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> dict:
    """A tree of equal shards, numbered from 0: regions of `racks` racks of `per_rack` shards."""
    tree: dict = {}
    for shard in range(shards):
        rack, region = shard // per_rack, shard // (per_rack * racks)
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[f"shard-{shard}"] = shard, 1.0
    return tree


def assigned(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that rows with `key` descend to. NULL keys all go to the same shard."""
    def draw(name: str, child: Tree | tuple) -> Column:
        uniform = (F.xxhash64(key, F.lit(f"{path}/{name}")).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return -F.log(uniform) / F.lit(float(weight(child)))

    children = [(name, child) for name, child in tree.items() if weight(child) > 0]
    ends = [F.lit(child[0]) if isinstance(child, tuple) else assigned(key, child, f"{path}/{name}")
            for name, child in children]
    if len(children) == 1:
        return ends[0]
    draws = [draw(name, child) for name, child in children]
    least = F.least(*draws)
    chosen = F.when(draws[0] == least, ends[0])
    for drawn, end in zip(draws[1:], ends[1:]):
        chosen = chosen.when(drawn == least, end)
    return chosen


def shard(rows: DataFrame, tree: Tree, key: str = "doc_id", column: str = "shard") -> DataFrame:
    """Add `column`, each row's shard in `tree`. The key alone decides, so equal keys stay together."""
    return rows.withColumn(column, assigned(F.col(key), tree))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards, with their place in the shard and the shard they have once a 17th,
    a region of its own, is added."""
    text = F.col("text")
    documents = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    tree = even_tree(16)
    placed = shard(documents, tree)
    placed = shard(placed, {**tree, "region-new": {"rack-new": {"shard-16": (16, 1.0)}}}, column="grown_shard")
    slots = running_total(placed, ["doc_id"], F.lit(1).cast("bigint"), "slot", ["shard"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

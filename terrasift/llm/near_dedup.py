"""Near-duplicate documents: similarity sketches, banding and exact verification.

Documents are linked when the Jaccard similarity of their word-shingle sets is at
least `percent` in a hundred, and grouped by links. The work stays linear in the
size of a group of copies:

1. Documents with equal sets collapse into one representative.
2. Sketches are cut into bands; representatives sharing a band are candidates. Each
   is first compared with the smallest id in its band, which links almost all copies.
3. A band that still holds several groups is finished in blocks: the documents
   outside its largest group are compared with all others in it. Only links leave a
   block, never pairs.

With 32 bands of 4 coordinates, two sets at the threshold of 0.75 share no band with
a probability below 0.00001; every link that is reported is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from terrasift.llm.sketches import band_keys, shingle_hashes, similarity_sketch
from terrasift.llm.tables import map_texts, stored
from terrasift.operators.components import connected
from terrasift.session import read_table

WIDTH = 5
PERCENT = 75
SKETCH = 128
BAND_ROWS = 4
ASKED = 50_000  # shingles of asking documents in one block
OTHERS = 500_000  # shingles of the documents they are compared with

BANDS = [StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
         StructField("bands", ArrayType(LongType()))]
SHINGLES = [StructField("set_key", BinaryType()), StructField("shingles", ArrayType(LongType()))]


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                    width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per row of `documents`.

    component_id is the smallest id that links reach; `kept` marks the row that
    carries it. Texts that are NULL or hold no word have no shingles and no links.
    Ids should be unique: rows that repeat one are each placed by their own text. A
    row without an id takes no part; its component is NULL.
    """
    slim = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sketched = stored(map_texts(slim, "text", BANDS, lambda: _banded(width), drop=["text"]), "sketches")
    usable = sketched.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    first = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    distinct = (usable.join(first.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
                .dropDuplicates(["doc_id"]))
    members = distinct.select("doc_id", "set_key", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared.drop("size"), "band"), "bands")

    candidates = members.select("doc_id", "set_key").distinct()
    texts = slim.join(candidates, "doc_id")
    sets = map_texts(texts.withColumnRenamed("set_key", "wanted"), "text", SHINGLES, lambda: _shingled(width), ["text"])
    sets = stored(sets.where("wanted = set_key").select("doc_id", "shingles").dropDuplicates(["doc_id"]), "shingles")
    pairs = members.where("doc_id <> pivot").select("doc_id", "pivot").distinct()
    close = stored(_verified(pairs, sets, percent), "close")
    rest = _unfinished(members, connected(close), sets, percent)
    roots = connected(close.union(rest))

    placed = sketched.join(first, "set_key", "left").join(roots, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _banded(width: int):
    def convert(text: str | None) -> tuple:
        shingles = shingle_hashes(text, width)
        if not len(shingles):
            return 0, None, None
        bands = band_keys(similarity_sketch(shingles, SKETCH), BAND_ROWS)
        return len(shingles), xxhash.xxh3_128_digest(shingles), bands.view(np.int64)
    return convert


def _shingled(width: int):
    def convert(text: str | None) -> tuple:
        shingles = shingle_hashes(text, width)
        return xxhash.xxh3_128_digest(shingles), shingles.view(np.int64)
    return convert


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (doc_id, pivot) whose full sets are similar enough, as links (a, b)."""
    left = sets.select("doc_id", F.col("shingles").alias("mine"))
    right = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("theirs"))
    both = F.size(F.array_intersect("mine", "theirs"))
    either = F.size("mine") + F.size("theirs") - both
    return (pairs.join(left, "doc_id").join(right, "pivot").where(100 * both >= percent * either)
            .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))


def _unfinished(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different groups that share a band."""
    placed = (members.join(groups, members["doc_id"] == groups["node"], "left")
              .select("band", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")))
    volumes = placed.groupBy("band", "root").agg(F.sum("n_shingles").alias("volume"))
    largest = F.max(F.struct("volume", "root"))
    bands = (volumes.groupBy("band").agg(largest.alias("largest"), F.sum("volume").alias("volume"),
                                         F.count("*").alias("groups")).where("groups > 1")
             .select("band", F.col("largest.root").alias("main"),
                     F.ceil((F.col("volume") - F.col("largest.volume")) / ASKED).alias("asked_blocks"),
                     F.ceil(F.col("volume") / OTHERS).alias("other_blocks")))
    rows = placed.join(bands, "band")
    spot = F.xxhash64("doc_id")
    asked = rows.where("root <> main").select(
        "band", F.pmod(spot, "asked_blocks").alias("asked_block"),
        F.expr("explode(sequence(0L, other_blocks - 1))").alias("other_block"), "doc_id", "root", F.lit(True).alias("asks"))
    others = rows.select(
        "band", F.expr("explode(sequence(0L, asked_blocks - 1))").alias("asked_block"),
        F.pmod(spot, "other_blocks").alias("other_block"), "doc_id", "root", F.lit(False).alias("asks"))
    block = ["band", "asked_block", "other_block"]
    blocks = (asked.select(*block, "doc_id", "root", "asks").union(others.select(*block, "doc_id", "root", "asks"))
              .join(sets, "doc_id").select(*block, "doc_id", "root", "asks", "shingles")
              .repartition(*block).sortWithinPartitions(*block))
    return blocks.mapInArrow(lambda batches: _compared(batches, percent), "a bigint, b bigint").distinct()


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The links within each block; a block is a run of rows with equal first three columns."""
    held: list[tuple] = []
    current = None
    for batch in batches:
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
        facts = zip(*(batch.column(i).to_pylist() for i in range(3, 6)))
        for key, fact, own in zip(keys, facts, batch.column(6)):
            if key != current:
                yield from _links(held, percent)
                held, current = [], key
            held.append((*fact, own.values.to_numpy()))
    yield from _links(held, percent)


def _links(block: list[tuple], percent: int) -> Iterator[pa.RecordBatch]:
    """Links from the asking documents of a block to the others: one at most to each group.

    Shared shingles are counted through one sorted list of all the others' shingles.
    """
    others = [row for row in block if not row[2]]
    if len(others) == len(block) or not others:
        return
    sizes = np.array([len(row[3]) for row in others])
    shingles = np.concatenate([row[3] for row in others])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(others)), sizes)[order]
    found = set()
    for doc, root, _, own in (row for row in block if row[2]):
        low = np.searchsorted(shingles, own, "left")
        runs = np.searchsorted(shingles, own, "right") - low
        hits = np.repeat(low - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        both = np.bincount(owner[hits], minlength=len(others))
        near = np.flatnonzero(100 * both >= percent * (len(own) + sizes - both))
        found.update((doc, other) for group, other in {others[i][1]: others[i][0] for i in near}.items() if group != root)
    if found:
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in sorted(found)],
                                         pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table under `root`."""
    return near_duplicates(read_table(spark, root, "documents"))

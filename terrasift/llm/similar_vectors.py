"""Near-duplicate embeddings: pairs of one label whose cosine reaches a threshold, without loss.

Equal vectors of a label are held once. The rest of a label is dealt to tiles, and every
pair of tiles is one task. A tile first travels as 8-bit codes of its unit vectors, with
each vector's length and error after rounding. By the triangle inequality, a product of
codes is off by at most (length of one) * (error of the other) + (error of the one), so a
pair whose product stays below the threshold by more than that cannot be similar. Only
vectors with a possible partner travel again, and are multiplied in full precision.

The work grows with the square of a label's distinct vectors, at one 8-bit product a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.tables import stored
from terrasift.llm.vectors import content_key, join_copies, usable
from terrasift.operators.components import connected
from terrasift.operators.joins import sized
from terrasift.session import read_table

COSINE = 0.98
TILE = 8_192  # vectors in a tile
ROWS = 512  # rows of a tile that are multiplied at once
ROUNDING = 1e-9  # allowance for rounding in the bounds themselves
BLOCK = ["label", "left", "right"]


def similar_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """(id, n_links, component_id, kept), one row per row of `rows`.

    n_links counts the other rows linked directly, component_id is the smallest id that links
    reach, and `kept` marks the row that carries it. Rows are compared when their labels are
    equal and not NULL. A vector that is NULL, empty, all zeros, or holds a NULL or non-finite
    entry links with nothing. Vectors of one label must be equally long.
    """
    slim = rows.select(F.col(id_column).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    comparable = usable("vector") & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull()
    keyed = slim.withColumn("key", F.when(comparable, content_key("label", "vector")))
    distinct = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.any_value("label").alias("label"), F.any_value("vector").cast("array<double>").alias("vector"),
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct")
    tiles = sized(distinct.groupBy("label").agg(F.ceil(F.count("*") / tile).alias("tiles")))
    placed = distinct.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("key"), "tiles"))

    same = f"key string, label {dict(slim.dtypes)['label']}, "
    codes = placed.select("key", "label", "tile", "tiles", "vector").mapInPandas(
        _coded, same + "tile bigint, tiles bigint, code binary, length double, error double")
    possible = stored(_dealt(codes).groupBy(*BLOCK).applyInPandas(
        lambda block: _possible(block, cosine), same + "left bigint, right bigint"), "possible")
    full = possible.join(placed.select("key", "tile", "vector", "node", "copies"), "key")
    found = stored(full.groupBy(*BLOCK).applyInPandas(
        lambda block: _linked(block, cosine), "key string, node bigint, links bigint, low bigint"), "links")

    totals = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    groups = (distinct.select("key", "node", "copies").join(totals, "key", "left").join(roots.withColumnRenamed("root", "low"), "node", "left")
              .select("key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("low", "node").alias("component_id")))
    linked = join_copies(keyed.where("key IS NOT NULL").select("vec_id", "key"), groups, "key", "copies")
    alone = keyed.where("key IS NULL").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _dealt(codes: DataFrame) -> DataFrame:
    """Each vector once for every pair (left, right) of tiles, left <= right, that holds its own."""
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    return codes.withColumn("other", others).select(
        "key", "label", "tile", "code", "length", "error",
        F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"))


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace vectors by codes; `length` is that of the decoded vector, `error` its distance from the unit vector."""
    for batch in batches:
        if len(batch):
            units = _units(batch["vector"])
            scale = np.abs(units).max(axis=1, keepdims=True) / 127
            codes = np.rint(units / scale).astype(np.int8)
            decoded = codes * scale
            yield batch.drop(columns="vector").assign(
                code=[row.tobytes() + value.tobytes() for row, value in zip(codes, scale[:, 0])],
                length=np.linalg.norm(decoded, axis=1), error=np.linalg.norm(units - decoded, axis=1))


def _units(vectors: pd.Series) -> np.ndarray:
    held = np.stack(vectors.to_list()).astype(np.float64)
    held /= np.abs(held).max(axis=1, keepdims=True)  # keeps squares within range
    return held / np.linalg.norm(held, axis=1, keepdims=True)


def _sides(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the left and of the right tile's rows; the same ones where a tile meets itself."""
    left, right = int(block["left"].iloc[0]), int(block["right"].iloc[0])
    at = block["tile"].to_numpy()
    return np.flatnonzero(at == left), np.flatnonzero(at == right)


def _possible(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The vectors of a block that may have a partner in it.

    Products of 8-bit codes are whole numbers that single precision holds exactly for vectors
    of up to 1,040 entries; longer ones are multiplied in double precision.
    """
    raw = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
    scale = np.ascontiguousarray(raw[:, -8:]).view(np.float64)[:, 0]
    codes = raw[:, :-8].view(np.int8).astype(np.float32 if raw.shape[1] <= 1_048 else np.float64)
    length, error = block["length"].to_numpy(), block["error"].to_numpy() + ROUNDING
    left, right = _sides(block)
    marked = np.zeros(len(block), bool)
    for start in range(0, len(left), ROWS):
        mine = left[start:start + ROWS]
        product = (codes[mine] @ codes[right].T) * scale[mine, None] * scale[right]
        near = product + length[mine, None] * error[right] + error[mine, None] >= cosine
        near[mine[:, None] == right] = False
        marked[mine[near.any(axis=1)]] = True
        marked[right[near.any(axis=0)]] = True
    return block.loc[marked, ["key", *BLOCK]]


def _linked(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per vector with a link in the block: the rows it links with, and the smallest id its links reach there."""
    units, copies, nodes = _units(block["vector"]), block["copies"].to_numpy(), block["node"].to_numpy()
    left, right = _sides(block)
    near = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(left), ROWS):
        mine = left[start:start + ROWS]
        near[start:start + ROWS] = (units[mine] @ units[right].T >= cosine) & (mine[:, None] != right)
    lows = _lowest(near, nodes[left], nodes[right])
    sides = [(left, near @ copies[right], lows[0])]
    # Where a tile meets itself, its right side repeats the left one's counts, but may reach other ids.
    once = 0 if block["left"].iloc[0] == block["right"].iloc[0] else 1
    sides.append((right, once * (copies[left] @ near), lows[1]))
    keys = block["key"].to_numpy()
    made = pd.concat([pd.DataFrame({"key": keys[side], "node": nodes[side], "links": links, "low": low}) for side, links, low in sides])
    return made[np.concatenate([near.any(axis=1), near.any(axis=0)])]


def _lowest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column, the smallest id that a walk over the marked cells reaches."""
    lows = left.copy(), right.copy()
    fresh = near.any(axis=1), np.ones(len(right), bool)
    while fresh[0].any():
        rows = new = np.array([fresh[0].argmax()])
        columns = np.empty(0, np.intp)
        fresh[0][new] = False
        while len(new):
            over = np.flatnonzero(near[new].any(axis=0) & fresh[1])
            fresh[1][over] = False
            new = np.flatnonzero(near[:, over].any(axis=1) & fresh[0])
            fresh[0][new] = False
            rows, columns = np.append(rows, new), np.append(columns, over)
        low = min(left[rows].min(), right[columns].min())
        lows[0][rows] = lows[1][columns] = low
    return lows


def corpus_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `embeddings` table under `root`."""
    return similar_vectors(read_table(spark, root, "embeddings"))

"""Helpers for tables of vectors: usable rows, identical vectors held once, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.operators.joins import sized

PIECE = 10_000  # rows of one key that are joined by one task


def usable(vector: str) -> Column:
    """Whether the vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def content_key(*columns: str) -> Column:
    """128 bits, as text, that stand for the values of the columns."""
    return F.concat(F.hex(F.xxhash64(*columns)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), *columns)))


def join_copies(rows: DataFrame, distinct: DataFrame, key: str, copies: str) -> DataFrame:
    """`rows` with the columns of `distinct`, which has one row per `key` and tells in `copies` how many rows have it.

    A key with many rows is cut into pieces of about `PIECE` rows, each with its own copy of
    the distinct row, so that no task gets all rows of one key.
    """
    frequent = sized(distinct.where(F.col(copies) > PIECE).select(key, F.ceil(F.col(copies) / PIECE).alias("_pieces")))
    spot = F.pmod(F.monotonically_increasing_id(), F.coalesce("_pieces", F.lit(1)))
    spread = rows.join(frequent, key, "left").withColumn("_piece", spot).drop("_pieces")
    pieces = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.greatest(F.col(copies), F.lit(1)) / PIECE) - 1)
    return spread.join(distinct.withColumn("_piece", F.explode(pieces)), [key, "_piece"]).drop("_piece")


def matrix(values: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of vectors as a matrix, one row each; they must be equally long."""
    flat = values.flatten().to_numpy(zero_copy_only=False)
    width = len(flat) // max(len(values), 1)
    if len(flat) and (pa.compute.list_value_length(values).to_numpy(zero_copy_only=False) != width).any():
        raise ValueError("vectors differ in length")
    return flat.reshape(len(values), width).astype(kind)


def summed(table: DataFrame, columns: Sequence[str], total: Callable[..., np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of `total(*columns)` over all batches of the table, a flat array of fixed length.

    Each task adds up its batches, and the few totals of all tasks are added by position.
    Empty for an empty table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                part = total(*(batch.column(name) for name in columns))
                held = part if held is None else held + part
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["at", "total"])

    parts = table.select(*columns).mapInArrow(run, f"at bigint, total {kind}")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total")).collect()
    return np.array([row.total for row in sorted(rows, key=lambda row: row.at)])

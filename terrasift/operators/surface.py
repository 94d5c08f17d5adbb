"""A stored terrain and surface model that takes in new deliveries of points.

The table holds, per ground cell, the highest point and the lowest ground point seen so far.
Both only ever move one way, so a delivery appends rows for the cells it changes, and the
extremes over all rows of a cell are its present state. An update never rewrites or loses
what is stored, and one that was cut short is mended by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.operators.ground import CELL, cell_levels, heights_of
from terrasift.operators.joins import sized
from terrasift.session import read_if_written

CELLS = ["cell_x", "cell_y"]


def surface_model(spark: SparkSession, table: str) -> DataFrame:
    """(cell_x, cell_y, ground_z, top_z, height) of the model stored at `table`."""
    return heights_of(_extremes(spark.read.parquet(table)))


def update_surface(spark: SparkSession, points: DataFrame, table: str, cell: float = CELL) -> DataFrame:
    """Add `points` to the model at `table`, which is made if it isn't there, and return the cells that changed.

    One row per cell that is new or whose ground or top moved: cell_x, cell_y, old_ground_z,
    old_top_z, ground_z, top_z. Ground levels reach one cell further than the points, so the
    stored cells up to two cells around the delivery are read, and no earlier points.
    """
    new = sized(cell_levels(points, cell))
    stored = read_if_written(spark, table)
    known = _extremes(new.limit(0) if stored is None else stored.where(_around(new)))
    known = sized(known)
    both = sized(_extremes(known.unionByName(new)))

    before = heights_of(known).select(*CELLS, F.col("ground_z").alias("old_ground_z"), F.col("top_z").alias("old_top_z"))
    moved = ~(F.col("ground_z").eqNullSafe(F.col("old_ground_z")) & F.col("top_z").eqNullSafe(F.col("old_top_z")))
    changes = sized(heights_of(both).join(before, CELLS, "left").where(moved)
                    .select(*CELLS, "old_ground_z", "old_top_z", "ground_z", "top_z"))

    was = known.select(*CELLS, F.struct("top_z", "own_z").alias("was"))
    fresh = both.join(was, CELLS, "left").where(~F.struct("top_z", "own_z").eqNullSafe(F.col("was"))).select(both.columns)
    fresh.repartitionByRange(*CELLS).sortWithinPartitions(*CELLS).write.mode("append").parquet(table)
    return changes


def _extremes(levels: DataFrame) -> DataFrame:
    return levels.groupBy(*CELLS).agg(F.max("top_z").alias("top_z"), F.min("own_z").alias("own_z"))


def _around(levels: DataFrame):
    """Whether a stored cell is at most two cells outside the rectangle of `levels`: a range that Parquet can skip by."""
    box = levels.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in CELLS for f in (F.min, F.max)]).first()
    inside = F.lit(True)
    for name in CELLS:
        if box[f"min_{name}"] is None:
            return F.lit(False)
        inside = inside & F.col(name).between(box[f"min_{name}"] - 2, box[f"max_{name}"] + 2)
    return inside

"""Land-cover patches: connected ground cells of one class, such as a lake or a wood."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.operators.components import connected
from terrasift.operators.joins import sized

BLOCK = 100  # side of a block in cells; one task joins the cells of a block, 10,000 at most


def cell_patches(covered: DataFrame, block: int = BLOCK) -> DataFrame:
    """`covered` (cell_x, cell_y, land_cover, points), one row per cell, with `patch_x` and `patch_y`.

    Cells of one class that share a side are in one patch, named by its cell with the smallest
    cell_x and, among those, the smallest cell_y. Cells are first joined within square blocks.
    Only what touches across the borders of blocks is then connected over the whole survey,
    so a patch of any size never meets in one task.
    """
    schema = "cell_x bigint, cell_y bigint, land_cover int, points bigint, part_x bigint, part_y bigint"
    blocks = [F.floor(F.col(name) / block) for name in ("cell_x", "cell_y")]
    parts = sized(covered.select("cell_x", "cell_y", "land_cover", "points").groupBy(*blocks).applyInPandas(_joined, schema))

    part = F.struct("part_x", "part_y")
    touching = None
    for along, across in (("cell_x", "cell_y"), ("cell_y", "cell_x")):
        last = parts.where(F.pmod(along, F.lit(block)) == block - 1).select(
            (F.col(along) + 1).alias(along), across, "land_cover", part.alias("a"))
        first = parts.where(F.pmod(along, F.lit(block)) == 0).select(along, across, "land_cover", part.alias("b"))
        links = last.join(first, ["cell_x", "cell_y", "land_cover"]).select("a", "b")
        touching = links if touching is None else touching.union(links)
    roots = connected(touching).select(F.col("node.part_x").alias("part_x"), F.col("node.part_y").alias("part_y"), "root")
    return parts.join(roots, ["part_x", "part_y"], "left").select(
        "cell_x", "cell_y", "land_cover", "points", F.coalesce("root.part_x", "part_x").alias("patch_x"),
        F.coalesce("root.part_y", "part_y").alias("patch_y"))


def patches(cells: DataFrame) -> DataFrame:
    """(cell_x, cell_y, land_cover, cells, points) per patch of the cells that `cell_patches` returns."""
    return cells.groupBy(F.col("patch_x").alias("cell_x"), F.col("patch_y").alias("cell_y")).agg(
        F.any_value("land_cover").alias("land_cover"), F.count("*").alias("cells"), F.sum("points").alias("points"))


def _joined(block: pd.DataFrame) -> pd.DataFrame:
    """The cells of one block, each with the smallest cell that it is connected to inside the block."""
    block = block.sort_values(["cell_x", "cell_y"])
    places = list(zip(block.cell_x.tolist(), block.cell_y.tolist()))
    cover = dict(zip(places, block.land_cover.tolist()))
    part = {}
    for start in places:
        if start in part:
            continue
        part[start], waiting = start, [start]
        while waiting:
            x, y = waiting.pop()
            for side in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if side not in part and cover.get(side) == cover[start]:
                    part[side] = start
                    waiting.append(side)
    return block.assign(part_x=[part[p][0] for p in places], part_y=[part[p][1] for p in places])

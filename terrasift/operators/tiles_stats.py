"""Per-tile point statistics shared by sampling reports and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.functions import spectral
from terrasift.schema import LABEL


def tile_point_stats(points: DataFrame) -> DataFrame:
    """(split, tile_id, points, labelled, min_z) per tile: one map-side combined aggregate."""
    return points.groupBy("split", "tile_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(LABEL).alias("labelled"),
        F.min(spectral.coordinates()["z"]).alias("min_z"))

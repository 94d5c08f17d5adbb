"""Point validation, exact deduplication and per-file quality counts.

Repeated rows are found with a grouped aggregate over every column: map-side
partial aggregation collapses copies inside each partition before the shuffle,
so even a single row repeated millions of times costs one row per partition on
the wire. NULL equals NULL and arrays compare element by element, as grouping
keys do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.schema import BANDS, LABEL, MAX_CLASSES

# Checks applied to every point, in report order.
CHECKS = ["no_z", "missing_band", "bad_label"]

# Classification codes of low and high noise.
NOISE_CODES = (7, 18)


def check_columns() -> dict[str, Column]:
    """One boolean per check; True means the row fails it."""
    xyz = F.col("xyz")
    no_z = (F.coalesce(F.size(xyz), F.lit(0)) < 3) | F.exists(F.slice(xyz, 1, 3), lambda v: v.isNull())
    missing_band = F.lit(False)
    for b in BANDS:
        missing_band = missing_band | F.col(b).isNull()
    label = F.col(LABEL).cast("double")
    bad_label = label.isNotNull() & ((label < 0) | (label >= MAX_CLASSES) | (label != F.floor(label)))
    return {"no_z": F.coalesce(no_z, F.lit(True)), "missing_band": missing_band,
            "bad_label": F.coalesce(bad_label, F.lit(False))}


def with_reasons(points: DataFrame) -> DataFrame:
    """Add `reasons`, the names of the checks a row fails (empty for a valid row)."""
    checks = check_columns()
    names = F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])
    return points.withColumn("reasons", F.filter(names, lambda x: x.isNotNull()))


def validation_counts(checked: DataFrame) -> DataFrame:
    """(reason, points): rows failing each check, plus 'valid' for rows failing none."""
    aggs = [F.count(F.when(F.array_contains("reasons", n), 1)).alias(n) for n in CHECKS]
    aggs.append(F.count(F.when(F.size("reasons") == 0, 1)).alias("valid"))
    wide = checked.agg(*aggs)
    return (wide.unpivot([], CHECKS + ["valid"], "reason", "points")
            .select("reason", F.col("points").cast("bigint")))


def distinct_rows(points: DataFrame) -> DataFrame:
    """One row of each group of rows equal in every column."""
    return points.dropDuplicates()


def rows_per_tile(points: DataFrame, name: str) -> DataFrame:
    return points.groupBy("tile_id").agg(F.count(F.lit(1)).alias(name))


def dedup_counts(points: DataFrame, deduped: DataFrame) -> DataFrame:
    """(tile_id, rows_in, rows_out) per tile."""
    return (rows_per_tile(points, "rows_in").join(rows_per_tile(deduped, "rows_out"), "tile_id", "left")
            .select("tile_id", "rows_in", F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out")))


def tile_quality_counts(points: DataFrame) -> DataFrame:
    """Per tile_id: points, unlabelled, black, missing_band, no_z, noise and repeats.

    Copies are counted in two map-side combined steps: rows are grouped on all
    columns (one row per distinct row with its multiplicity), then the groups are
    summed per tile.
    """
    bands = [F.col(b) for b in BANDS]
    black = F.lit(True)
    for b in bands:
        black = black & (b == 0)
    missing = F.lit(False)
    for b in bands:
        missing = missing | b.isNull()
    per_row = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return per_row.groupBy("tile_id").agg(
        F.sum(n).alias("points"),
        F.sum(F.when(F.col(LABEL).isNull(), n).otherwise(0)).alias("unlabelled"),
        F.sum(F.when(F.coalesce(black, F.lit(False)), n).otherwise(0)).alias("black"),
        F.sum(F.when(missing, n).otherwise(0)).alias("missing_band"),
        F.sum(F.when(F.coalesce(F.size("xyz"), F.lit(0)) < 3, n).otherwise(0)).alias("no_z"),
        F.sum(F.when(F.col(LABEL).isin(*NOISE_CODES), n).otherwise(0)).alias("noise"),
        F.sum(n - 1).alias("repeats"))


QUALITY_COUNTS = ["points", "unlabelled", "black", "missing_band", "no_z", "noise", "repeats"]


def tile_quality_report(manifest: DataFrame, points: DataFrame) -> DataFrame:
    """One row per tile file of `manifest`, with the quality counts of its points
    (all 0 for a file holding none)."""
    files = manifest.select("path", "tile_id")
    joined = files.join(tile_quality_counts(points), "tile_id", "left")
    return joined.select("path", "tile_id",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COUNTS])

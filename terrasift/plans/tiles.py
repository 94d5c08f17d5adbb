"""Jobs over the tile listing: the manifest, the file sample and what a sample loads.

The listing (`tiles`) has one row per folder entry, so it is small next to the
points; points are matched to sampled files by a join on tile_id with the written
sample, which Spark broadcasts while it is small.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.operators.joins import sized
from terrasift.operators.ranking import rank_within
from terrasift.operators.tiles_stats import tile_point_stats
from terrasift.schema import LABEL
from terrasift.session import checkpointed, read_table, work_dir
from terrasift.sources import tile_files as writer
from terrasift.sources import tiles as src

# Sample fractions a size curve reports by default.
CURVE_FRACTIONS = (0.01, 0.025, 0.05, 0.1, 0.2, 0.5, 1.0)


def manifest_of(spark: SparkSession, root: str) -> DataFrame:
    return src.tile_manifest(read_table(spark, root, "tiles"))


def tile_manifest(spark: SparkSession, root: str) -> DataFrame:
    """(split, path, tile_id) of every tile file; raises when a split has none."""
    return manifest_of(spark, root)


def tile_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """The reproducible file-prefix sample of each split."""
    return src.tile_sample(manifest_of(spark, root), fraction)


def split_scan(spark: SparkSession, root: str, fraction: float = 0.1, folder: str | None = None) -> DataFrame:
    """(split, tiles, points) read by the sample; raises when a split's sample has no rows.

    With `folder`, the tile files under it are sampled and read instead of the tables under `root`.
    """
    sample, points = sampled_split_points(spark, root, fraction, folder)
    return src.split_scan(points, sample)


def survey_tile_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the survey as tile files below `output`, each at the path that the listing gives it.

    Returns (path, split, tile_id, points) with the rows read back from each file. Points whose
    tile no file holds are written to `<output>/quarantine`. The folder that contains the
    split folders is then a survey that the sampled jobs accept as `folder`.
    """
    output = output or work_dir(spark, "survey")
    points = read_table(spark, root, "lidar_points")
    manifest = sized(manifest_of(spark, root))
    outside = points.join(writer.holders(manifest), "tile_id", "left_anti").select(points.columns)
    outside.write.parquet(os.path.join(output, "quarantine"))
    writer.write_tile_files(points, manifest, output)
    counts = writer.file_counts(spark, manifest, output, points.schema)
    return manifest.join(counts, "path", "left").select(
        "path", "split", "tile_id", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"))


def sample_size_curve(spark: SparkSession, root: str, fractions: Sequence[float] = CURVE_FRACTIONS) -> DataFrame:
    """Files, points, labelled points and height baseline per (fraction, split).

    Points are aggregated once per tile. The file-level table (one row per tile
    file) is ranked once and paired with every fraction, so all fractions come
    from one grouped aggregate over files x fractions rows.
    """
    ranked = rank_within(manifest_of(spark, root), ["split"], ["path"], "rank", "n")
    per_tile = tile_point_stats(read_table(spark, root, "lidar_points"))
    per_tile = per_tile.groupBy("tile_id").agg(F.sum("points").alias("points"), F.sum("labelled").alias("labelled"),
                                               F.min("min_z").alias("min_z"))
    files = ranked.join(per_tile, "tile_id", "left")
    grid = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("sample_fraction")
    paired = files.select("*", grid)
    k = src.sample_size(F.col("n"), F.col("sample_fraction"))
    return (paired.where(F.col("rank") <= k).groupBy("sample_fraction", "split").agg(
        F.count(F.lit(1)).cast("int").alias("tiles"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
        F.coalesce(F.sum("labelled"), F.lit(0)).cast("bigint").alias("labelled"),
        F.min("min_z").alias("min_z")))


def sample_class_coverage(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Labelled points per class in the sampled training and test tiles; `unseen`
    marks a class present only in the test sample, which the forest can never predict."""
    sample = tile_sample(spark, root, fraction)
    pts = src.sampled_points(read_table(spark, root, "lidar_points"), sample, ["split", LABEL])
    counts = pts.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_points"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_points"))
    return counts.withColumn("unseen", (F.col("train_points") == 0) & (F.col("test_points") > 0))


def sampled_files(spark: SparkSession, root: str, fraction: float, folder: str | None = None) -> DataFrame:
    """The file sample of the listing under `root` or, with `folder`, of the tile files under it."""
    if folder is None:
        return tile_sample(spark, root, fraction)
    return src.tile_sample(src.tile_manifest(src.list_tile_files(spark, folder)), fraction)


def sampled_split_points(spark: SparkSession, root: str, fraction: float,
                         folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(sample, points of the sampled files) for a fraction, with split and the seven point columns.

    The listing and the points are the tables under `root`. With `folder`, its `train/` and
    `test/` folders are listed instead, and only the sampled tile files are read.
    """
    sample = checkpointed(sampled_files(spark, root, fraction, folder))
    if folder is not None:
        return sample, src.read_sample(spark, sample)
    return sample, src.sampled_points(read_table(spark, root, "lidar_points"), sample)

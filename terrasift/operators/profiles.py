"""Summaries of the point table: counts, extents, class mixes and feature statistics.

All are grouped aggregates with map-side partial aggregation, so a tile or class
holding a large share of the points is combined per partition before the shuffle;
shares divide by totals of the already-aggregated (small) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrasift.functions import spectral
from terrasift.operators.features import feature_array
from terrasift.operators.tiles_stats import tile_point_stats
from terrasift.schema import FEATURE_COLUMNS, LABEL, SPLITS
from terrasift.sources.tiles import require_rows


def point_count(points: DataFrame, splits=SPLITS) -> DataFrame:
    """(split, points) per expected split; raises when a split has no rows."""
    expected = points.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    counts = points.groupBy("split").agg(F.count(F.lit(1)).alias("points"))
    every = (expected.join(counts, "split", "full")
             .select("split", F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points")))
    return require_rows(every, "point table")


def height_baselines(points: DataFrame) -> DataFrame:
    """Per split: baseline with and without unlabelled rows, row count and rows lacking z."""
    z = spectral.coordinates()["z"]
    return points.groupBy("split").agg(
        F.min(z).alias("min_z"),
        F.min(F.when(F.col(LABEL).isNotNull(), z)).alias("min_z_labelled"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.size("xyz") < 3, 1)).alias("no_z"))


def class_distribution(points: DataFrame) -> DataFrame:
    """(split, Classification, points, share); NULL labels are their own row."""
    counts = points.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("points"))
    total = F.sum("points").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("points") / total)


def tile_statistics(points: DataFrame) -> DataFrame:
    """Per tile: point counts, extent in x, y and z, and mean intensity."""
    c = spectral.coordinates()
    return points.groupBy("tile_id").agg(
        F.min("split").alias("split"),
        F.count(F.lit(1)).alias("points"),
        F.count(LABEL).alias("labelled"),
        F.min(c["x"]).alias("min_x"), F.max(c["x"]).alias("max_x"),
        F.min(c["y"]).alias("min_y"), F.max(c["y"]).alias("max_y"),
        F.min(c["z"]).alias("min_z"), F.max(c["z"]).alias("max_z"),
        F.avg("Intensity").alias("mean_intensity"))


def tile_class_shares(points: DataFrame) -> DataFrame:
    """(tile_id, Classification, points, share) over labelled rows of each tile."""
    counts = (points.where(F.col(LABEL).isNotNull()).groupBy("tile_id", LABEL)
              .agg(F.count(F.lit(1)).alias("points")))
    return counts.withColumn("share", F.col("points") / F.sum("points").over(Window.partitionBy("tile_id")))


def class_feature_profile(features: DataFrame) -> DataFrame:
    """Mean height and spectral signature per (split, Classification) of the feature table."""
    return features.groupBy("split", LABEL).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("z_normalized").alias("mean_height"),
        F.avg("ndvi").alias("mean_ndvi"),
        F.avg("exg").alias("mean_exg"),
        F.avg("nir_ratio").alias("mean_nir_ratio"),
        F.avg("Intensity").alias("mean_intensity"))


def _feature_rows(summary: DataFrame, stats: list[str]) -> DataFrame:
    """Reshape one wide row of `<stat>_<i>` columns into twelve (position, feature, stats...) rows."""
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"),
                 *[F.col(f"{s}_{i}").alias(s) for s in stats])
        for i, name in enumerate(FEATURE_COLUMNS)
    ]
    return summary.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def feature_stats(vectors: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature, in one pass."""
    aggs = []
    for i in range(len(FEATURE_COLUMNS)):
        v = F.col("features")[i]
        aggs += [F.count(v).alias(f"count_{i}"), F.avg(v).alias(f"mean_{i}"), F.stddev_samp(v).alias(f"stddev_{i}"),
                 F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}")]
    return _feature_rows(vectors.agg(*aggs), ["count", "mean", "stddev", "min", "max"])


def split_feature_drift(vectors: DataFrame) -> DataFrame:
    """Train and test mean of each feature and the shift in training standard deviations."""
    aggs = []
    for i in range(len(FEATURE_COLUMNS)):
        v = F.col("features")[i]
        is_train = F.col("split") == "train"
        aggs += [F.avg(F.when(is_train, v)).alias(f"train_mean_{i}"),
                 F.avg(F.when(F.col("split") == "test", v)).alias(f"test_mean_{i}"),
                 F.stddev_samp(F.when(is_train, v)).alias(f"train_stddev_{i}")]
    rows = _feature_rows(vectors.agg(*aggs), ["train_mean", "test_mean", "train_stddev"])
    shift = F.when(F.col("train_stddev") != 0,
                   (F.col("test_mean") - F.col("train_mean")) / F.col("train_stddev"))
    return rows.withColumn("shift", shift)


def ndvi_histogram(features: DataFrame) -> DataFrame:
    """Points per (split, Classification, bin), bin = floor(10 x ndvi) with ndvi = 1 in bin 9."""
    b = F.least(F.floor(F.col("ndvi") * F.lit(10.0)), F.lit(9)).cast("int")
    return (features.where(F.col("ndvi").isNotNull())
            .groupBy("split", LABEL, b.alias("bin")).agg(F.count(F.lit(1)).alias("points")))


def approx_feature_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of z_normalized and ndvi per class, with bounded-memory sketches."""
    long = features.select(LABEL, F.explode(F.array(
        F.struct(F.lit("z_normalized").alias("feature"), F.col("z_normalized").alias("value")),
        F.struct(F.lit("ndvi").alias("feature"), F.col("ndvi").alias("value")))).alias("f")) \
        .select(LABEL, "f.feature", "f.value").where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy(LABEL, "feature").agg(q.alias("q"))
            .select(LABEL, "feature", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_distinct_points(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (x, y, z) positions per split, from a HyperLogLog++ sketch."""
    c = spectral.coordinates()
    full = c["x"].isNotNull() & c["y"].isNotNull() & c["z"].isNotNull()
    return (points.where(full).groupBy("split")
            .agg(F.approx_count_distinct(F.struct(c["x"], c["y"], c["z"]), rsd).cast("double").alias("positions")))


def late_returns(points: DataFrame, gap_seconds: float = 86400.0) -> DataFrame:
    """Per tile: rows acquired more than `gap_seconds` after the tile's first return."""
    from terrasift.operators.joins import sized
    starts = points.groupBy("tile_id").agg(F.min("gps_time").alias("start"))
    late = F.col("gps_time") > F.col("start") + F.lit(gap_seconds)
    return (points.select("tile_id", "gps_time").join(sized(starts), "tile_id")
            .groupBy("tile_id").agg(F.count(F.lit(1)).alias("points"), F.count(F.when(late, 1)).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("points")))


def tile_density_skew(points: DataFrame, factor: float = 4.0) -> DataFrame:
    """Per tile: its points against the exact median tile of its split.

    `pieces` is the number of median-sized parts the tile's points fill
    (ceil(points / median)); `dense` marks tiles holding more than `factor`
    times the median, whose per-tile work should be split across tasks rather
    than given to one. The median is ranked over the per-tile counts by many
    tasks, so a split with millions of tiles is never sorted in one.
    """
    from terrasift.operators.joins import sized
    from terrasift.operators.ranking import exact_median
    from terrasift.session import checkpointed
    counts = checkpointed(points.groupBy("split", "tile_id").agg(F.count(F.lit(1)).alias("points")))
    medians = exact_median(counts, ["split"], "points", ["tile_id"]).withColumnRenamed("median", "median_points")
    ratio = F.col("points") / F.col("median_points")
    return (counts.join(sized(medians), "split")
            .select("split", "tile_id", "points", "median_points", ratio.alias("ratio"),
                    F.ceil(ratio).cast("bigint").alias("pieces"),
                    (F.col("points") > F.lit(factor) * F.col("median_points")).alias("dense")))


__all__ = [n for n in dir() if not n.startswith("_")] + ["feature_array", "tile_point_stats"]

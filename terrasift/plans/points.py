"""Jobs over the point table: features, summaries and data-quality reports.

Every job reads `lidar_points` under `root` and works per split where the
result depends on the split's height baseline. None of them sorts or windows
the points themselves; all groupings are map-side combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions import spectral
from terrasift.operators import features as feat
from terrasift.operators import metrics, profiles, quality
from terrasift.schema import BANDS, LABEL, POINT_COLUMNS
from terrasift.session import read_table, work_dir


def points_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lidar_points")


def point_columns(spark: SparkSession, root: str) -> DataFrame:
    """The seven model columns of every point."""
    return feat.point_columns(points_of(spark, root))


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """The seven model columns of every point that carries a label."""
    return feat.labelled_points(feat.point_columns(points_of(spark, root)))


def coordinates(spark: SparkSession, root: str) -> DataFrame:
    """tile_id, xyz and its unpacked x, y, z for every point."""
    return points_of(spark, root).select("tile_id", "xyz", *[c.alias(n) for n, c in spectral.coordinates().items()])


def relative_height(spark: SparkSession, root: str) -> DataFrame:
    """Height above the lowest point of each split, for every point."""
    return feat.relative_height(points_of(spark, root))


def height_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per split: baseline with and without unlabelled points, rows and rows lacking z."""
    return profiles.height_baselines(points_of(spark, root))


def _bands(spark: SparkSession, root: str, names: list[str], out: dict) -> DataFrame:
    return points_of(spark, root).select(*names, *[c.alias(n) for n, c in out.items()])


def ndvi(spark: SparkSession, root: str) -> DataFrame:
    return _bands(spark, root, ["Red", "Infrared"], {"ndvi": spectral.ndvi()})


def excess_green(spark: SparkSession, root: str) -> DataFrame:
    return _bands(spark, root, ["Red", "Green", "Blue"], {"exg": spectral.excess_green()})


def brightness(spark: SparkSession, root: str) -> DataFrame:
    return _bands(spark, root, ["Red", "Green", "Blue"], {"color_intensity": spectral.brightness()})


def chromaticity(spark: SparkSession, root: str) -> DataFrame:
    return _bands(spark, root, ["Red", "Green", "Blue"], spectral.chromaticity())


def nir_ratio(spark: SparkSession, root: str) -> DataFrame:
    return _bands(spark, root, BANDS, {"nir_ratio": spectral.nir_ratio()})


def spectral_features(spark: SparkSession, root: str) -> DataFrame:
    """All seven spectral features of every point, in one projection."""
    return feat.spectral_features(points_of(spark, root))


def point_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature table: labelled points of both splits with their eleven derived columns."""
    return feat.point_features(points_of(spark, root))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """(split, Classification, features) with the twelve model features as an ordered array."""
    return feat.feature_vectors(point_features(spark, root))


def point_count(spark: SparkSession, root: str) -> DataFrame:
    """Points per split; an empty split raises."""
    return profiles.point_count(points_of(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.class_distribution(points_of(spark, root))


def tile_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiles.tile_statistics(points_of(spark, root))


def tile_density_skew(spark: SparkSession, root: str) -> DataFrame:
    return profiles.tile_density_skew(points_of(spark, root))


def tile_class_shares(spark: SparkSession, root: str) -> DataFrame:
    return profiles.tile_class_shares(points_of(spark, root))


def class_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.class_feature_profile(point_features(spark, root))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each model feature over training points."""
    vectors = feature_vectors(spark, root).where(F.col("split") == "train")
    return profiles.feature_stats(vectors)


def split_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return profiles.split_feature_drift(feature_vectors(spark, root))


def ndvi_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiles.ndvi_histogram(point_features(spark, root))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    train = point_features(spark, root).where(F.col("split") == "train")
    return profiles.approx_feature_quantiles(train)


def approx_distinct_points(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_distinct_points(points_of(spark, root))


def late_returns(spark: SparkSession, root: str) -> DataFrame:
    return profiles.late_returns(points_of(spark, root))


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted F1 of the rule-based stand-in predictions on the test points."""
    test = point_features(spark, root).where(F.col("split") == "test")
    return metrics.weighted_f1(metrics.rule_predictions(test))


def majority_baseline_f1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted test F1 of always predicting the most frequent training label."""
    pts = points_of(spark, root).select("split", LABEL)
    majority = metrics.majority_class(pts.where(F.col("split") == "train"))
    test = pts.where((F.col("split") == "test") & F.col(LABEL).isNotNull())
    preds = test.select(LABEL, F.lit(majority).cast("int").alias("prediction"))
    return metrics.weighted_f1(preds).select(
        F.lit(majority).cast("int").alias("majority_class"), "points", "f1_score")


def point_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Check every point, write failing rows (with reasons) and valid rows to two
    tables, and report rows per check.

    One pass writes both tables: rows are partitioned on write by `quarantined`,
    so `<output>/quarantined=true` holds the failing rows with their reasons and
    `<output>/quarantined=false` the clean rows. Counts are read back from the
    written tables, not recomputed from the input.
    """
    output = output or work_dir(spark, "point-validation")
    checked = quality.with_reasons(points_of(spark, root)).withColumn("quarantined", F.size("reasons") > 0)
    checked.write.partitionBy("quarantined").parquet(output)
    return quality.validation_counts(spark.read.parquet(output))


def dedup_points(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the points without exact repeats and report rows in and out per tile."""
    output = output or work_dir(spark, "dedup-points")
    points = points_of(spark, root)
    quality.distinct_rows(points).write.parquet(output)
    return quality.dedup_counts(points, spark.read.parquet(output))


def tile_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts per tile file, files without points included."""
    from terrasift.plans.tiles import manifest_of
    return quality.tile_quality_report(manifest_of(spark, root), points_of(spark, root))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "POINT_COLUMNS")]

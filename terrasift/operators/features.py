"""Point features: coordinates, relative height, spectral indices and the label filter.

Each split gets its own height baseline, the minimum z over all its rows taken
before unlabelled rows are dropped. The baseline is a grouped aggregate (one row
per split, map-side partial minimum) whose few values are brought to the driver
and inlined as literals, so feature derivation stays a narrow projection over
the scan. It is never a window over the whole split, which would pull every
point of a split into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions import spectral
from terrasift.operators.joins import sized
from terrasift.schema import BANDS, FEATURE_COLUMNS, LABEL, POINT_COLUMNS


def point_columns(points: DataFrame) -> DataFrame:
    """The seven model columns, values unchanged."""
    return points.select(*POINT_COLUMNS)


def labelled_points(points: DataFrame) -> DataFrame:
    """Rows carrying a label. Code 0 is a label; only NULL (or NaN for a floating label) is missing."""
    cond = F.col(LABEL).isNotNull()
    if dict(points.dtypes)[LABEL] in ("double", "float"):
        cond = cond & ~F.isnan(F.col(LABEL))
    return points.where(cond)


def with_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(spectral.coordinates())


def with_spectral(points: DataFrame) -> DataFrame:
    return points.withColumns(spectral.spectral_columns())


# Splits whose baselines are written into the plan as constants; more are joined as a table.
INLINED_SPLITS = 100


def split_baselines(points: DataFrame, split_col: str = "split") -> DataFrame:
    """Minimum non-NULL z per split, over every row of the split: (split, baseline)."""
    return points.groupBy(split_col).agg(F.min(spectral.coordinates()["z"]).alias("baseline"))


def baseline_map(points: DataFrame, split_col: str = "split") -> dict[str, float | None] | DataFrame:
    """The baseline of each split of `points`, from one aggregate pass, as `few_baselines` gives them."""
    return few_baselines(split_baselines(points, split_col), split_col)


def few_baselines(baselines: DataFrame, split_col: str = "split") -> dict[str, float | None] | DataFrame:
    """{split: baseline} for a few splits, the table of (split, baseline) for many."""
    baselines = sized(baselines)
    rows = baselines.limit(INLINED_SPLITS + 1).collect()
    if len(rows) > INLINED_SPLITS:
        return baselines
    return {r[split_col]: r["baseline"] for r in rows}


def with_relative_height(points: DataFrame, baselines: Mapping[str, float] | DataFrame | None = None,
                         split_col: str = "split") -> DataFrame:
    """Add `z_normalized = z - baseline of the row's split`.

    `baselines` may be a mapping split -> baseline (for example one saved with a
    model, so that later batches score consistently), a DataFrame of
    (split, baseline), or None to take each split's own minimum from `points`.
    Requires column `z`.
    """
    if baselines is None:
        baselines = baseline_map(points, split_col)
    if isinstance(baselines, Mapping):
        base: Column = F.lit(None).cast("double")
        for split, value in baselines.items():
            if value is not None:
                base = F.when(F.col(split_col) == split, F.lit(float(value))).otherwise(base)
        return points.withColumn("z_normalized", F.col("z") - base)
    joined = points.join(sized(baselines), split_col, "left")
    return joined.withColumn("z_normalized", F.col("z") - F.col("baseline")).drop("baseline")


def derive_features(points: DataFrame, baselines: Mapping[str, float] | DataFrame | None = None) -> DataFrame:
    """Coordinates, relative height and spectral features for every row; nothing is dropped."""
    out = with_coordinates(points)
    out = with_relative_height(out, baselines)
    return with_spectral(out)


def point_features(points: DataFrame, baselines: Mapping[str, float] | DataFrame | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """The model's feature table: split, the seven point columns and the eleven
    derived columns of every labelled row, repeats included.

    Heights are taken before the label filter, so unlabelled points still set the
    baseline. `keep` adds further input columns (for example `tile_id`) in front.
    """
    front = (keep or []) + ["split"]
    derived = derive_features(points.select(*dict.fromkeys(front + POINT_COLUMNS)), baselines)
    cols = front + POINT_COLUMNS + ["x", "y", "z", "z_normalized"] + list(spectral.spectral_columns())
    return labelled_points(derived.select(*cols))


def relative_height(points: DataFrame) -> DataFrame:
    """Height above the lowest point of the row's split, for every row."""
    baselines = baseline_map(points)
    base = points.select("tile_id", "split", spectral.coordinates()["z"].alias("z"))
    return with_relative_height(base, baselines).select("tile_id", "split", "z", "z_normalized")


def spectral_features(points: DataFrame) -> DataFrame:
    """The seven spectral features of every row, labelled or not."""
    return with_spectral(points.select("tile_id", *BANDS)).select(
        "tile_id", *BANDS, *spectral.spectral_columns())


def features_complete() -> Column:
    """True when all twelve model features are non-NULL and not NaN."""
    cond = F.lit(True)
    for name in FEATURE_COLUMNS:
        c = F.col(name).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def feature_array() -> Column:
    """The twelve model features as one ordered array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])


def feature_vectors(features: DataFrame) -> DataFrame:
    """(split, Classification, features) for feature rows whose twelve features are all present."""
    return features.where(features_complete()).select("split", LABEL, feature_array().alias("features"))

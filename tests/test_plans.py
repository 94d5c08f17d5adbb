"""Physical plans: no Python in the hot path, filters and columns pushed into
the scan, and no step that moves a whole table into one task."""

import pytest
from pyspark.sql import functions as F

from terrasift.plans import points, runs, tiles

BATCH_JOBS = {
    "point_features": points.point_features,
    "feature_vectors": points.feature_vectors,
    "relative_height": points.relative_height,
    "class_distribution": points.class_distribution,
    "tile_statistics": points.tile_statistics,
    "feature_stats": points.feature_stats,
    "tile_quality_report": points.tile_quality_report,
    "late_returns": points.late_returns,
    "split_scan": tiles.split_scan,
    "latest_runs": runs.latest_runs,
    "run_dashboard_series": runs.run_dashboard_series,
    "run_time_spread": runs.run_time_spread,
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_evaluation(spark, small, name):
    text = plan(BATCH_JOBS[name](spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["point_features", "relative_height", "tile_statistics", "late_returns"])
def test_points_never_gathered_into_one_partition(spark, small, name):
    assert "SinglePartition" not in plan(BATCH_JOBS[name](spark, small))


def test_label_filter_reaches_the_scan(spark, small):
    text = plan(points.labelled_points(spark, small))
    assert "PushedFilters: [IsNotNull(Classification)]" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(points.ndvi(spark, small))
    schema = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "Red" in schema and "Infrared" in schema and "xyz" not in schema and "gps_time" not in schema


def test_features_are_one_fused_projection(spark, small):
    df = points.point_features(spark, small).where(F.col("split") == "train")
    text = plan(df)
    assert "Exchange" not in text and text.startswith("*(1) ")

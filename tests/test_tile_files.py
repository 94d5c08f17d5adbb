"""Sampled jobs on surveys stored as one Parquet file per tile."""

import pytest
from pyspark.sql import functions as F

from terrasift.plans import points, tiles, training


@pytest.fixture(scope="module")
def survey(spark, small, tmp_path_factory):
    """Eight tile files per split, cut from the survey's points; only the first quarter of each split is readable."""
    folder, scratch = tmp_path_factory.mktemp("survey"), tmp_path_factory.mktemp("cut")
    rows = points.points_of(spark, small).withColumn("part", F.pmod(F.xxhash64("gps_time"), F.lit(8)))
    rows.repartition("split", "part").write.partitionBy("split", "part").parquet(str(scratch / "points"))
    for split in ("train", "test"):
        (folder / split).mkdir()
        for part in range(8):
            file = folder / split / f"tile_{part:05d}00_0000200.parquet"
            if part < 2:
                file.write_bytes(next((scratch / "points" / f"split={split}" / f"part={part}").glob("*.parquet")).read_bytes())
            else:
                file.write_text("made up for the test: not a Parquet file")
    sizes = {r["split"]: r["count"] for r in rows.where("part < 2").groupBy("split").count().collect()}
    return str(folder), sizes


def test_only_sampled_files_are_read(spark, survey):
    folder, sizes = survey
    got = tiles.split_scan(spark, "unused", 0.25, folder).collect()
    assert {r["split"]: (r["tiles"], r["points"]) for r in got} == {s: (2, n) for s, n in sizes.items()}
    assert {r["tile_id"] for r in tiles.sampled_files(spark, "unused", 0.25, folder).collect()} == {2, 100002}


def test_training_from_a_folder(spark, survey, scratch):
    folder, sizes = survey
    result = training.train_and_evaluate(spark, "unused", 0.25, scratch + "/run", folder=folder).first()
    assert result["record_count"] == sizes["train"] and 0 < result["f1_score"] <= 1
    again = training.evaluate_saved_model(spark, "unused", 0.25, scratch + "/run", folder).first()
    assert (again["test_points"], again["f1_score"]) == (result["test_points"], pytest.approx(result["f1_score"]))


def test_map_keeps_each_point_with_its_class(spark, small, scratch):
    counts = training.classify_survey(spark, small, scratch + "/map")
    table = spark.read.parquet(scratch + "/map/predictions")
    keys = ["tile_id", "split", "gps_time", "xyz"]
    assert table.select(keys).exceptAll(points.points_of(spark, small).select(keys)).count() == 0
    assert table.count() == counts.agg(F.sum("points")).first()[0] == points.points_of(spark, small).count()
    again = training.classify_survey(spark, small, scratch + "/again", scratch + "/map/model")
    assert sorted(map(str, again.collect())) == sorted(map(str, counts.collect()))

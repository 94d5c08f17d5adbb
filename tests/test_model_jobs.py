"""Saved baselines, cross-validation, comparison of models, and published tile files."""

import os

import pytest
from pyspark.sql import functions as F

from tables import point, tile_name, tile_row, write_tables
from terrasift.plans import tiles, training


def test_published_tile_files(spark, scratch):
    one, two, empty = 100002, 300004, 500006
    names = {tile: tile_name(tile) for tile in (one, two, empty)}
    listing = [tile_row("train", names[one], one), tile_row("train", "a copy + more.parquet", one), tile_row("test", names[two], two),
               tile_row("test", names[empty], empty), tile_row("test", "unknown.parquet"), tile_row("test", "_SUCCESS")]
    rows = [point(one, "test", [1.0, 2.0, 3.0], 2)] * 2 + [point(two, "test", [1.0, 2.0], None), point(77, "test", [0.0, 0.0, 0.0], 2)]
    write_tables(spark, scratch, points=rows, tiles=listing)
    got = {r.path: (r.tile_id, r.points) for r in tiles.survey_tile_files(spark, scratch, scratch + "/out").collect()}
    assert got == {"survey/train/a copy + more.parquet": (one, 2), f"survey/train/{names[one]}": (one, 0), f"survey/test/{names[two]}": (two, 1),
                   f"survey/test/{names[empty]}": (empty, 0), "survey/test/unknown.parquet": (None, 0)}
    assert all(os.path.isfile(f"{scratch}/out/{path}") for path in got)
    source = spark.read.parquet(scratch + "/lidar_points.parquet")
    for path in got:
        assert spark.read.parquet(f"{scratch}/out/{path}").schema == source.schema
    assert [r.tile_id for r in spark.read.parquet(scratch + "/out/quarantine").collect()] == [77]
    with pytest.raises(Exception, match="exist"):
        tiles.survey_tile_files(spark, scratch, scratch + "/out")


def test_training_from_published_files(spark, small, scratch):
    published = tiles.survey_tile_files(spark, small, scratch + "/out")
    folder = f"{scratch}/out/{published.first().path.split('/')[0]}"
    held = spark.read.parquet(small + "/lidar_points.parquet").count()
    outside = spark.read.parquet(scratch + "/out/quarantine").count()
    assert published.agg(F.sum("points")).first()[0] + outside == held
    from_files = tiles.split_scan(spark, "unused", 0.3, folder).collect()
    assert sorted(from_files) == sorted(tiles.split_scan(spark, small, 0.3).collect())
    result = training.train_and_evaluate(spark, "unused", 0.3, scratch + "/run", folder=folder).first()
    assert result.record_count == next(r.points for r in from_files if r.split == "train")

"""Edge cases on tables the tests build: band arithmetic, the file sample,
run-record parsing and the latest-run rules. All rows are made up for the tests."""

import math
import os

import pytest
from pyspark.sql import functions as F

from terrasift.plans import points, runs, tiles

from tables import T0, point, run_body, tile_name, tile_row, write_tables


@pytest.fixture(scope="module")
def band_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bands"))
    rows = [
        point(1, "train", [1.0, 2.0, 10.0], 2, red=100, green=200, blue=50, nir=300),
        point(1, "train", [1.0, 2.0, 10.0], 2, red=100, green=200, blue=50, nir=300),  # exact repeat
        point(1, "train", [3.0, 4.0, 5.0], None),                                     # unlabelled lowest point
        point(1, "train", [5.0, 6.0, 7.0], 5, red=0, green=0, blue=0, nir=0),         # black
        point(1, "train", [5.0, 6.0, 8.0], 6, red=0, green=0, blue=0, nir=40),        # dark, infrared only
        point(2, "test", [7.0, 8.0], 2),                                              # no z
        point(2, "test", [7.0, 8.0, 20.0], 9, red=None, nir=500),                      # missing red
        point(2, "test", [7.0, 8.0, 30.0], 0, red=65535, green=65535, blue=65535, nir=65535),
    ]
    return write_tables(spark, root, points=rows)


def by_z(df):
    return {r["z"]: r for r in df.collect()}


def test_ndvi_guard_and_nulls(spark, band_root):
    got = [(r["Red"], r["Infrared"], r["ndvi"]) for r in points.ndvi(spark, band_root).collect()]
    assert (0, 0, 0.0) in got
    assert (None, 500, None) in got
    assert (100, 300, 0.5) in got
    assert all(v is None or -1.0 <= v <= 1.0 for _, _, v in got)


def test_black_and_dark_points(spark, band_root):
    rows = by_z(points.point_features(spark, band_root))
    black, dark = rows[7.0], rows[8.0]
    assert black["red_norm"] == 0.0 and black["nir_ratio"] == 0.0 and black["ndvi"] == 0.0
    assert math.isclose(dark["nir_ratio"], 40 * 1e6, rel_tol=1e-12)
    assert dark["ndvi"] == 1.0


def test_wide_bands_do_not_overflow(spark, band_root):
    row = by_z(points.point_features(spark, band_root))[30.0]
    assert row["exg"] == 0.0
    assert row["color_intensity"] == 65535.0


def test_baseline_includes_unlabelled_rows(spark, band_root):
    rows = by_z(points.point_features(spark, band_root))
    assert 5.0 not in rows
    assert rows[10.0]["z_normalized"] == 5.0
    assert rows[20.0]["z_normalized"] == 0.0
    assert rows[None]["z"] is None and rows[None]["z_normalized"] is None


def test_features_keep_repeats_and_drop_unlabelled(spark, band_root):
    df = points.point_features(spark, band_root)
    assert df.count() == 7
    assert df.where(F.col("z") == 10.0).count() == 2


def test_vectors_skip_rows_missing_a_feature(spark, band_root):
    vectors = points.feature_vectors(spark, band_root).collect()
    assert len(vectors) == 5
    assert all(len(r["features"]) == 12 and all(v is not None for v in r["features"]) for r in vectors)


def test_tile_density_against_the_median_tile(spark, tmp_path):
    # train: tiles of 1, 2, 3 and 40 points (median 2.5, the mean of the middle two);
    # test: one tile, its own median.
    sizes = {("train", 1): 1, ("train", 2): 2, ("train", 3): 3, ("train", 4): 40, ("test", 9): 5}
    rows = [point(t, split, [float(i), 0.0, 1.0], 2 if i % 2 else None)
            for (split, t), n in sizes.items() for i in range(n)]
    root = write_tables(spark, str(tmp_path), points=rows)
    got = {(r["split"], r["tile_id"]): r for r in points.tile_density_skew(spark, root).collect()}
    assert set(got) == set(sizes)
    assert all(got[k]["points"] == n for k, n in sizes.items())
    assert {r["median_points"] for k, r in got.items() if k[0] == "train"} == {2.5}
    assert got[("train", 4)]["pieces"] == 16 and got[("train", 4)]["dense"]
    assert got[("train", 1)]["pieces"] == 1 and not got[("train", 1)]["dense"]
    assert got[("test", 9)]["ratio"] == 1.0 and not got[("test", 9)]["dense"]


def test_empty_split_raises(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), points=[point(1, "train", [0.0, 0.0, 1.0], 2)])
    with pytest.raises(Exception, match="no rows in split test"):
        points.point_count(spark, root).collect()


@pytest.fixture(scope="module")
def tile_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiles"))
    listing = [tile_row("train", tile_name(i), i) for i in range(100, 200)]
    listing += [tile_row("test", tile_name(i), i) for i in range(500, 507)]
    listing += [
        tile_row("train", "_SUCCESS"), tile_row("train", "notes.txt"),
        tile_row("train", ".tile_0000100_0000000.parquet.crc"),
        tile_row("train", "TILE_0000999_0000000.PARQUET"),
        tile_row("train", "tile_" + "x" * 200 + ".parquet.tmp"),
        tile_row("test", "old.parquet", is_dir=True, size=0),
    ]
    pts = [point(i, "train", [float(i), 0.0, 1.0], 2) for i in range(100, 200)]
    pts += [point(i, "test", [float(i), 0.0, 1.0], 2) for i in range(500, 507)]
    return write_tables(spark, root, points=pts, tiles=listing)


def sample_paths(spark, root, fraction, split="train"):
    df = tiles.tile_sample(spark, root, fraction).where(F.col("split") == split)
    return [r["path"] for r in df.orderBy("rank").collect()]


def test_manifest_ignores_strays(spark, tile_root):
    paths = [r["path"] for r in tiles.tile_manifest(spark, tile_root).collect()]
    assert len(paths) == 107
    assert all(p.endswith(".parquet") and "/tile_" in p for p in paths)


def test_sample_size_is_truncated_in_double(spark, tile_root):
    assert len(sample_paths(spark, tile_root, 0.29)) == int(100 * 0.29) == 28


def test_sample_bounds(spark, tile_root):
    assert len(sample_paths(spark, tile_root, 0.0)) == 1
    assert len(sample_paths(spark, tile_root, -3.0)) == 1
    assert len(sample_paths(spark, tile_root, 2.0)) == 100
    assert len(sample_paths(spark, tile_root, 0.1, "test")) == 1


def test_samples_nest_in_path_order(spark, tile_root):
    small, large = sample_paths(spark, tile_root, 0.05), sample_paths(spark, tile_root, 0.3)
    assert large[:len(small)] == small
    assert large == sorted(large)


def test_split_scan_reads_sampled_tiles_only(spark, tile_root):
    got = {r["split"]: (r["tiles"], r["points"]) for r in tiles.split_scan(spark, tile_root, 0.1).collect()}
    assert got == {"train": (10, 10), "test": (1, 1)}


def test_missing_split_folder_raises(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), tiles=[tile_row("train", tile_name(1), 1)])
    with pytest.raises(ValueError, match="split folder test"):
        tiles.tile_manifest(spark, root)


@pytest.fixture(scope="module")
def run_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("runs"))
    files = [
        ("a.json", run_body(indent=4), T0),
        ("b.json", run_body(start_time="2026-01-06 10:00:00", t_overall=40.0), T0),
        ("c.json", run_body(start_time="2026-01-06 10:00:00", t_overall=45.0), T0),
        ("d.json", run_body(drop=["start_time"], t_overall=1.0), T0),
        ("e.json", run_body(drop=["executor_cores"]), T0),
        ("f.json", run_body(executor_memory_gb=None), T0),
        ("g.json", run_body(num_executors=8, sample_fraction=0.05, notes="séance ☃"), T0),
        ("h.json", run_body(num_executors=8, sample_fraction=0.1), T0),
        ("i.json", run_body(sample_fraction=0.125), T0),
        ("j.json", run_body(indent=2)[:40], T0),  # truncated body, made up for the test
    ]
    labels = [("16E/16G/2C", "Medium cluster · 16")]
    return write_tables(spark, root, run_files=files, labels=labels)


def test_run_scan_fails_naming_the_file(spark, run_root):
    with pytest.raises(Exception, match="malformed run file: j.json"):
        runs.run_scan(spark, run_root).collect()


def test_quarantine_reasons(spark, run_root):
    got = {r["file_name"]: (r["reason"], list(r["missing"])) for r in runs.run_quarantine(spark, run_root).collect()}
    assert got == {"e.json": ("incomplete", ["executor_cores"]),
                   "f.json": ("incomplete", ["executor_memory_gb"]),
                   "j.json": ("malformed", [])}


def test_valid_runs_parse_indented_and_one_line_bodies(spark, run_root):
    got = {r["file_name"]: r for r in runs.valid_runs(spark, run_root).collect()}
    assert sorted(got) == ["a.json", "b.json", "c.json", "d.json", "g.json", "h.json", "i.json"]
    assert got["a.json"]["record_count"] == 1000 and got["d.json"]["start_time"] is None


def test_latest_run_wins_with_ties_to_greatest_name(spark, run_root):
    got = {(r["config_key"], r["fraction_pct"]): r["file_name"] for r in runs.latest_runs(spark, run_root).collect()}
    assert got == {("16E/16G/2C", 10): "c.json", ("16E/16G/2C", 13): "i.json",
                   ("8E/16G/2C", 5): "g.json", ("8E/16G/2C", 10): "h.json"}


def test_series_carry_their_percent(spark, run_root):
    rows = runs.run_dashboard_series(spark, run_root).where(F.col("metric") == "t_overall").collect()
    got = {(r["label"], r["fraction_pct"]): r["value"] for r in rows}
    assert got == {("Medium cluster · 16", 10): 45.0, ("8E/16G/2C", 5): 50.0, ("8E/16G/2C", 10): 50.0}


def test_grid_gaps_show_missing_percents(spark, run_root):
    got = {r["config_key"]: (list(r["present"]), list(r["missing"]), list(r["off_grid"]))
           for r in runs.grid_gaps(spark, run_root).collect()}
    assert got == {"16E/16G/2C": ([10], [1, 5], [13]), "8E/16G/2C": ([5, 10], [1], [])}


def test_fraction_pct_rounds_half_up(spark, tmp_path):
    files = [(f"{i}.json", run_body(sample_fraction=f), T0) for i, f in enumerate([0.125, 0.145, 0.025, 0.005])]
    root = write_tables(spark, str(tmp_path), run_files=files)
    got = sorted((r["sample_fraction"], r["fraction_pct"]) for r in runs.fraction_pct(spark, root).collect())
    assert got == [(0.005, 1), (0.025, 3), (0.125, 13), (0.145, 14)]


def test_a_run_file_holds_exactly_one_json_object(spark):
    from terrasift.sources import runs
    good = '{"num_executors": "8", "record_count": 5.0, "f1_score": 0.5}'
    bad = [good + good, good + " trailing", good + "}", good.replace('"', "'"), f"[{good}]", "", "7", good[:-1], f"{good},{good}", None]
    files = spark.createDataFrame([(str(i), body) for i, body in enumerate([good, *bad])], "file_name string, body string")
    rows = {r.file_name: r for r in runs.parse_runs(files).collect()}
    assert not rows["0"].malformed and (rows["0"].num_executors, rows["0"].record_count) == (8, 5)
    assert all(rows[str(i + 1)].malformed for i in range(len(bad)))


def test_memory_settings_in_gb():
    from terrasift.plans.training import memory_gb
    assert [memory_gb(s) for s in ("4g", "4096", "512m", "1t", "2GB")] == [4, 4, 0.5, 1024, 2]

"""Model invariants: forest shape, scales, importances, predictions, metrics,
save and reload, the training job and its saved-model evaluation."""

import math
import os

import pytest
from pyspark.sql import functions as F

from terrasift.operators import features as feat
from terrasift.operators import model as mdl
from terrasift.plans import points, training
from terrasift.schema import FEATURE_COLUMNS, LABEL, RUN_FIELD_NAMES
from terrasift.sources import runs as run_src

from tables import point, tile_name, tile_row, write_tables


@pytest.fixture(scope="module")
def train_labels(spark, small):
    rows = points.feature_vectors(spark, small).where(F.col("split") == "train").select(LABEL).distinct().collect()
    return {r[0] for r in rows}


@pytest.fixture(scope="module")
def fitted(spark, small):
    """A model fitted on the whole training split and its persisted test predictions."""
    model, features = training.fit_whole_train(spark, small)
    test = features.where((F.col("split") == "test") & feat.features_complete())
    preds = mdl.score(model, test, [LABEL]).persist()
    yield model, test, preds
    preds.unpersist()


def test_forest_shape(spark, small, train_labels):
    row = training.forest_fit(spark, small).first()
    assert row["num_trees"] == 20 and row["num_features"] == 12
    assert row["num_classes"] == max(train_labels) + 1
    assert 1 <= row["max_depth"] <= 6 and row["total_nodes"] >= 20


def test_fitted_scales_are_sample_deviations(spark, small):
    scales = {r["feature"]: r["stddev"] for r in training.model_fit(spark, small).collect()}
    stats = {r["feature"]: r["stddev"] for r in points.feature_stats(spark, small).collect()}
    assert list(scales) == FEATURE_COLUMNS
    for name in FEATURE_COLUMNS:
        assert math.isclose(scales[name], stats[name], rel_tol=1e-9, abs_tol=1e-12)


def test_a_fit_does_not_depend_on_the_order_of_its_rows(spark, small):
    rows = training.whole_features(spark, small).where("split = 'train'").coalesce(1)
    one, other = (mdl.fit_model(rows.sortWithinPartitions(order), num_trees=3, max_depth=4) for order in (F.col("x"), F.col("x").desc()))
    assert mdl.forest_of(one).toDebugString.split("\n", 1)[1] == mdl.forest_of(other).toDebugString.split("\n", 1)[1]


def test_training_rows_are_dealt_evenly_to_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 10_000, 1, 1).select(F.col("id").alias(LABEL))
    for count, parts in ((10_000, cores), (cores * mdl.SPREAD_ROWS + 1, 2 * cores)):
        held = mdl.spread(rows, count).groupBy(F.spark_partition_id()).count().collect()
        assert len(held) == parts and max(r["count"] for r in held) - min(r["count"] for r in held) <= 1


def test_scaled_features_divide_by_deviation(spark, small):
    stats = [r["stddev"] for r in points.feature_stats(spark, small).orderBy("position").collect()]
    raw = points.feature_vectors(spark, small).where(F.col("split") == "train").select("features").collect()
    want = sorted(tuple(round(v / sd if sd else 0.0, 9) for v, sd in zip(r[0], stats)) for r in raw)
    got = sorted(tuple(round(v, 9) for v in r["scaled"]) for r in training.scaled_features(spark, small).collect())
    assert got == want


def test_importances_sum_to_one(spark, small):
    imp = [r["importance"] for r in training.feature_importances(spark, small).orderBy("position").collect()]
    assert len(imp) == 12 and all(v >= 0 for v in imp)
    assert math.isclose(sum(imp), 1.0, abs_tol=1e-9)


def test_predictions_cover_test_rows_with_training_codes(spark, small, fitted, train_labels):
    _, _, preds = fitted
    expected = (points.feature_vectors(spark, small).where(F.col("split") == "test")
                .groupBy(LABEL).count().collect())
    got = preds.groupBy(LABEL).count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert {r[0] for r in preds.select("prediction").distinct().collect()} <= train_labels


def test_reloaded_model_predicts_the_same(spark, small, tmp_path):
    row = training.model_save(spark, small, str(tmp_path)).first()
    assert row["scored"] > 0 and row["same"] == row["scored"]
    assert os.path.isdir(tmp_path / "model" / "stages")


@pytest.fixture(scope="module")
def trained(spark, medium, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("train"))
    return out, training.train_and_evaluate(spark, medium, 0.1, out).first()


def test_training_appends_a_run_record(spark, trained):
    out, row = trained
    runs = spark.read.parquet(os.path.join(out, "runs")).collect()
    assert len(runs) == 1 and runs[0]["record_count"] == row["record_count"]
    assert math.isclose(runs[0]["t_total_pipeline"], runs[0]["t_features"] + runs[0]["t_train"])


def test_run_record_survives_a_run_file_round_trip(spark, trained, tmp_path):
    """The appended record, written as a JSON run file, reads back through the
    strict run-file parser with all 13 fields unchanged."""
    out, _ = trained
    table = spark.read.parquet(os.path.join(out, "runs"))
    folder = str(tmp_path / "run-files")
    table.select(F.to_json(F.struct(*RUN_FIELD_NAMES))).write.text(folder)
    back = run_src.run_scan(run_src.read_run_files(spark, folder, "part-*")).collect()
    before = table.collect()
    assert len(back) == len(before) == 1
    for name in RUN_FIELD_NAMES:
        assert back[0][name] == before[0][name], name


def test_saved_model_scores_as_the_run(spark, medium, trained):
    out, row = trained
    saved = training.evaluate_saved(spark, medium, os.path.join(out, "model"), 0.1).first()
    assert saved["test_points"] == row["test_points"]
    assert abs(saved["f1_score"] - row["f1_score"]) <= 1e-12


def test_bad_labels_are_rejected(spark, tmp_path):
    pts = [point(1, "train", [float(i), 0.0, float(i)], 150 if i == 3 else 2) for i in range(10)]
    pts += [point(2, "test", [float(i), 0.0, 1.0], 2) for i in range(3)]
    listing = [tile_row("train", tile_name(1), 1), tile_row("test", tile_name(2), 2)]
    root = write_tables(spark, str(tmp_path / "data"), points=pts, tiles=listing)
    with pytest.raises(ValueError, match="integer codes"):
        training.train_and_evaluate(spark, root, 1.0, str(tmp_path / "out"))


def test_empty_test_sample_raises(spark, tmp_path):
    pts = [point(1, "train", [float(i), 0.0, float(i)], 2) for i in range(10)]
    listing = [tile_row("train", tile_name(1), 1), tile_row("test", tile_name(2), 2)]
    root = write_tables(spark, str(tmp_path / "data"), points=pts, tiles=listing)
    with pytest.raises(ValueError, match="split test has no rows"):
        training.train_and_evaluate(spark, root, 1.0, str(tmp_path / "out"))


def test_scaling_experiment_nests(spark, small, tmp_path):
    rows = training.scaling_experiment(spark, small, output=str(tmp_path)).orderBy("sample_fraction").collect()
    assert [r["sample_fraction"] for r in rows] == [0.01, 0.05, 0.1]
    for a, b in zip(rows, rows[1:]):
        assert a["train_tiles"] <= b["train_tiles"] and a["record_count"] <= b["record_count"]
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 3


def test_survey_classification_covers_every_point(spark, small, tmp_path, train_labels):
    counts = training.classify_survey(spark, small, str(tmp_path))
    per_tile = {r["tile_id"]: r["n"] for r in counts.groupBy("tile_id").agg(F.sum("points").alias("n")).collect()}
    expected = {r["tile_id"]: r["count"] for r in points.points_of(spark, small).groupBy("tile_id").count().collect()}
    assert per_tile == expected
    codes = {r[0] for r in counts.select("prediction").distinct().collect()} - {None}
    assert codes <= train_labels

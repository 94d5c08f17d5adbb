"""Training jobs: fit, score, save and evaluate the land-cover forest.

The whole-survey jobs fit on every training point; the sampled jobs
(`train_and_evaluate`, `evaluate_saved_model`, `scaling_experiment`) read only
the file-prefix sample of each split. Per split, one aggregate pass yields both
the row count and the height baseline; the baselines are inlined as literals,
so feature derivation is a narrow projection fused into the scan.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from terrasift.functions import spectral
from terrasift.operators import features as feat
from terrasift.operators import metrics
from terrasift.operators import model as mdl
from terrasift.schema import FEATURE_COLUMNS, LABEL, RUN_FIELD_NAMES, SPLITS
from terrasift.session import read_table, work_dir
from terrasift.sources import runs as run_src
from terrasift.plans.tiles import sampled_files, sampled_split_points

# Sample fractions of the standard scaling experiment.
EXPERIMENT_FRACTIONS = (0.01, 0.05, 0.1)


def whole_features(spark: SparkSession, root: str, baselines=None) -> DataFrame:
    """The feature table of the whole survey, each split with its own baseline or the given one."""
    return feat.point_features(read_table(spark, root, "lidar_points"), baselines)


def fit_whole_train(spark: SparkSession, root: str, model_path: str | None = None):
    """(model, feature table): the pipeline fitted on every training point, or the saved
    one at `model_path`, which is never refitted and keeps the baselines saved with it."""
    if model_path is not None:
        return mdl.load_model(model_path), whole_features(spark, root, mdl.saved_baselines(spark, model_path))
    features = whole_features(spark, root)
    return mdl.fit_model(features.where(F.col("split") == "train")), features


def fit_and_save(spark: SparkSession, root: str, output: str) -> str:
    """Fit the pipeline on every training point and save it with its baselines under `output`; returns the model's path."""
    points = read_table(spark, root, "lidar_points")
    baselines = feat.baseline_map(points)
    model = mdl.fit_model(feat.point_features(points.where(F.col("split") == "train"), baselines))
    return mdl.save_with_baselines(spark, model, baselines, output)


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """(Classification, scaled): training vectors divided by their sample standard deviations."""
    train = feat.feature_vectors(whole_features(spark, root)).where(F.col("split") == "train")
    vectors = train.select(LABEL, array_to_vector("features").alias("v"))
    scaler = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(vectors)
    return scaler.transform(vectors).select(LABEL, vector_to_array("s").alias("scaled"))


def forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest alone on scaled training vectors and describe it."""
    train = feat.feature_vectors(whole_features(spark, root)).where(F.col("split") == "train")
    vectors = train.select(LABEL, array_to_vector("features").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mdl.validate_labels(vectors)
        scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)
        forest = mdl.build_pipeline().getStages()[-1].fit(scaler.fit(vectors).transform(vectors))
    finally:
        vectors.unpersist()
    trees = forest.trees
    row = Row(num_trees=len(trees), num_features=forest.numFeatures, num_classes=forest.numClasses,
              max_depth=max(t.depth for t in trees), total_nodes=sum(t.numNodes for t in trees))
    return spark.createDataFrame([row], "num_trees int, num_features int, num_classes int, max_depth int, "
                                        "total_nodes int")


def model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the whole pipeline on the training split; report each feature's fitted scale."""
    model, _ = fit_whole_train(spark, root)
    std = mdl.scaler_of(model).std.toArray()
    rows = [(i + 1, name, float(std[i])) for i, name in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "position int, feature string, stddev double")


def feature_importances(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each feature's share of the forest's total impurity decrease."""
    model, _ = fit_whole_train(spark, root, model_path)
    imp = mdl.forest_of(model).featureImportances.toArray()
    rows = [(i + 1, name, float(imp[i])) for i, name in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def test_predictions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """(Classification, prediction) for every test row whose twelve features are present.

    The model is the saved one at `model_path`, or else fitted on the training split.
    """
    model, features = fit_whole_train(spark, root, model_path)
    test = features.where((F.col("split") == "test") & feat.features_complete())
    return mdl.score(model, test, [LABEL])


def predict(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    return test_predictions(spark, root, model_path)


def confusion_matrix(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    return metrics.confusion_matrix(test_predictions(spark, root, model_path))


def per_class_metrics(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    return metrics.per_class_metrics(test_predictions(spark, root, model_path))


def model_save(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Save the fitted model under `<output>/model`, reload it and count agreeing test predictions.

    Both models score the same rows in one pass: the reloaded model's prediction
    is kept as a column before the original model scores the row again.
    """
    output = output or work_dir(spark, "model-save")
    model, features = fit_whole_train(spark, root)
    path = os.path.join(output, "model")
    mdl.save_model(model, path)
    loaded = mdl.load_model(path)
    test = features.where((F.col("split") == "test") & feat.features_complete())
    first = mdl.score(loaded, test, list(test.columns)).withColumnRenamed("prediction", "reloaded")
    both = mdl.score(model, first, [LABEL, "reloaded"])
    return both.agg(F.count(F.lit(1)).alias("scored"),
                    F.count(F.when(F.col("reloaded") == F.col("prediction"), 1)).alias("same"))


def _split_load(points: DataFrame) -> dict[str, tuple[int, float | None]]:
    """{split: (rows, baseline)} from one aggregate pass; raises on a split without rows."""
    z = spectral.coordinates()["z"]
    got = {r["split"]: (r["rows"], r["baseline"]) for r in
           points.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.min(z).alias("baseline")).collect()}
    for split in SPLITS:
        if got.get(split, (0, None))[0] == 0:
            raise ValueError(f"the tile sample of split {split} has no rows")
    return got


def cluster_shape(spark: SparkSession) -> tuple[int, int, int]:
    """Executors, cores per executor and memory per executor in whole GB (1 at least) of the session.

    A local session is one executor with the driver's cores and memory.
    """
    context, conf = spark.sparkContext, spark.sparkContext.getConf()
    local = context.master.startswith("local") and not context.master.startswith("local-cluster")
    executors = 1 if local else int(conf.get("spark.executor.instances", "0")) or max(
        1, context._jsc.sc().getExecutorMemoryStatus().size() - 1)
    cores = context.defaultParallelism if local else int(conf.get("spark.executor.cores", "0")) or max(
        1, context.defaultParallelism // executors)
    memory = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    return executors, cores, max(1, round(memory_gb(memory)))


def memory_gb(setting: str) -> float:
    """GB in a memory setting such as `4g`, `512m` or `1t`; a bare number counts MB."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)b?\s*", setting.lower()).groups()
    return int(number) * 1024.0 ** ("kmgtp".index(unit or "m") - 2)


def train_and_evaluate(spark: SparkSession, root: str, fraction: float = 0.1, output: str | None = None,
                       run_table: str | None = None, folder: str | None = None) -> DataFrame:
    """The training job: sample tiles, derive features, fit, score test F1, save
    the model to `<output>/model` (replacing any earlier one) and append a run
    record to `run_table` (default `<output>/runs`).

    Returns one row (record_count, test_points, f1_score). A rerun with the same
    output starts over and replaces the model. With `folder`, the job samples and
    reads the tile files under it instead of the tables under `root`.
    """
    started = time.time()
    start_text = datetime.now().replace(microsecond=0)
    output = output or work_dir(spark, "train")
    run_table = run_table or os.path.join(output, "runs")

    _, points = sampled_split_points(spark, root, fraction, folder)
    load = _split_load(points)
    t_load = time.time() - started

    t0 = time.time()
    baselines = {s: load[s][1] for s in load}
    features = feat.point_features(points, baselines)
    t_features = time.time() - t0

    t0 = time.time()
    model = mdl.fit_model(features.where(F.col("split") == "train"))
    t_train = time.time() - t0

    test = features.where((F.col("split") == "test") & feat.features_complete())
    score = metrics.weighted_f1(mdl.score(model, test, [LABEL])).first()
    mdl.save_with_baselines(spark, model, baselines, output)
    t_overall = time.time() - started

    executors, cores, memory = cluster_shape(spark)
    record = {
        "start_time": start_text, "data_path": folder or root, "sample_fraction": float(fraction),
        "num_executors": executors, "executor_cores": cores, "executor_memory_gb": memory,
        "record_count": int(load["train"][0]), "f1_score": score["f1_score"],
        "t_load": t_load, "t_features": t_features, "t_train": t_train,
        "t_total_pipeline": t_features + t_train, "t_overall": t_overall,
    }
    name = f"run-{start_text:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}.json"
    run_src.append_runs(spark.createDataFrame([Row(file_name=name, **{k: record[k] for k in RUN_FIELD_NAMES})],
                                              run_src.run_table_schema()), run_table)
    return spark.createDataFrame([(int(load["train"][0]), int(score["points"] or 0), score["f1_score"])],
                                 "record_count bigint, test_points bigint, f1_score double")


def evaluate_saved(spark: SparkSession, root: str, model_path: str, fraction: float = 0.1,
                   folder: str | None = None) -> DataFrame:
    """(test_points, f1_score) of a saved model on the sampled test split; nothing is refitted."""
    model = mdl.load_model(model_path)
    _, points = sampled_split_points(spark, root, fraction, folder)
    test = points.where(F.col("split") == "test")
    z = spectral.coordinates()["z"]
    row = test.agg(F.count(F.lit(1)).alias("rows"), F.min(z).alias("baseline")).first()
    if not row["rows"]:
        raise ValueError("the tile sample of split test has no rows")
    features = feat.point_features(test, {"test": row["baseline"]})
    scored = mdl.score(model, features.where(feat.features_complete()), [LABEL])
    return metrics.weighted_f1(scored).select(F.col("points").alias("test_points"), "f1_score")


def evaluate_saved_model(spark: SparkSession, root: str, fraction: float = 0.1,
                         output: str | None = None, folder: str | None = None) -> DataFrame:
    """Score the sampled test split with the model a training run saved under `<output>/model`.

    Without an `output`, a training run at the same fraction is made first.
    """
    if output is None:
        output = work_dir(spark, "train")
        train_and_evaluate(spark, root, fraction, output, folder=folder)
    return evaluate_saved(spark, root, os.path.join(output, "model"), fraction, folder)


def scaling_experiment(spark: SparkSession, root: str, fractions=EXPERIMENT_FRACTIONS,
                       output: str | None = None, folder: str | None = None) -> DataFrame:
    """Run the training job once per fraction; each saves its own model and all
    append to one run table under `output`."""
    output = output or work_dir(spark, "scaling")
    runs = os.path.join(output, "runs")
    rows = []
    for f in fractions:
        result = train_and_evaluate(spark, root, f, os.path.join(output, f"fraction={f}"), runs, folder).first()
        files = {r["split"]: r["n"] for r in
                 sampled_files(spark, root, f, folder).groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows.append((float(f), int(files.get("train", 0)), int(files.get("test", 0)),
                     int(result["record_count"]), result["f1_score"]))
    return spark.createDataFrame(rows, "sample_fraction double, train_tiles int, test_tiles int, "
                                       "record_count bigint, f1_score double")


def classify_survey(spark: SparkSession, root: str, output: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Score every point of the survey with a saved model; count predicted classes per tile.

    Without `model_path`, a model is first fitted on the whole training split and saved
    under `<output>/model`. Heights are taken from the baselines saved with the model, or
    from the survey's own if there are none. The map itself is written to `<output>/predictions`: one row
    per point with its tile, split, time, coordinates and predicted class. It is ordered
    by tile and time, so a tile fills neighbouring files and a dense one spans several.
    """
    output = output or work_dir(spark, "classify")
    points = read_table(spark, root, "lidar_points")
    model_path = model_path or fit_and_save(spark, root, output)
    baselines = mdl.saved_baselines(spark, model_path) or feat.baseline_map(points)
    derived = feat.derive_features(points.select("tile_id", "split", "gps_time", *feat.POINT_COLUMNS), baselines)
    scored = mdl.score(mdl.load_model(model_path), derived, ["tile_id", "split", "gps_time", "xyz"])
    table = os.path.join(output, "predictions")
    order = ["tile_id", "gps_time"]
    scored.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(table)
    return (spark.read.parquet(table).groupBy("tile_id", "prediction")
            .agg(F.count(F.lit(1)).alias("points")))

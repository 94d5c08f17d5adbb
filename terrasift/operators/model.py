"""The classifier: feature packing, scaling and a random forest as one Spark ML pipeline.

Defaults follow the training job: 20 trees of depth at most 6, seed 42, Gini
impurity, 32 bins, bootstrap samples and about sqrt(12) features tried per split,
on raw land-cover codes (so predictions are codes too). Each feature is divided
by its training sample standard deviation, without centring; a constant feature
scales to 0.
"""

from __future__ import annotations

import math
import os
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StandardScalerModel, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.operators.features import features_complete, few_baselines
from terrasift.schema import FEATURE_COLUMNS, LABEL, MAX_CLASSES
from terrasift.session import read_if_written

SPREAD_ROWS = 1_000_000  # most training rows that one task of a fit handles after `spread`
MODEL_OUTPUTS = ["features", "scaled_features", "rawPrediction", "probability", "prediction"]


def build_pipeline(features: Sequence[str] = FEATURE_COLUMNS, num_trees: int = 20, max_depth: int = 6,
                   seed: int = 42, label: str = LABEL) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)
    forest = RandomForestClassifier(featuresCol="scaled_features", labelCol=label, numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, impurity="gini", maxBins=32,
                                    bootstrap=True, featureSubsetStrategy="auto")
    return Pipeline(stages=[assembler, scaler, forest])


def check_label_range(lo, hi, is_integral: bool = True) -> None:
    """Raise unless labels are integers in [0, MAX_CLASSES)."""
    if lo is None:
        raise ValueError("no labelled training rows")
    if not is_integral or lo < 0 or hi >= MAX_CLASSES:
        raise ValueError(f"labels must be integer codes in [0, {MAX_CLASSES}); found range [{lo}, {hi}]")


def validate_labels(labelled: DataFrame, label: str = LABEL) -> None:
    """Reject labels that are not integer codes 0-99, in one aggregate pass."""
    c = F.col(label)
    row = labelled.where(c.isNotNull()).agg(
        F.min(c).alias("lo"), F.max(c).alias("hi"),
        F.sum(F.when(c.cast("double") != F.floor(c.cast("double")), 1).otherwise(0)).alias("frac")).first()
    check_label_range(row["lo"], row["hi"], not row["frac"])


def spread(rows: DataFrame, count: int) -> DataFrame:
    """The `count` training rows dealt to equal parts, as many for every core.

    A fit passes over its rows once per tree level, and the fullest core decides how long a pass takes.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, math.ceil(count / (cores * SPREAD_ROWS))))


def label_order(features: Sequence[str], label: str = LABEL) -> Column:
    """A sort key that brings rows of one label together, each label's rows in order of a hash."""
    return F.shiftleft(F.col(label).try_cast("bigint"), 56) + F.shiftrightunsigned(F.xxhash64(*features), 8)


def fit_model(train_features: DataFrame, validate: bool = True, **params) -> PipelineModel:
    """Fit packing, scaling and forest on the labelled training rows whose twelve
    features are present. Rows with a missing feature are left out.

    The fit reads its input several times (scaler statistics, class count, split
    candidates, tree levels), so the rows are packed once and persisted for the
    duration of the fit. The label check is the pass that fills the cache, so the
    training rows are read from the source once. Rows of one label lie together:
    they take similar ways through the trees and add to neighbouring counts. Their
    order within a partition, and so the sample a seed draws, depends on the rows alone.
    """
    features = params.pop("features", FEATURE_COLUMNS)
    assembler, scaler, forest = build_pipeline(features, **params).getStages()
    rows = train_features.where(features_complete()).select(*features, LABEL).sortWithinPartitions(label_order(features))
    rows = assembler.transform(rows).select(LABEL, assembler.getOutputCol()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if validate:
            validate_labels(rows)
        scaling = scaler.fit(rows)
        return PipelineModel([assembler, scaling, forest.fit(scaling.transform(rows))])
    finally:
        rows.unpersist()


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return model.stages[-1]


def scaler_of(model: PipelineModel) -> StandardScalerModel:
    return model.stages[1]


def score(model: PipelineModel, features: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add an integer `prediction` to every row of `features`.

    Rows missing a model feature get a NULL prediction instead of failing the
    job: the assembler passes them through and the prediction is masked, so all
    rows are scored in a single pass.
    """
    assembler = model.stages[0].copy().setHandleInvalid("keep")
    scoring = PipelineModel(stages=[assembler] + list(model.stages[1:]))
    cols = list(keep) if keep is not None else [c for c in features.columns if c not in MODEL_OUTPUTS]
    scored = scoring.transform(features.select(*dict.fromkeys(cols + list(assembler.getInputCols()))))
    prediction = F.when(features_complete(), F.col("prediction").cast("int"))
    return scored.select(*cols, prediction.alias("prediction"))


def save_model(model: PipelineModel, path: str) -> None:
    """Write the model to `path`, replacing any model there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_with_baselines(spark: SparkSession, model: PipelineModel, baselines: Mapping[str, float] | DataFrame,
                        output: str) -> str:
    """Write the model to `<output>/model` and the height baselines it was fitted with to
    `<output>/baselines`, replacing earlier ones. Returns the model's path."""
    if isinstance(baselines, Mapping):
        baselines = spark.createDataFrame(list(baselines.items()), "split string, baseline double")
    path = os.path.join(output, "model")
    save_model(model, path)
    baselines.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, "baselines"))
    return path


def saved_baselines(spark: SparkSession, model_path: str) -> dict[str, float | None] | DataFrame | None:
    """The height baselines saved beside the model at `model_path`, None if there are none."""
    stored = read_if_written(spark, os.path.join(os.path.dirname(model_path.rstrip("/")), "baselines"))
    return None if stored is None else few_baselines(stored.select("split", "baseline"))


def forest_summary(model: PipelineModel) -> dict:
    forest = forest_of(model)
    trees = forest.trees
    return {
        "num_trees": len(trees),
        "num_features": forest.numFeatures,
        "num_classes": forest.numClasses,
        "max_depth": max(t.depth for t in trees),
        "total_nodes": sum(t.numNodes for t in trees),
    }

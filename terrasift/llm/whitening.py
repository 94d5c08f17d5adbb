"""Whitening of embeddings: principal components scaled to variance one.

Identical vectors are grouped first. The covariance is a matrix product over the distinct
vectors, centred before they are multiplied and weighted by their counts, or by one, so
that copies do not pull the components. Each distinct vector is whitened once and joined
back to its rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.llm.tables import stored
from terrasift.llm.vectors import content_key, join_copies, matrix, summed

COMPONENTS = 32
LEAST_SHARE = 1e-12  # share of the largest variance below which a component counts as constant


class Whitening(NamedTuple):
    """A fitted whitening. Sums stay whole numbers where the vectors hold whole numbers."""

    weight: int  # vectors fitted on
    sums: np.ndarray  # per dimension
    components: np.ndarray  # one column per component, divided by its standard deviation
    explained: np.ndarray  # each component's share of all variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector minus the mean; exact up to one rounding for whole numbers."""
        return (self.weight * vectors - self.sums) / self.weight


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS, counts: bool = True,
           whitened: str = "whitened") -> tuple[DataFrame, Whitening]:
    """`rows` with `whitened`, the array of up to `components` values by falling variance, and the fit.

    Vectors must be equally long and hold finite numbers (`vectors.usable` tells which do). With
    `counts`, a vector weighs as much as it has rows; else every distinct vector weighs one.
    Components along which the vectors do not vary are left out, so fewer may come back; for
    an empty table, or one whose vectors are all equal, the arrays are empty. A column of the
    input named as the new one is replaced.
    """
    whole = dict(rows.dtypes)[vector] in ("array<bigint>", "array<int>", "array<smallint>", "array<tinyint>")
    kind = np.int64 if whole else np.float64
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() != whitened.lower()]).alias("row"),
                        content_key(vector).alias("key"))
    distinct = stored(keyed.groupBy("key").agg(F.any_value(F.col("row")[vector]).alias("vector"), F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if counts else F.lit(1).cast("bigint")), "distinct")

    def weighted_sums(vectors: pa.Array, weights: pa.Array) -> np.ndarray:
        held = matrix(vectors, kind)
        return np.append(weights.to_numpy() @ held, weights.to_numpy().sum()).astype(kind)

    totals = summed(distinct, ["vector", "weight"], weighted_sums, "bigint" if whole else "double")
    if not len(totals):
        return rows.withColumn(whitened, F.array().cast("array<double>")), Whitening(0, totals, np.zeros((0, 0)), totals, 0.0)
    fit = Whitening(int(totals[-1]), totals[:-1], np.zeros((len(totals) - 1, 0)), np.zeros(0), 0.0)
    variances, axes = np.linalg.eigh(_covariance(distinct, fit, np.eye(len(fit.sums)), kind))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_SHARE * variances.max()]
    fit = fit._replace(components=axes[:, order] / np.sqrt(variances[order]), explained=variances[order] / variances.sum())
    if len(order):
        error = np.abs(_covariance(distinct, fit, fit.components, kind) - np.eye(len(order))).max()
        fit = fit._replace(identity_error=float(error))

    def convert(batches):
        for batch in batches:
            made = fit.centred(matrix(batch.column("vector"), kind)) @ fit.components
            made = pa.ListArray.from_arrays(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1], made.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("copies"), made], ["key", "copies", "made"])

    each = distinct.select("key", "copies", "vector").mapInArrow(convert, "key string, copies bigint, made array<double>")
    return join_copies(keyed, stored(each, "whitened"), "key", "copies").select("row.*", F.col("made").alias(whitened)), fit


def _covariance(distinct: DataFrame, fit: Whitening, projection: np.ndarray, kind: type) -> np.ndarray:
    """Covariance of the centred vectors after `projection`, over the weighted distinct vectors."""
    def products(vectors: pa.Array, weights: pa.Array) -> np.ndarray:
        held = fit.centred(matrix(vectors, kind)) @ projection
        return ((held.T * weights.to_numpy()) @ held).ravel()

    return summed(distinct, ["vector", "weight"], products).reshape(projection.shape[1], -1) / fit.weight

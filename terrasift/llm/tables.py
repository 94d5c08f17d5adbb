"""Helpers shared by the corpus operators: written intermediate tables, running
totals over a global order, and functions applied text by text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from terrasift.session import work_dir

SLICE_BYTES = 4_000_000  # text handled at once by a Python function; a longer text is handled alone


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the session's shared folder and read back, its lineage cut."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside(documents: DataFrame, text: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`documents` with the columns that `work` adds to a table of `text` alone.

    Columns that `work` uses on the way so never meet those of the caller. A column of
    `documents` named as an added one is replaced.
    """
    made = work(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"), F.col(f"`{text}`").alias("text")))
    added = [c for c in made.columns if c not in ("_row", "text")]
    taken = {c.lower() for c in added}
    return made.select(*[F.col("_row")[c].alias(c) for c in documents.columns if c.lower() not in taken], *added)


def running_total(df: DataFrame, order: Sequence[str], value: Column, total: str,
                  group: Sequence[str] = ()) -> DataFrame:
    """Add `total`: the sum of `value` over the rows before this one in `order`, within `group`.

    Rows are range-partitioned on (group, order), so a group holding most rows
    spreads over many tasks; each part then adds the sums of the parts before it.
    Rows equal in all of `order` come in any order. The slim rows are written once,
    so totals agree if a task is rerun.
    """
    keys = [*group, *order]
    ranged = (df.withColumn("_value", value).repartitionByRange(*keys)
              .withColumn("_part", F.spark_partition_id()))
    ranged = stored(ranged, "ranges")
    part = [*group, "_part"]
    earlier = Window.unboundedPreceding, -1
    sums = ranged.groupBy(*part).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(*earlier)
    sums = sums.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(part)],
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(*earlier)
    rows = ranged.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(part)]
    matched = same[0]
    for condition in same[1:]:
        matched = matched & condition
    return (rows.join(sums, matched)
            .withColumn(total, F.col("_before") + F.col("_within"))
            .select(*[c for c in df.columns if c != total], total))


def map_texts(df: DataFrame, column: str, fields: Sequence[StructField],
              prepare: Callable[[], Callable[[str | None], Sequence]],
              drop: Sequence[str] = ()) -> DataFrame:
    """Add `fields`, computed from the text (or id list) in `column` by a Python function.

    `prepare` runs once per task and returns the function, which maps one value to
    one value per field. Existing columns with a new field's name are replaced;
    those in `drop` are left out.
    """
    replaced = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced]
    schema = StructType([*kept, *fields])
    names = [f.name for f in kept]
    extra = to_arrow_schema(StructType(list(fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = prepare()
        for batch in batches:
            for part in by_bytes(batch, column):
                rows = [convert(text) for text in part.column(column).to_pylist()]
                made = [pa.array([row[i] for row in rows], extra.field(i).type) for i in range(len(extra))]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *made], [*names, *extra.names])

    return df.mapInArrow(run, schema)


def by_bytes(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `SLICE_BYTES` in a column of texts or id lists, one row at least."""
    start = held = 0
    values = batch.column(column)
    nested = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pa.compute.multiply(pa.compute.list_value_length(values), 8) if nested else pa.compute.binary_length(values)
    for i, size in enumerate(sizes.to_pylist()):
        if i > start and held + (size or 0) > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)

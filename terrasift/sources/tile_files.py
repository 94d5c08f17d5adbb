"""Writing a survey as tile files: one Parquet file per tile, at the path its listing names.

Spark names the files it writes itself. So every tile is first written to a folder of its
own in a staging folder, as one file, and the driver then moves that file to its path. A
move changes names only, and there is one per tile, as many as there are paths to plan a
read of the survey with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrasift.session import work_dir


def holders(manifest: DataFrame) -> DataFrame:
    """(tile_id, path): the file that holds each tile's points, the smallest path if several name the tile."""
    return manifest.where("tile_id IS NOT NULL").groupBy("tile_id").agg(F.min("path").alias("path"))


def write_tile_files(points: DataFrame, manifest: DataFrame, output: str) -> None:
    """Write all rows of each tile, every column unchanged, to its file below `output`.

    Files without rows are written too. A tile is one file, so one task writes it. Raises if
    a file is there already; nothing is replaced.
    """
    spark = points.sparkSession
    staging = work_dir(spark, "tile-files")
    rows = points.withColumn("_tile", F.col("tile_id")).join(holders(manifest).select("tile_id"), "tile_id", "left_semi")
    rows.select(*points.columns, "_tile").repartition("_tile").write.partitionBy("_tile").parquet(f"{staging}/tiles")
    spark.createDataFrame([], points.schema).coalesce(1).write.parquet(f"{staging}/empty")

    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    files = path(output).getFileSystem(conf)

    def part(folder: str):
        found = path(staging).getFileSystem(conf).globStatus(path(f"{staging}/{folder}/part-*"))
        return found[0].getPath() if found else None

    empty, made = part("empty"), set()
    holding = {row.path: row.tile_id for row in holders(manifest).collect()}
    for row in manifest.select("path").collect():
        target = path(f"{output}/{row.path}")
        if files.exists(target):
            raise FileExistsError(f"{output}/{row.path}")
        if target.getParent().toString() not in made:
            files.mkdirs(target.getParent())
            made.add(target.getParent().toString())
        held = part(f"tiles/_tile={holding[row.path]}") if row.path in holding else None
        if held is None:
            jvm.org.apache.hadoop.fs.FileUtil.copy(files, empty, files, target, False, conf)
        elif not files.rename(held, target):
            raise OSError(f"could not move {held} to {target}")


def file_counts(spark: SparkSession, manifest: DataFrame, output: str, schema: StructType) -> DataFrame:
    """(path, points): rows in each tile file below `output` that has any."""
    folders = [row[0] for row in manifest.select(F.regexp_replace("path", "/[^/]*$", "")).distinct().collect()]
    rows = spark.read.schema(schema).parquet(*[f"{output}/{folder}" for folder in folders])
    # Spark gives file paths percent-encoded, and a plus sign as it is.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = spark._jvm.org.apache.hadoop.fs.Path(output).toUri().getPath() + "/"
    below = F.substring(whole, F.instr(whole, F.lit(inside)) + len(inside), F.length(whole))
    return rows.groupBy(below.alias("path")).agg(F.count("*").alias("points"))

"""Run-record files: each holds one JSON object with the 13 run fields.

Files arrive as (file_name, body, written_at) rows, either from a catalogued
table or from `read_run_files`, which reads a folder of JSON files whole through
Spark's text source. A body must be one JSON object and nothing else; its fields are
read one by one, so a field of an odd type never spoils the others.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.schema import CONFIG_FIELDS, RUN_FIELD_NAMES, RUN_FIELDS
from terrasift.session import work_dir

RUN_TABLE_COLUMNS = ["file_name"] + RUN_FIELD_NAMES
COPIED = "copy-"  # put before names that Spark would skip


def run_table_schema() -> T.StructType:
    """Schema of a run table: file_name, then the 13 run fields."""
    return T.StructType([T.StructField("file_name", T.StringType())]
                        + [T.StructField(n, t) for n, t in RUN_FIELDS])


def read_run_files(spark: SparkSession, folder: str, pattern: str = "*.[jJ][sS][oO][nN]") -> DataFrame:
    """(file_name, body, written_at) for every file directly in `folder` whose name matches `pattern`.

    Files in subfolders, such as a saved model, are left out. Spark skips names that begin
    with a dot or an underscore, so those few files are first copied to the shared folder
    under names that it reads.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files, path = jvm.org.apache.hadoop.fs.FileUtil, jvm.org.apache.hadoop.fs.Path
    home, copies = path(folder), path(work_dir(spark, "run-files"))
    source, target = home.getFileSystem(conf), copies.getFileSystem(conf)
    target.mkdirs(copies)
    for status in source.globStatus(path(home, "[._]*")) or []:
        name = status.getPath().getName()
        if status.isFile() and fnmatchcase(name, pattern) and not (name.startswith("_") and "=" in name):
            files.copy(source, status.getPath(), target, path(copies, COPIED + name), False, conf)
    return _files_in(spark, home, pattern).unionByName(
        _files_in(spark, copies, COPIED + pattern).withColumn("file_name", F.expr(f"substr(file_name, {len(COPIED) + 1})")))


def _files_in(spark: SparkSession, folder, pattern: str) -> DataFrame:
    # Spark gives file paths percent-encoded, and a plus sign as it is.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = folder.toUri().getPath().rstrip("/") + "/"
    name = F.substring(whole, F.instr(whole, F.lit(inside)) + len(inside), F.length(whole))
    rows = spark.read.text(folder.toString(), wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
    return (rows.select(name.alias("file_name"), F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("written_at"))
            .where(~F.contains("file_name", F.lit("/"))))


def parse_runs(files: DataFrame) -> DataFrame:
    """Parse each body. Adds the 13 run fields (absent or null keys as NULL, extra
    keys ignored, start_time as a zone-less timestamp) and `malformed`, true when
    the body is not exactly one JSON object. A value that doesn't fit its field is NULL.

    The JSON reader stops after the first value, so a body counts only if it is valid
    both as the sole element of a list and as the sole value of an object.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"r":'), "body", F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    parsed = files.withColumn("_rec", inside)
    kind = F.schema_of_variant(F.try_variant_get("_rec", "$.r", "variant"))
    malformed = F.col("_rec").isNull() | listed.isNull() | ~F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    fields = {n: F.try_variant_get("_rec", f"$.r.{n}", "string" if n == "start_time" else t.simpleString())
              for n, t in RUN_FIELDS}
    fields["start_time"] = fields["start_time"].try_cast("timestamp_ntz")
    out = parsed.withColumns({"malformed": malformed})
    out = out.withColumns({n: F.when(~F.col("malformed"), c) for n, c in fields.items()})
    return out.drop("_rec")


def run_records(files: DataFrame) -> DataFrame:
    """file_name and the 13 run fields of every file whose body is one JSON object."""
    return parse_runs(files).where(~F.col("malformed")).select(*RUN_TABLE_COLUMNS)


def _fail_on_malformed() -> Column:
    return F.when(F.col("malformed"),
                  F.raise_error(F.concat(F.lit("malformed run file: "), F.col("file_name")))
                  ).otherwise(F.lit(True))


def run_scan(files: DataFrame) -> DataFrame:
    """Strict load: one row per file, or an error naming a malformed file.

    The check sits in a filter, so no action (not even a count) can prune it away.
    """
    return parse_runs(files).where(_fail_on_malformed()).select(*RUN_TABLE_COLUMNS)


def missing_config() -> Column:
    """Names of the configuration fields that are absent or null, in field order."""
    names = F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in CONFIG_FIELDS])
    return F.filter(names, lambda x: x.isNotNull())


def run_quarantine(files: DataFrame) -> DataFrame:
    """(file_name, reason, missing) of every unusable file: 'malformed' bodies and
    'incomplete' records lacking a configuration field."""
    parsed = parse_runs(files).withColumn("missing", missing_config())
    return (parsed.where(F.col("malformed") | (F.size("missing") > 0))
            .select("file_name",
                    F.when(F.col("malformed"), F.lit("malformed")).otherwise(F.lit("incomplete")).alias("reason"),
                    F.when(F.col("malformed"), F.array().cast("array<string>"))
                    .otherwise(F.col("missing")).alias("missing")))


def valid_runs(files: DataFrame) -> DataFrame:
    """Records that name executors, memory, cores and sample fraction; an explicit null counts as absent."""
    complete = F.lit(True)
    for name in CONFIG_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return run_records(files).where(complete)


def append_runs(records: DataFrame, table: str) -> None:
    """Append run records to the run table at `table`; earlier rows are never replaced.

    Write errors propagate to the caller.
    """
    records.select(*RUN_TABLE_COLUMNS).write.mode("append").parquet(table)


def read_run_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*RUN_TABLE_COLUMNS)

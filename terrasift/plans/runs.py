"""Jobs over run-record files: parsing, validation and the comparison of runs.

Each job reads `run_files` (and `config_labels` for display names) under
`root`. Every body is parsed where it is read; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.operators import runs as ops
from terrasift.schema import GRID_PERCENTS
from terrasift.session import read_table, work_dir
from terrasift.sources import runs as src


def files_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_files")


def valid_of(spark: SparkSession, root: str) -> DataFrame:
    return src.valid_runs(files_of(spark, root))


def run_scan(spark: SparkSession, root: str) -> DataFrame:
    """Strict parse of every run file; a malformed body fails the load, naming the file."""
    return src.run_scan(files_of(spark, root))


def run_sink(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append the record of every parseable file to a run table and read the table back."""
    table = table or os.path.join(work_dir(spark, "run-table"), "runs")
    src.append_runs(src.run_records(files_of(spark, root)), table)
    return src.read_run_table(spark, table)


def run_quarantine(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write unusable files with their reason to a quarantine table and return it."""
    table = table or os.path.join(work_dir(spark, "run-quarantine"), "quarantine")
    src.run_quarantine(files_of(spark, root)).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def valid_runs(spark: SparkSession, root: str) -> DataFrame:
    return valid_of(spark, root)


def config_key(spark: SparkSession, root: str) -> DataFrame:
    return ops.config_keys(valid_of(spark, root))


def fraction_pct(spark: SparkSession, root: str) -> DataFrame:
    return ops.fraction_pcts(valid_of(spark, root))


def run_time_shares(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_time_shares(valid_of(spark, root))


def fit_throughput(spark: SparkSession, root: str) -> DataFrame:
    return ops.fit_throughput(valid_of(spark, root))


def config_labels(spark: SparkSession, root: str) -> DataFrame:
    keys = ops.config_keys(valid_of(spark, root))
    return ops.config_labels(keys, read_table(spark, root, "config_labels"))


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_runs(valid_of(spark, root))


def grid_runs(spark: SparkSession, root: str, grid=GRID_PERCENTS) -> DataFrame:
    return ops.grid_runs(latest_runs(spark, root), grid)


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.metric_series(grid_runs(spark, root))


def run_dashboard_series(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Run files to labelled metric series per configuration, each value carrying its percent.

    Files that cannot be used are written, with their reason, to a quarantine table.
    """
    return _labelled_series(spark, root, files_of(spark, root), quarantine)


def run_folder_series(spark: SparkSession, root: str, folder: str, quarantine: str | None = None) -> DataFrame:
    """The series of `run_dashboard_series` from the run files in `folder`; display names come from `root`.

    Every file directly in the folder whose name ends in .json, in any case, is read. Those
    that cannot be used are written, with their reason, to a quarantine table.
    """
    return _labelled_series(spark, root, src.read_run_files(spark, folder), quarantine)


def _labelled_series(spark: SparkSession, root: str, files: DataFrame, quarantine: str | None) -> DataFrame:
    quarantine = quarantine or os.path.join(work_dir(spark, "dashboard"), "quarantine")
    src.run_quarantine(files).write.mode("append").parquet(quarantine)
    series = ops.metric_series(ops.grid_runs(ops.latest_runs(src.valid_runs(files))))
    labelled = ops.label_configs(series, read_table(spark, root, "config_labels"))
    return labelled.select("config_key", "label", "metric", "fraction_pct", "value")


def scaling_speedup(spark: SparkSession, root: str) -> DataFrame:
    return ops.scaling_speedup(grid_runs(spark, root))


def run_config_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_config_summary(valid_of(spark, root))


def f1_stability(spark: SparkSession, root: str) -> DataFrame:
    return ops.f1_stability(latest_runs(spark, root))


def run_time_spread(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_time_spread(valid_of(spark, root))


def cluster_choice(spark: SparkSession, root: str, folder: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Per data set and sample percent, the configurations that no other beats on both cores and run time.

    With `folder`, the run files in it are read instead of the table under `root`. Files that
    cannot be used are written, with their reason, to a quarantine table.
    """
    files = files_of(spark, root) if folder is None else src.read_run_files(spark, folder)
    quarantine = quarantine or os.path.join(work_dir(spark, "cluster-choice"), "quarantine")
    src.run_quarantine(files).write.mode("append").parquet(quarantine)
    return ops.cluster_choice(src.valid_runs(files))


def full_data_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per data set and configuration, the run time and core hours to expect on all of the data."""
    return ops.full_data_forecast(valid_of(spark, root))


def record_count_stability(spark: SparkSession, root: str) -> DataFrame:
    return ops.record_count_stability(valid_of(spark, root))


def grid_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.grid_gaps(latest_runs(spark, root))


def duplicate_runs(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_runs(src.run_records(files_of(spark, root)))


def run_consistency(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_consistency(valid_of(spark, root))


def run_catalog_upsert(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Merge every parseable run file into the run catalog at `catalog` and return
    its view, one row per run identity."""
    catalog = catalog or os.path.join(work_dir(spark, "run-catalog"), "catalog")
    files = files_of(spark, root)
    parsed = src.parse_runs(files).where(~F.col("malformed"))
    return ops.upsert_run_catalog(spark, parsed, catalog)

"""Analysis of run records: one table of runs in, comparison tables out.

Inputs are the valid records of `terrasift.sources.runs.valid_runs`. Every
grouping is a hash aggregate with map-side partial aggregation; winners are
picked with `max_by` over an ordering struct, so a configuration holding most of
the runs is still combined per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.functions import runs as rf
from terrasift.operators.joins import sized
from terrasift.operators.ranking import exact_median
from terrasift.schema import GRID_PERCENTS, RUN_FIELD_NAMES, SERIES_METRICS
from terrasift.session import read_if_written

LATEST_COLUMNS = ["config_key", "fraction_pct", "file_name"] + SERIES_METRICS


def with_config(runs: DataFrame) -> DataFrame:
    """Add config_key and fraction_pct."""
    return runs.withColumns({"config_key": rf.config_key(), "fraction_pct": rf.fraction_pct()})


def config_keys(runs: DataFrame) -> DataFrame:
    return runs.select("file_name", rf.config_key().alias("config_key"))


def fraction_pcts(runs: DataFrame) -> DataFrame:
    return runs.select("file_name", "sample_fraction", rf.fraction_pct().alias("fraction_pct"))


def run_time_shares(runs: DataFrame) -> DataFrame:
    """Core compute time and each stage time as a percentage of the overall time."""
    return runs.select(
        "file_name",
        (F.col("t_features") + F.col("t_train")).alias("core_time"),
        rf.percent_of("t_load").alias("pct_load"),
        rf.percent_of("t_features").alias("pct_features"),
        rf.percent_of("t_train").alias("pct_train"),
    )


def fit_throughput(runs: DataFrame) -> DataFrame:
    """Loaded training points per second of fitting; NULL unless t_train is positive."""
    rate = F.col("record_count").cast("double") / F.when(F.col("t_train") > 0, F.col("t_train"))
    return with_config(runs).select("file_name", "config_key", "fraction_pct", rate.alias("rows_per_second"))


def latest_order() -> Column:
    """Latest start_time wins, a NULL start ranking below any time, ties to the greatest file_name."""
    return F.struct(F.col("start_time").isNotNull(), F.col("start_time"), F.col("file_name"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """One record of five metrics per (config_key, fraction_pct): the latest run wins."""
    winner = F.max_by(F.struct("file_name", *SERIES_METRICS), latest_order()).alias("w")
    return (with_config(runs).groupBy("config_key", "fraction_pct").agg(winner)
            .select("config_key", "fraction_pct", "w.*"))


def grid_runs(latest: DataFrame, grid: Sequence[int] = GRID_PERCENTS) -> DataFrame:
    """Latest runs at the grid percents only."""
    return latest.where(F.col("fraction_pct").isin(list(grid)))


def metric_series(grid: DataFrame) -> DataFrame:
    """Long form (config_key, metric, fraction_pct, value): every value keeps its own percent."""
    return (grid.unpivot(["config_key", "fraction_pct"], SERIES_METRICS, "metric", "value")
            .where(F.col("value").isNotNull())
            .select("config_key", "metric", "fraction_pct", "value"))


def config_labels(keys: DataFrame, names: DataFrame) -> DataFrame:
    """(config_key, label) for the distinct keys of `keys`; an unknown key is its own label."""
    distinct = keys.select("config_key").distinct()
    return label_configs(distinct, names)


def label_configs(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add `label` to rows carrying config_key: exact match in the name table, else the key."""
    table = sized(names.select("config_key", F.col("label").alias("_label")))
    return (rows.join(table, "config_key", "left")
            .withColumn("label", F.coalesce(F.col("_label"), F.col("config_key"))).drop("_label"))


def scaling_speedup(grid: DataFrame) -> DataFrame:
    """Speedup and parallel efficiency against the smallest cluster at each percent."""
    rows = grid.withColumn("cores", rf.config_cores())
    base = (rows.groupBy("fraction_pct")
            .agg(F.min_by(F.struct(F.col("t_overall").alias("base_t"), F.col("cores").alias("base_cores")),
                          F.struct("cores", "config_key")).alias("b"))
            .select("fraction_pct", "b.*"))
    usable = (F.col("t_overall").isNotNull() & (F.col("t_overall") != 0)
              & F.col("base_t").isNotNull() & (F.col("base_t") != 0))
    speedup = F.when(usable, F.col("base_t") / F.col("t_overall"))
    return (rows.join(base, "fraction_pct", "left")
            .select("config_key", "fraction_pct", "cores", speedup.alias("speedup"),
                    (speedup * F.col("base_cores") / F.col("cores")).alias("efficiency")))


def run_config_summary(runs: DataFrame) -> DataFrame:
    """Counts, time range and mean figures of all valid runs per configuration."""
    return with_config(runs).groupBy("config_key").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("sample_fraction").alias("fractions"),
        F.avg("t_overall").alias("mean_t_overall"),
        F.min("t_overall").alias("min_t_overall"),
        F.max("t_overall").alias("max_t_overall"),
        F.avg("f1_score").alias("mean_f1"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def f1_stability(latest: DataFrame) -> DataFrame:
    """Spread of test F1 across configurations at each percent."""
    return latest.groupBy("fraction_pct").agg(
        F.count(F.lit(1)).alias("configs"),
        F.min("f1_score").alias("min_f1"),
        F.max("f1_score").alias("max_f1"),
    ).withColumn("spread", F.col("max_f1") - F.col("min_f1"))


def run_time_spread(runs: DataFrame) -> DataFrame:
    """Spread of t_overall over distinct repeated runs of each configuration and percent."""
    distinct = with_config(runs.dropDuplicates(RUN_FIELD_NAMES))
    keys = ["config_key", "fraction_pct"]
    stats = distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("t_overall").alias("min_t"),
        F.max("t_overall").alias("max_t"),
        F.avg("t_overall").alias("mean_t"),
        F.stddev_samp("t_overall").alias("stddev_t"),
    )
    med = exact_median(distinct, keys, "t_overall")
    return (stats.join(med, keys, "left")
            .select(*keys, "runs", "min_t", "max_t", "mean_t", F.col("median").alias("median_t"), "stddev_t"))


def cluster_choice(runs: DataFrame) -> DataFrame:
    """The configurations worth running for each data set and sample percent.

    A configuration is left out if another one has no more cores and no longer median run
    time, and is better in one of them. Copies of one record count once; a NULL data path
    is a data set of its own.
    """
    keys = ["data_set", "fraction_pct", "config_key"]
    timed = (with_config(runs.dropDuplicates(RUN_FIELD_NAMES)).where(F.col("t_overall").isNotNull())
             .withColumn("data_set", F.coalesce(F.concat(F.lit("="), "data_path"), F.lit(""))))
    cores = F.col("num_executors").cast("bigint") * F.col("executor_cores")
    counts = timed.groupBy(*keys).agg(F.any_value("data_path").alias("data_path"), F.any_value(cores).alias("cores"),
                                      F.count(F.lit(1)).alias("runs"))
    medians = exact_median(timed, keys, "t_overall", ["file_name"]).withColumnRenamed("median", "median_t")
    by_cores = Window.partitionBy("data_set", "fraction_pct").orderBy("cores")
    best = F.min("median_t").over(by_cores.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    fewer = F.min("median_t").over(by_cores.rangeBetween(Window.unboundedPreceding, -1))
    return (counts.join(medians, keys).withColumns({"best": best, "fewer": fewer})
            .where((F.col("median_t") == F.col("best")) & (F.col("fewer").isNull() | (F.col("fewer") > F.col("median_t"))))
            .select("data_path", "fraction_pct", "config_key", "cores", "runs", "median_t",
                    (F.col("cores") * F.col("median_t")).alias("core_seconds")))


def full_data_forecast(runs: DataFrame) -> DataFrame:
    """Run time and core hours of each configuration on a whole data set, from its runs on samples.

    The least-squares line of run time over sample fraction is read off at fraction 1. It is
    NULL where all runs took the same fraction. Copies of one record count once.
    """
    timed = with_config(runs.dropDuplicates(RUN_FIELD_NAMES)).where(F.col("t_overall").isNotNull())
    lines = timed.groupBy("data_path", "config_key").agg(
        F.count(F.lit(1)).alias("runs"), F.min("sample_fraction").alias("smallest"), F.max("sample_fraction").alias("largest_fraction"),
        (F.regr_intercept("t_overall", "sample_fraction") + F.regr_slope("t_overall", "sample_fraction")).alias("at_one"),
        F.any_value(F.col("num_executors").cast("bigint") * F.col("executor_cores")).alias("cores"))
    forecast = F.when(F.col("smallest") < F.col("largest_fraction"), F.col("at_one"))
    return lines.select("data_path", "config_key", "runs", "largest_fraction", forecast.alias("forecast_t"),
                        (forecast * F.col("cores") / 3600).alias("core_hours"))


def record_count_stability(runs: DataFrame) -> DataFrame:
    """Runs over the same data root and fraction should load the same number of points."""
    return (runs.where(F.col("record_count").isNotNull())
            .groupBy("data_path", "sample_fraction").agg(
                F.count(F.lit(1)).alias("runs"),
                F.count_distinct("record_count").alias("distinct_counts"),
                F.min("record_count").alias("min_count"),
                F.max("record_count").alias("max_count")))


def grid_gaps(latest: DataFrame, grid: Sequence[int] = GRID_PERCENTS) -> DataFrame:
    """Per configuration: grid percents present and missing, and off-grid percents.

    Input is one row per (config_key, fraction_pct), so a configuration's list is
    bounded by the distinct percents it ran, not by its number of runs.
    """
    grid_arr = F.array(*[F.lit(int(g)) for g in sorted(grid)])
    pcts = latest.groupBy("config_key").agg(F.collect_set("fraction_pct").alias("p"))
    return pcts.select(
        "config_key",
        F.filter(grid_arr, lambda g: F.array_contains(F.col("p"), g)).alias("present"),
        F.filter(grid_arr, lambda g: ~F.array_contains(F.col("p"), g)).alias("missing"),
        F.array_sort(F.filter(F.col("p"), lambda x: ~F.array_contains(grid_arr, x))).alias("off_grid"),
    )


def duplicate_runs(records: DataFrame) -> DataFrame:
    """Groups of two or more files whose 13 run fields are all equal (null equals absent)."""
    return (records.groupBy(*RUN_FIELD_NAMES)
            .agg(F.count(F.lit(1)).cast("int").alias("files"),
                 F.min("file_name").alias("first_file"),
                 F.array_sort(F.collect_list("file_name")).alias("file_names"))
            .where(F.col("files") >= 2)
            .select("first_file", "files", "file_names"))


def run_consistency(runs: DataFrame) -> DataFrame:
    """Internal consistency checks of each record; a check is NULL when an operand is NULL."""
    tp, tf, tt = F.col("t_total_pipeline"), F.col("t_features"), F.col("t_train")
    sum_ok = F.abs(tp - (tf + tt)) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(tp))
    overall_ok = F.col("t_overall") >= F.col("t_load") + tp
    positive_ok = F.lit(True)
    for name in ["record_count", "t_load", "t_features", "t_train", "t_total_pipeline", "t_overall"]:
        positive_ok = positive_ok & (F.col(name) > 0)
    # AND over comparisons is NULL only when no operand is false; a check with a missing
    # operand is to be NULL in any case.
    all_present = F.lit(True)
    for name in ["record_count", "t_load", "t_features", "t_train", "t_total_pipeline", "t_overall"]:
        all_present = all_present & F.col(name).isNotNull()
    f1_ok = F.col("f1_score").between(0.0, 1.0)
    return runs.select("file_name", sum_ok.alias("sum_ok"), overall_ok.alias("overall_ok"),
                       F.when(all_present, positive_ok).alias("positive_ok"), f1_ok.alias("f1_ok"))


IDENTITY = ["start_time", "data_path", "sample_fraction", "num_executors", "executor_cores", "executor_memory_gb"]
CATALOG_COLUMNS = ["file_name", "written_at"] + RUN_FIELD_NAMES


def catalog_view(files: DataFrame) -> DataFrame:
    """One row per run identity: the latest-written file wins, ties to the greatest
    file_name; `copies` counts the files sharing the identity."""
    order = F.struct("written_at", "file_name")
    winner = F.max_by(F.struct(*CATALOG_COLUMNS), order).alias("w")
    return (files.groupBy(*IDENTITY).agg(winner, F.count(F.lit(1)).cast("int").alias("copies"))
            .select("w.*", "copies"))


def upsert_run_catalog(spark: SparkSession, incoming: DataFrame, catalog: str) -> DataFrame:
    """Merge parsed run files into the catalog stored at `catalog` and return the merged view.

    The catalog keeps one row per file (file_name unique), so re-applying files in
    any order or batching changes nothing; the view groups files by run identity.
    Each merge writes a new numbered version and never rewrites the one it reads.
    """
    current = latest_catalog_version(spark, catalog)
    batch = incoming.select(*CATALOG_COLUMNS)
    if current is not None:
        stored = spark.read.parquet(catalog).where(F.col("version") == current).select(*CATALOG_COLUMNS)
        batch = stored.unionByName(batch)
    merged = _one_row_per_file(batch)
    version = 0 if current is None else current + 1
    merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(catalog)
    stored = spark.read.parquet(catalog).where(F.col("version") == version).select(*CATALOG_COLUMNS)
    return catalog_view(stored)


def _one_row_per_file(files: DataFrame) -> DataFrame:
    """Keep one row per file_name, the latest written (a re-delivered file replaces its older copy)."""
    rest = [c for c in CATALOG_COLUMNS if c != "file_name"]
    return (files.groupBy("file_name").agg(F.max_by(F.struct(*rest), F.col("written_at")).alias("r"))
            .select("file_name", "r.*"))


def latest_catalog_version(spark: SparkSession, catalog: str) -> int | None:
    """Highest stored version of the catalog, or None when it does not exist yet."""
    stored = read_if_written(spark, catalog)
    return None if stored is None else stored.agg(F.max("version")).first()[0]

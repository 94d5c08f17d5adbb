"""Expressions over run records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def config_key(executors: str = "num_executors", memory: str = "executor_memory_gb",
               cores: str = "executor_cores") -> Column:
    """Cluster configuration as `<executors>E/<memory>G/<cores>C`, e.g. `16E/16G/2C`."""
    return F.concat(
        F.col(executors).cast("string"), F.lit("E/"),
        F.col(memory).cast("string"), F.lit("G/"),
        F.col(cores).cast("string"), F.lit("C"),
    )


def fraction_pct(fraction: str = "sample_fraction") -> Column:
    """Fraction times 100 in double arithmetic, rounded to an integer with halves up."""
    return F.round(F.col(fraction) * F.lit(100.0), 0).cast("int")


def config_cores(key: str = "config_key") -> Column:
    """Total cores of a configuration key: executors times cores per executor."""
    executors = F.regexp_extract(F.col(key), r"^(\d+)E/", 1)
    cores = F.regexp_extract(F.col(key), r"/(\d+)C$", 1)
    return (executors.cast("int") * cores.cast("int")).cast("int")


def percent_of(part: str, whole: str = "t_overall") -> Column:
    """100 x part / whole; NULL when either is NULL or whole is 0."""
    return F.try_divide(F.lit(100.0) * F.col(part), F.when(F.col(whole) != 0, F.col(whole)))

"""Small sides of joins, written out so that their size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terrasift.session import work_dir


def sized(small: DataFrame) -> DataFrame:
    """`small` written once to the shared folder and read back.

    Spark then knows how many bytes it holds, and broadcasts or shuffles it by its own
    limit. A lost executor re-reads the files instead of recomputing the plan.
    """
    path = work_dir(small.sparkSession, "side")
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)

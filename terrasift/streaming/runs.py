"""Run-record files as a stream: quarantine and the latest run per configuration and percent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from terrasift.operators import runs as ops
from terrasift.sources import runs as src
from terrasift.streaming.sinks import upsert_version
from terrasift.streaming.tiles import CATCH_UP

LATEST_KEYS = ["config_key", "fraction_pct"]


def start_run_quarantine(files: DataFrame, table: str, checkpoint: str, trigger: Mapping = CATCH_UP):
    """Append (file_name, reason, missing) of every unusable arriving file to `table`.

    Uses the Parquet file sink, whose commit log makes each file's row appear exactly once.
    """
    return (src.run_quarantine(files).writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger)).start())


def start_latest_runs(files: DataFrame, table: str, checkpoint: str, trigger: Mapping = CATCH_UP):
    """Keep `table` holding, per (config_key, fraction_pct), the valid record with the
    latest start_time (ties to the greatest file_name).

    The winner is a stateful streaming aggregate (`max_by` over the ordering),
    so a late copy of an old run never displaces a newer one, whatever the
    arrival order. Each micro-batch upserts only the keys it changed.
    """
    latest = ops.latest_runs(src.valid_runs(files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_version(batch, table, LATEST_KEYS, batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**dict(trigger)).start())

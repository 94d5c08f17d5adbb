"""Small survey tables built by the tests, written as `<root>/<name>.parquet`.

Every value here is made up for the tests.
"""

import datetime as dt
import json
import os

LIDAR_SCHEMA = ("tile_id bigint, split string, xyz array<double>, Intensity int, Classification int, "
                "Red int, Green int, Blue int, Infrared int, gps_time double, return_number tinyint, "
                "num_returns tinyint")
TILES_SCHEMA = "path string, split string, tile_id bigint, is_dir boolean, size_bytes bigint, modified_at timestamp"
RUN_FILES_SCHEMA = "file_name string, body string, written_at timestamp"
LABELS_SCHEMA = "config_key string, label string"

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def point(tile_id, split, xyz, label, red=100, green=120, blue=90, nir=300, intensity=50, gps=1000.0):
    return (tile_id, split, xyz, intensity, label, red, green, blue, nir, gps, 1, 1)


def tile_row(split, name, tile_id=None, is_dir=False, size=1000, modified=T0):
    return (f"survey/{split}/{name}", split, tile_id, is_dir, size, modified)


def tile_name(tile_id: int) -> str:
    return f"tile_{tile_id // 100000:07d}_{tile_id % 100000:07d}.parquet"


def run_body(indent=None, drop=(), **fields):
    record = {
        "start_time": "2026-01-05 10:00:00", "data_path": "survey/data", "sample_fraction": 0.1,
        "num_executors": 16, "executor_cores": 2, "executor_memory_gb": 16, "record_count": 1000,
        "f1_score": 0.75, "t_load": 10.0, "t_features": 2.0, "t_train": 30.0, "t_total_pipeline": 32.0,
        "t_overall": 50.0,
    }
    record.update(fields)
    for key in drop:
        record.pop(key)
    return json.dumps(record, indent=indent)


def write_tables(spark, root, points=None, tiles=None, run_files=None, labels=None):
    """Write the given row lists; tables left as None are not written."""
    for name, rows, schema in [("lidar_points", points, LIDAR_SCHEMA), ("tiles", tiles, TILES_SCHEMA),
                               ("run_files", run_files, RUN_FILES_SCHEMA), ("config_labels", labels, LABELS_SCHEMA)]:
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(root, f"{name}.parquet"))
    return root

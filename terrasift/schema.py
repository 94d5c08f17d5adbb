"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The seven columns a model reads from each point, in file order.
POINT_COLUMNS = ["xyz", "Intensity", "Classification", "Red", "Green", "Blue", "Infrared"]

# The four colour bands.
BANDS = ["Red", "Green", "Blue", "Infrared"]

# Columns derived from one point.
SPECTRAL_COLUMNS = ["ndvi", "exg", "color_intensity", "red_norm", "green_norm", "blue_norm", "nir_ratio"]
DERIVED_COLUMNS = ["x", "y", "z", "z_normalized"] + SPECTRAL_COLUMNS

# The twelve model features, in vector order. Chromatic shares are derived but not modelled.
FEATURE_COLUMNS = [
    "x", "y", "z_normalized", "Intensity", "Red", "Green", "Blue", "Infrared",
    "ndvi", "exg", "color_intensity", "nir_ratio",
]

LABEL = "Classification"

# Largest label code plus one that the forest accepts.
MAX_CLASSES = 100

# Fields of one run record, in record order, with their Spark types.
RUN_FIELDS = [
    ("start_time", T.TimestampNTZType()),
    ("data_path", T.StringType()),
    ("sample_fraction", T.DoubleType()),
    ("num_executors", T.IntegerType()),
    ("executor_cores", T.IntegerType()),
    ("executor_memory_gb", T.IntegerType()),
    ("record_count", T.LongType()),
    ("f1_score", T.DoubleType()),
    ("t_load", T.DoubleType()),
    ("t_features", T.DoubleType()),
    ("t_train", T.DoubleType()),
    ("t_total_pipeline", T.DoubleType()),
    ("t_overall", T.DoubleType()),
]
RUN_FIELD_NAMES = [name for name, _ in RUN_FIELDS]
RUN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RUN_FIELDS])

# Fields that name a cluster configuration and sample; a record lacking any is unusable.
CONFIG_FIELDS = ["num_executors", "executor_memory_gb", "executor_cores", "sample_fraction"]

# Metrics a comparison chart shows, in chart order.
SERIES_METRICS = ["t_load", "t_features", "t_total_pipeline", "t_overall", "f1_score"]

# Sample percents of the standard experiment grid.
GRID_PERCENTS = (1, 5, 10)

SPLITS = ("train", "test")

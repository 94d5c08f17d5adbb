"""terrasift: land-cover classification of airborne laser point clouds on Spark.

The library reads tiled point surveys, derives height and spectral features, fits
and applies a random forest, scores it with weighted F1 on held-out tiles, and
analyses the run records that training jobs leave behind. Every operator is a
DataFrame-in, DataFrame-out function that takes the caller's SparkSession.
"""

__version__ = "0.1.0"

"""Reference SQL (DuckDB dialect) for the point-table jobs.

Each constant states in plain SQL what the job of the same name returns, over
views named after the tables (`lidar_points`, `tiles`). They are written for a
single-node engine and are used to check the Spark jobs on small tables; they
say nothing about how the jobs run. DuckDB lists are 1-based, and indexing
past the end of a list gives NULL.
"""

# Bands as doubles, coordinates unpacked.
_POINTS = """
points AS (
  SELECT *, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z,
         CAST(Red AS DOUBLE) AS r, CAST(Green AS DOUBLE) AS g,
         CAST(Blue AS DOUBLE) AS b, CAST(Infrared AS DOUBLE) AS n
  FROM lidar_points
)"""

# Lowest z of each split, unlabelled points included.
_BASELINES = """
baselines AS (SELECT split, min(z) AS baseline FROM points GROUP BY split)"""

# The seven spectral features of a points row.
_SPECTRAL = """
  CASE WHEN n + r = 0 THEN CAST(0 AS DOUBLE) ELSE (n - r) / (n + r) END AS ndvi,
  CAST(2 AS DOUBLE) * g - r - b AS exg,
  (r + g + b) / CAST(3 AS DOUBLE) AS color_intensity,
  r / (r + g + b + 1e-6) AS red_norm,
  g / (r + g + b + 1e-6) AS green_norm,
  b / (r + g + b + 1e-6) AS blue_norm,
  n / ((r + g + b) / CAST(3 AS DOUBLE) + 1e-6) AS nir_ratio"""

# Every row with its derived columns; unlabelled rows kept.
_DERIVED = f"""
WITH {_POINTS},
{_BASELINES},
derived AS (
  SELECT p.*, p.z - bl.baseline AS z_normalized, {_SPECTRAL}
  FROM points p LEFT JOIN baselines bl ON p.split = bl.split
),
features AS (SELECT * FROM derived WHERE Classification IS NOT NULL)"""

_FEATURE_LIST = ["x", "y", "z_normalized", "Intensity", "Red", "Green", "Blue", "Infrared",
                 "ndvi", "exg", "color_intensity", "nir_ratio"]

# Labelled rows whose twelve features are all present.
_VECTORS = _DERIVED + """,
vectors AS (SELECT * FROM features WHERE """ + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in _FEATURE_LIST) + ")"

POINT_COLUMNS = """
SELECT xyz, Intensity, Classification, Red, Green, Blue, Infrared FROM lidar_points
"""

LABELLED_POINTS = """
SELECT xyz, Intensity, Classification, Red, Green, Blue, Infrared
FROM lidar_points WHERE Classification IS NOT NULL
"""

COORDINATES = """
SELECT tile_id, xyz, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z FROM lidar_points
"""

RELATIVE_HEIGHT = f"""
WITH {_POINTS}, {_BASELINES}
SELECT p.tile_id, p.split, p.z, p.z - bl.baseline AS z_normalized
FROM points p LEFT JOIN baselines bl ON p.split = bl.split
"""

HEIGHT_BASELINES = f"""
WITH {_POINTS}
SELECT split, min(z) AS min_z,
       min(CASE WHEN Classification IS NOT NULL THEN z END) AS min_z_labelled,
       count(*) AS points,
       count(*) FILTER (WHERE len(xyz) < 3) AS no_z
FROM points GROUP BY split
"""

NDVI = f"""
WITH {_POINTS}
SELECT Red, Infrared, CASE WHEN n + r = 0 THEN CAST(0 AS DOUBLE) ELSE (n - r) / (n + r) END AS ndvi
FROM points
"""

EXCESS_GREEN = f"""
WITH {_POINTS}
SELECT Red, Green, Blue, CAST(2 AS DOUBLE) * g - r - b AS exg FROM points
"""

BRIGHTNESS = f"""
WITH {_POINTS}
SELECT Red, Green, Blue, (r + g + b) / CAST(3 AS DOUBLE) AS color_intensity FROM points
"""

CHROMATICITY = f"""
WITH {_POINTS}
SELECT Red, Green, Blue, r / (r + g + b + 1e-6) AS red_norm, g / (r + g + b + 1e-6) AS green_norm,
       b / (r + g + b + 1e-6) AS blue_norm
FROM points
"""

NIR_RATIO = f"""
WITH {_POINTS}
SELECT Red, Green, Blue, Infrared, n / ((r + g + b) / CAST(3 AS DOUBLE) + 1e-6) AS nir_ratio FROM points
"""

SPECTRAL_FEATURES = f"""
WITH {_POINTS}
SELECT tile_id, Red, Green, Blue, Infrared, {_SPECTRAL} FROM points
"""

POINT_FEATURES = _DERIVED + """
SELECT split, xyz, Intensity, Classification, Red, Green, Blue, Infrared, x, y, z, z_normalized,
       ndvi, exg, color_intensity, red_norm, green_norm, blue_norm, nir_ratio
FROM features
"""

FEATURE_VECTORS = _VECTORS + """
SELECT split, Classification, [""" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURE_LIST) + """] AS features
FROM vectors
"""

POINT_COUNT = """
SELECT split, count(*) AS points FROM lidar_points GROUP BY split
"""

CLASS_DISTRIBUTION = """
SELECT split, Classification, count(*) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM lidar_points GROUP BY split, Classification
"""

TILE_STATISTICS = f"""
WITH {_POINTS}
SELECT tile_id, min(split) AS split, count(*) AS points, count(Classification) AS labelled,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       min(z) AS min_z, max(z) AS max_z, avg(Intensity) AS mean_intensity
FROM points GROUP BY tile_id
"""

TILE_DENSITY_SKEW = """
WITH counts AS (SELECT split, tile_id, count(*) AS points FROM lidar_points GROUP BY split, tile_id),
medians AS (SELECT split, quantile_cont(points, 0.5) AS median_points FROM counts GROUP BY split)
SELECT c.split, c.tile_id, c.points, m.median_points, c.points / m.median_points AS ratio,
       CAST(ceil(c.points / m.median_points) AS BIGINT) AS pieces, c.points > 4 * m.median_points AS dense
FROM counts c JOIN medians m USING (split)
"""

TILE_CLASS_SHARES = """
SELECT tile_id, Classification, count(*) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY tile_id) AS share
FROM lidar_points WHERE Classification IS NOT NULL GROUP BY tile_id, Classification
"""

CLASS_FEATURE_PROFILE = _DERIVED + """
SELECT split, Classification, count(*) AS points, avg(z_normalized) AS mean_height,
       avg(ndvi) AS mean_ndvi, avg(exg) AS mean_exg, avg(nir_ratio) AS mean_nir_ratio,
       avg(Intensity) AS mean_intensity
FROM features GROUP BY split, Classification
"""

FEATURE_STATS = _VECTORS + """,
long AS (
  SELECT pos, feature, value FROM (
    SELECT """ + ", ".join(f"CAST({c} AS DOUBLE) AS f{i + 1}" for i, c in enumerate(_FEATURE_LIST)) + """
    FROM vectors WHERE split = 'train'
  ) UNPIVOT (value FOR col IN (""" + ", ".join(f"f{i + 1}" for i in range(12)) + """))
  JOIN (VALUES """ + ", ".join(f"('f{i + 1}', {i + 1}, '{c}')" for i, c in enumerate(_FEATURE_LIST)) + """)
    AS names(col, pos, feature) USING (col)
)
SELECT CAST(pos AS INTEGER) AS position, feature, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
FROM long GROUP BY pos, feature
"""

SPLIT_FEATURE_DRIFT = _VECTORS + """,
long AS (
  SELECT split, pos, feature, value FROM (
    SELECT split, """ + ", ".join(f"CAST({c} AS DOUBLE) AS f{i + 1}" for i, c in enumerate(_FEATURE_LIST)) + """
    FROM vectors
  ) UNPIVOT (value FOR col IN (""" + ", ".join(f"f{i + 1}" for i in range(12)) + """))
  JOIN (VALUES """ + ", ".join(f"('f{i + 1}', {i + 1}, '{c}')" for i, c in enumerate(_FEATURE_LIST)) + """)
    AS names(col, pos, feature) USING (col)
),
stats AS (
  SELECT pos, feature,
         avg(value) FILTER (WHERE split = 'train') AS train_mean,
         avg(value) FILTER (WHERE split = 'test') AS test_mean,
         stddev_samp(value) FILTER (WHERE split = 'train') AS train_stddev
  FROM long GROUP BY pos, feature
)
SELECT CAST(pos AS INTEGER) AS position, feature, train_mean, test_mean, train_stddev,
       CASE WHEN train_stddev <> 0 THEN (test_mean - train_mean) / train_stddev END AS shift
FROM stats
"""

NDVI_HISTOGRAM = _DERIVED + """
SELECT split, Classification, CAST(least(floor(ndvi * CAST(10 AS DOUBLE)), 9) AS INTEGER) AS bin,
       count(*) AS points
FROM features WHERE ndvi IS NOT NULL GROUP BY ALL
"""

LATE_RETURNS = """
WITH starts AS (SELECT tile_id, min(gps_time) AS start FROM lidar_points GROUP BY tile_id)
SELECT p.tile_id, count(*) AS points, count(*) FILTER (WHERE p.gps_time > s.start + 86400) AS late,
       count(*) FILTER (WHERE p.gps_time > s.start + 86400) / count(*) AS late_share
FROM lidar_points p JOIN starts s USING (tile_id) GROUP BY p.tile_id
"""

# Weighted F1 of a `preds(Classification, prediction)` relation.
_WEIGHTED_F1 = """
truth AS (
  SELECT Classification AS c, count(*) AS support,
         count(*) FILTER (WHERE Classification = prediction) AS tp
  FROM preds GROUP BY Classification
),
predicted AS (SELECT prediction AS c, count(*) AS pred FROM preds GROUP BY prediction)
SELECT CAST(sum(support) AS BIGINT) AS points,
       sum(support * (CAST(2 AS DOUBLE) * tp / (support + coalesce(pred, 0)))) / sum(support) AS f1_score
FROM truth LEFT JOIN predicted USING (c)
"""

WEIGHTED_F1 = _DERIVED + """,
preds AS (
  SELECT Classification,
         CASE WHEN ndvi > 0.2 THEN 5 WHEN ndvi < -0.2 THEN 9 WHEN z_normalized > 11 THEN 6 ELSE 2 END
           AS prediction
  FROM features WHERE split = 'test'
),""" + _WEIGHTED_F1

MAJORITY_BASELINE_F1 = """
WITH counts AS (
  SELECT Classification, count(*) AS n FROM lidar_points
  WHERE split = 'train' AND Classification IS NOT NULL GROUP BY Classification
),
majority AS (SELECT Classification AS m FROM counts ORDER BY n DESC, Classification LIMIT 1),
preds AS (
  SELECT Classification, (SELECT m FROM majority) AS prediction
  FROM lidar_points WHERE split = 'test' AND Classification IS NOT NULL
),""" + _WEIGHTED_F1.replace(
    "SELECT CAST(sum(support)", "SELECT CAST((SELECT m FROM majority) AS INTEGER) AS majority_class, CAST(sum(support)")

POINT_VALIDATION = """
WITH checks AS (
  SELECT (coalesce(len(xyz), 0) < 3 OR xyz[1] IS NULL OR xyz[2] IS NULL OR xyz[3] IS NULL) AS no_z,
         (Red IS NULL OR Green IS NULL OR Blue IS NULL OR Infrared IS NULL) AS missing_band,
         (Classification IS NOT NULL AND (Classification < 0 OR Classification >= 100)) AS bad_label
  FROM lidar_points
)
SELECT 'no_z' AS reason, count(*) FILTER (WHERE no_z) AS points FROM checks
UNION ALL SELECT 'missing_band', count(*) FILTER (WHERE missing_band) FROM checks
UNION ALL SELECT 'bad_label', count(*) FILTER (WHERE bad_label) FROM checks
UNION ALL SELECT 'valid', count(*) FILTER (WHERE NOT (no_z OR missing_band OR bad_label)) FROM checks
"""

DEDUP_POINTS = """
WITH rows_in AS (SELECT tile_id, count(*) AS rows_in FROM lidar_points GROUP BY tile_id),
rows_out AS (SELECT tile_id, count(*) AS rows_out FROM (SELECT DISTINCT * FROM lidar_points) GROUP BY tile_id)
SELECT tile_id, rows_in, coalesce(rows_out, 0) AS rows_out FROM rows_in LEFT JOIN rows_out USING (tile_id)
"""

TILE_QUALITY_REPORT = """
WITH files AS (
  SELECT path, tile_id FROM tiles WHERE NOT is_dir AND path LIKE '%.parquet'
),
counts AS (
  SELECT tile_id, count(*) AS points,
         count(*) FILTER (WHERE Classification IS NULL) AS unlabelled,
         count(*) FILTER (WHERE Red = 0 AND Green = 0 AND Blue = 0 AND Infrared = 0) AS black,
         count(*) FILTER (WHERE Red IS NULL OR Green IS NULL OR Blue IS NULL OR Infrared IS NULL)
           AS missing_band,
         count(*) FILTER (WHERE len(xyz) < 3) AS no_z,
         count(*) FILTER (WHERE Classification IN (7, 18)) AS noise
  FROM lidar_points GROUP BY tile_id
),
distinct_rows AS (SELECT tile_id, count(*) AS d FROM (SELECT DISTINCT * FROM lidar_points) GROUP BY tile_id)
SELECT f.path, f.tile_id, coalesce(c.points, 0) AS points, coalesce(c.unlabelled, 0) AS unlabelled,
       coalesce(c.black, 0) AS black, coalesce(c.missing_band, 0) AS missing_band,
       coalesce(c.no_z, 0) AS no_z, coalesce(c.noise, 0) AS noise,
       coalesce(c.points - d.d, 0) AS repeats
FROM files f LEFT JOIN counts c USING (tile_id) LEFT JOIN distinct_rows d USING (tile_id)
"""

# Stream results that equal batch results over everything delivered.
TILE_FEATURE_STREAM = _DERIVED + """
SELECT tile_id, split, Classification, Intensity, Red, Green, Blue, Infrared, x, y, z, z_normalized,
       ndvi, exg, color_intensity, red_norm, green_norm, blue_norm, nir_ratio
FROM features
WHERE tile_id IN (SELECT tile_id FROM tiles WHERE NOT is_dir AND path LIKE '%.parquet')
"""

TILE_ARRIVAL_STREAM = """
SELECT split, CAST(timezone('UTC', modified_at) AS DATE) AS day, count(*) AS tiles,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM tiles WHERE NOT is_dir AND path LIKE '%.parquet' GROUP BY ALL
"""

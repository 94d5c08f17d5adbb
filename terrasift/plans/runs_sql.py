"""Reference SQL (DuckDB dialect) for the run-record jobs, over views `run_files`
and `config_labels`.

A body is usable when it is one valid JSON object; its fields are read by
name, so absent keys and explicit nulls both become NULL and extra keys are
ignored. A record is valid when executors, memory, cores and fraction are all
present.
"""

_FIELDS = ["start_time", "data_path", "sample_fraction", "num_executors", "executor_cores",
           "executor_memory_gb", "record_count", "f1_score", "t_load", "t_features", "t_train",
           "t_total_pipeline", "t_overall"]
_FIELD_LIST = ", ".join(_FIELDS)

# Every file with its parsed record; `malformed` marks bodies that are not one JSON object.
_PARSED = """
checked AS (
  SELECT file_name, written_at,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
  FROM run_files
),
parsed AS (SELECT file_name, written_at, body, body IS NULL AS malformed FROM checked),
records AS (
  SELECT file_name, written_at, malformed,
         TRY_CAST(json_extract_string(body, '$.start_time') AS TIMESTAMP) AS start_time,
         json_extract_string(body, '$.data_path') AS data_path,
         CAST(json_extract(body, '$.sample_fraction') AS DOUBLE) AS sample_fraction,
         CAST(json_extract(body, '$.num_executors') AS INTEGER) AS num_executors,
         CAST(json_extract(body, '$.executor_cores') AS INTEGER) AS executor_cores,
         CAST(json_extract(body, '$.executor_memory_gb') AS INTEGER) AS executor_memory_gb,
         CAST(json_extract(body, '$.record_count') AS BIGINT) AS record_count,
         CAST(json_extract(body, '$.f1_score') AS DOUBLE) AS f1_score,
         CAST(json_extract(body, '$.t_load') AS DOUBLE) AS t_load,
         CAST(json_extract(body, '$.t_features') AS DOUBLE) AS t_features,
         CAST(json_extract(body, '$.t_train') AS DOUBLE) AS t_train,
         CAST(json_extract(body, '$.t_total_pipeline') AS DOUBLE) AS t_total_pipeline,
         CAST(json_extract(body, '$.t_overall') AS DOUBLE) AS t_overall
  FROM parsed WHERE NOT malformed
  UNION ALL
  SELECT file_name, written_at, malformed, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL
  FROM parsed WHERE malformed
),
usable AS (SELECT * FROM records WHERE NOT malformed),
valid AS (
  SELECT *,
         CAST(num_executors AS VARCHAR) || 'E/' || CAST(executor_memory_gb AS VARCHAR) || 'G/'
           || CAST(executor_cores AS VARCHAR) || 'C' AS config_key,
         CAST(round(sample_fraction * CAST(100 AS DOUBLE)) AS INTEGER) AS fraction_pct
  FROM usable
  WHERE num_executors IS NOT NULL AND executor_memory_gb IS NOT NULL
    AND executor_cores IS NOT NULL AND sample_fraction IS NOT NULL
)"""

# Winner per (config_key, fraction_pct): latest start_time, NULL lowest, ties to the greatest file_name.
_LATEST = _PARSED + """,
latest AS (
  SELECT config_key, fraction_pct, file_name, t_load, t_features, t_total_pipeline, t_overall, f1_score
  FROM (
    SELECT *, row_number() OVER (PARTITION BY config_key, fraction_pct
                                 ORDER BY start_time DESC NULLS LAST, file_name COLLATE "C" DESC) AS rn
    FROM valid
  ) WHERE rn = 1
),
grid AS (SELECT * FROM latest WHERE fraction_pct IN (1, 5, 10)),
series AS (
  SELECT config_key, metric, fraction_pct, value FROM grid
  UNPIVOT (value FOR metric IN (t_load, t_features, t_total_pipeline, t_overall, f1_score))
  WHERE value IS NOT NULL
)"""

RUN_SINK = "WITH " + _PARSED + f"""
SELECT file_name, {_FIELD_LIST} FROM usable
"""

VALID_RUNS = "WITH " + _PARSED + f"""
SELECT file_name, {_FIELD_LIST} FROM valid
"""

RUN_QUARANTINE = "WITH " + _PARSED + """
SELECT file_name, CASE WHEN malformed THEN 'malformed' ELSE 'incomplete' END AS reason,
       CASE WHEN malformed THEN CAST([] AS VARCHAR[]) ELSE list_filter([
         CASE WHEN num_executors IS NULL THEN 'num_executors' END,
         CASE WHEN executor_memory_gb IS NULL THEN 'executor_memory_gb' END,
         CASE WHEN executor_cores IS NULL THEN 'executor_cores' END,
         CASE WHEN sample_fraction IS NULL THEN 'sample_fraction' END], lambda x: x IS NOT NULL) END AS missing
FROM records
WHERE malformed OR num_executors IS NULL OR executor_memory_gb IS NULL OR executor_cores IS NULL
   OR sample_fraction IS NULL
"""

CONFIG_KEY = "WITH " + _PARSED + """
SELECT file_name, config_key FROM valid
"""

FRACTION_PCT = "WITH " + _PARSED + """
SELECT file_name, sample_fraction, fraction_pct FROM valid
"""

RUN_TIME_SHARES = "WITH " + _PARSED + """
SELECT file_name, t_features + t_train AS core_time,
       CASE WHEN t_overall <> 0 THEN 100 * t_load / t_overall END AS pct_load,
       CASE WHEN t_overall <> 0 THEN 100 * t_features / t_overall END AS pct_features,
       CASE WHEN t_overall <> 0 THEN 100 * t_train / t_overall END AS pct_train
FROM valid
"""

FIT_THROUGHPUT = "WITH " + _PARSED + """
SELECT file_name, config_key, fraction_pct,
       CASE WHEN t_train > 0 THEN CAST(record_count AS DOUBLE) / t_train END AS rows_per_second
FROM valid
"""

CONFIG_LABELS = "WITH " + _PARSED + """
SELECT k.config_key, coalesce(l.label, k.config_key) AS label
FROM (SELECT DISTINCT config_key FROM valid) k LEFT JOIN config_labels l USING (config_key)
"""

LATEST_RUNS = "WITH " + _LATEST + """
SELECT * FROM latest
"""

GRID_RUNS = "WITH " + _LATEST + """
SELECT * FROM grid
"""

METRIC_SERIES = "WITH " + _LATEST + """
SELECT * FROM series
"""

RUN_DASHBOARD_SERIES = "WITH " + _LATEST + """
SELECT s.config_key, coalesce(l.label, s.config_key) AS label, s.metric, s.fraction_pct, s.value
FROM series s LEFT JOIN config_labels l USING (config_key)
"""

SCALING_SPEEDUP = "WITH " + _LATEST + r""",
sized AS (
  SELECT *, CAST(regexp_extract(config_key, '^(\d+)E/', 1) AS INTEGER)
            * CAST(regexp_extract(config_key, '/(\d+)C$', 1) AS INTEGER) AS cores
  FROM grid
),
base AS (
  SELECT fraction_pct, t_overall AS base_t, cores AS base_cores FROM (
    SELECT *, row_number() OVER (PARTITION BY fraction_pct ORDER BY cores, config_key COLLATE "C") AS rn
    FROM sized
  ) WHERE rn = 1
),
speed AS (
  SELECT s.config_key, s.fraction_pct, s.cores, b.base_cores,
         CASE WHEN s.t_overall <> 0 AND b.base_t <> 0 THEN b.base_t / s.t_overall END AS speedup
  FROM sized s LEFT JOIN base b USING (fraction_pct)
)
SELECT config_key, fraction_pct, cores, speedup, speedup * base_cores / cores AS efficiency FROM speed
"""

RUN_CONFIG_SUMMARY = "WITH " + _PARSED + """
SELECT config_key, count(*) AS runs, count(DISTINCT sample_fraction) AS fractions,
       avg(t_overall) AS mean_t_overall, min(t_overall) AS min_t_overall, max(t_overall) AS max_t_overall,
       avg(f1_score) AS mean_f1, min(start_time) AS first_start, max(start_time) AS last_start
FROM valid GROUP BY config_key
"""

F1_STABILITY = "WITH " + _LATEST + """
SELECT fraction_pct, count(*) AS configs, min(f1_score) AS min_f1, max(f1_score) AS max_f1,
       max(f1_score) - min(f1_score) AS spread
FROM latest GROUP BY fraction_pct
"""

RUN_TIME_SPREAD = "WITH " + _PARSED + f""",
distinct_runs AS (SELECT DISTINCT config_key, fraction_pct, {_FIELD_LIST} FROM valid)
SELECT config_key, fraction_pct, count(*) AS runs, min(t_overall) AS min_t, max(t_overall) AS max_t,
       avg(t_overall) AS mean_t, median(t_overall) AS median_t, stddev_samp(t_overall) AS stddev_t
FROM distinct_runs GROUP BY config_key, fraction_pct
"""

RECORD_COUNT_STABILITY = "WITH " + _PARSED + """
SELECT data_path, sample_fraction, count(*) AS runs, count(DISTINCT record_count) AS distinct_counts,
       min(record_count) AS min_count, max(record_count) AS max_count
FROM valid WHERE record_count IS NOT NULL GROUP BY data_path, sample_fraction
"""

GRID_GAPS = "WITH " + _LATEST + """,
pcts AS (SELECT config_key, list(DISTINCT fraction_pct) AS p FROM latest GROUP BY config_key)
SELECT config_key,
       list_filter([1, 5, 10], lambda g: list_contains(p, g)) AS present,
       list_filter([1, 5, 10], lambda g: NOT list_contains(p, g)) AS missing,
       list_sort(list_filter(p, lambda x: x NOT IN (1, 5, 10))) AS off_grid
FROM pcts
"""

DUPLICATE_RUNS = "WITH " + _PARSED + f"""
SELECT min(file_name COLLATE "C") AS first_file, CAST(count(*) AS INTEGER) AS files,
       list_sort(list(file_name)) AS file_names
FROM usable GROUP BY {_FIELD_LIST} HAVING count(*) >= 2
"""

RUN_CONSISTENCY = "WITH " + _PARSED + """
SELECT file_name,
       abs(t_total_pipeline - (t_features + t_train)) <= 1e-9 * greatest(1, abs(t_total_pipeline)) AS sum_ok,
       t_overall >= t_load + t_total_pipeline AS overall_ok,
       CASE WHEN record_count IS NOT NULL AND t_load IS NOT NULL AND t_features IS NOT NULL
                 AND t_train IS NOT NULL AND t_total_pipeline IS NOT NULL AND t_overall IS NOT NULL
            THEN record_count > 0 AND t_load > 0 AND t_features > 0 AND t_train > 0
                 AND t_total_pipeline > 0 AND t_overall > 0 END AS positive_ok,
       f1_score BETWEEN 0 AND 1 AS f1_ok
FROM valid
"""

RUN_CATALOG_UPSERT = "WITH " + _PARSED + f"""
SELECT file_name, written_at, {_FIELD_LIST}, CAST(copies AS INTEGER) AS copies FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY start_time, data_path, sample_fraction,
         num_executors, executor_cores, executor_memory_gb) AS copies
  FROM usable
  WINDOW w AS (PARTITION BY start_time, data_path, sample_fraction, num_executors, executor_cores,
               executor_memory_gb ORDER BY written_at DESC, file_name COLLATE "C" DESC)
) WHERE rn = 1
"""

# The latest-run stream ends equal to the batch winners.
RUN_RECORD_STREAM = LATEST_RUNS

CLUSTER_CHOICE = "WITH " + _PARSED + f""",
distinct_runs AS (SELECT DISTINCT config_key, fraction_pct, {_FIELD_LIST} FROM valid WHERE t_overall IS NOT NULL),
timed AS (
  SELECT data_path, fraction_pct, config_key, any_value(num_executors::BIGINT * executor_cores) AS cores,
         count(*) AS runs, median(t_overall) AS median_t
  FROM distinct_runs GROUP BY data_path, fraction_pct, config_key)
SELECT *, cores * median_t AS core_seconds FROM timed t
WHERE NOT EXISTS (
  SELECT 1 FROM timed o WHERE o.data_path IS NOT DISTINCT FROM t.data_path AND o.fraction_pct = t.fraction_pct
  AND o.cores <= t.cores AND o.median_t <= t.median_t AND (o.cores < t.cores OR o.median_t < t.median_t))
"""

FULL_DATA_FORECAST = "WITH " + _PARSED + f""",
distinct_runs AS (SELECT DISTINCT config_key, {_FIELD_LIST} FROM valid WHERE t_overall IS NOT NULL),
lines AS (
  SELECT data_path, config_key, count(*) AS runs, max(sample_fraction) AS largest_fraction,
         CASE WHEN count(DISTINCT sample_fraction) > 1
              THEN regr_intercept(t_overall, sample_fraction) + regr_slope(t_overall, sample_fraction) END AS forecast_t,
         any_value(num_executors::BIGINT * executor_cores) AS cores
  FROM distinct_runs GROUP BY data_path, config_key)
SELECT data_path, config_key, runs, largest_fraction, forecast_t, forecast_t * cores / 3600 AS core_hours FROM lines
"""

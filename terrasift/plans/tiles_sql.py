"""Reference SQL (DuckDB dialect) for the tile-listing jobs, at the default fraction 0.1.

A tile file is a listing entry that is not a directory and whose path ends in
`.parquet` (case sensitive). The sample of a split with n files is its first
max(1, floor(n x f)) paths in code-point order.
"""

_SAMPLE = """
files AS (SELECT split, path, tile_id FROM tiles WHERE NOT is_dir AND path LIKE '%.parquet'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY path COLLATE "C") AS rank,
         count(*) OVER (PARTITION BY split) AS n
  FROM files
)"""


def _sample(fraction: str) -> str:
    return _SAMPLE + f""",
sample AS (
  SELECT split, path, tile_id, rank FROM ranked
  WHERE rank <= least(greatest(CAST(floor(n * CAST({fraction} AS DOUBLE)) AS BIGINT), 1), n)
)"""


TILE_MANIFEST = """
SELECT split, path, tile_id FROM tiles WHERE NOT is_dir AND path LIKE '%.parquet'
"""

TILE_SAMPLE = "WITH " + _sample("0.1") + """
SELECT split, path, tile_id, CAST(rank AS INTEGER) AS rank FROM sample
"""

SPLIT_SCAN = "WITH " + _sample("0.1") + """,
files_per_split AS (SELECT split, count(*) AS tiles FROM sample GROUP BY split),
rows_per_split AS (
  SELECT p.split, count(*) AS points FROM lidar_points p
  WHERE (p.split, p.tile_id) IN (SELECT split, tile_id FROM sample) GROUP BY p.split
)
SELECT split, CAST(tiles AS INTEGER) AS tiles, coalesce(points, 0) AS points
FROM files_per_split LEFT JOIN rows_per_split USING (split)
"""

SAMPLE_SIZE_CURVE = "WITH " + _SAMPLE + """,
fractions AS (SELECT * FROM (VALUES (0.01), (0.025), (0.05), (0.1), (0.2), (0.5), (1.0)) AS t(f)),
chosen AS (
  SELECT CAST(f AS DOUBLE) AS sample_fraction, r.split, r.tile_id FROM ranked r, fractions
  WHERE r.rank <= least(greatest(CAST(floor(r.n * CAST(f AS DOUBLE)) AS BIGINT), 1), r.n)
),
per_tile AS (
  SELECT tile_id, count(*) AS points, count(Classification) AS labelled, min(xyz[3]) AS min_z
  FROM lidar_points GROUP BY tile_id
)
SELECT sample_fraction, split, CAST(count(*) AS INTEGER) AS tiles,
       CAST(coalesce(sum(points), 0) AS BIGINT) AS points,
       CAST(coalesce(sum(labelled), 0) AS BIGINT) AS labelled, min(min_z) AS min_z
FROM chosen LEFT JOIN per_tile USING (tile_id) GROUP BY sample_fraction, split
"""

SAMPLE_CLASS_COVERAGE = "WITH " + _sample("0.1") + """
SELECT Classification,
       count(*) FILTER (WHERE p.split = 'train') AS train_points,
       count(*) FILTER (WHERE p.split = 'test') AS test_points,
       (count(*) FILTER (WHERE p.split = 'train') = 0 AND count(*) FILTER (WHERE p.split = 'test') > 0)
         AS unseen
FROM lidar_points p
WHERE (p.split, p.tile_id) IN (SELECT split, tile_id FROM sample) AND Classification IS NOT NULL
GROUP BY Classification
"""

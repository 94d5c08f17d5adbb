"""DuckDB statements of what the jobs over ground cells and surroundings return."""

STRAY_POINTS = """
WITH positions AS (
    SELECT xyz[1] AS x, xyz[2] AS y, xyz[3] AS z, count(*) AS points FROM lidar_points
    WHERE xyz[1] IS NOT NULL AND xyz[2] IS NOT NULL AND xyz[3] IS NOT NULL GROUP BY ALL),
near AS (
    SELECT DISTINCT a.x, a.y, a.z FROM positions a JOIN positions b
    ON floor(b.x / 5) BETWEEN floor(a.x / 5) - 1 AND floor(a.x / 5) + 1 AND floor(b.y / 5) = floor(a.y / 5)
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2 <= 25 AND (a.x, a.y, a.z) <> (b.x, b.y, b.z)
    UNION
    SELECT DISTINCT a.x, a.y, a.z FROM positions a JOIN positions b
    ON floor(b.x / 5) BETWEEN floor(a.x / 5) - 1 AND floor(a.x / 5) + 1 AND abs(floor(b.y / 5) - floor(a.y / 5)) = 1
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2 <= 25)
SELECT x, y, z, points FROM positions ANTI JOIN near USING (x, y, z)
"""

SURFACE_HEIGHTS = """
WITH used AS (
    SELECT floor(xyz[1] / 10)::BIGINT AS cell_x, floor(xyz[2] / 10)::BIGINT AS cell_y, xyz[3] AS z, Classification AS code
    FROM lidar_points
    WHERE Classification NOT IN (7, 18) AND xyz[1] IS NOT NULL AND xyz[2] IS NOT NULL AND xyz[3] IS NOT NULL),
cells AS (SELECT cell_x, cell_y, max(z) AS top_z, min(z) FILTER (code = 2) AS own_z FROM used GROUP BY ALL),
levels AS (
    SELECT c.cell_x, c.cell_y, c.top_z, coalesce(c.own_z, min(n.own_z)) AS ground_z FROM cells c
    LEFT JOIN cells n ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
    GROUP BY c.cell_x, c.cell_y, c.top_z, c.own_z)
SELECT cell_x, cell_y, ground_z, top_z, top_z - ground_z AS height FROM levels
"""

CONTEXT_FEATURES = """
WITH placed AS (
    SELECT tile_id, split, Classification, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z,
           floor(xyz[1] / 5)::BIGINT AS cell_x, floor(xyz[2] / 5)::BIGINT AS cell_y
    FROM lidar_points WHERE xyz[1] IS NOT NULL AND xyz[2] IS NOT NULL AND xyz[3] IS NOT NULL),
positions AS (SELECT DISTINCT x, y, z, cell_x, cell_y FROM placed),
occupied AS (SELECT DISTINCT cell_x, cell_y FROM positions),
sides AS (SELECT unnest([-1, 0, 1]) AS step),
around AS (
    SELECT o.cell_x, o.cell_y, count(*) AS neighbours, min(z) AS lowest_z, max(z) AS highest_z, avg(z) AS mean_z
    FROM occupied o, sides a, sides b, positions p
    WHERE p.cell_x = o.cell_x + a.step AND p.cell_y = o.cell_y + b.step GROUP BY ALL)
SELECT tile_id, split, Classification, x, y, z, neighbours, lowest_z, highest_z, mean_z
FROM placed JOIN around USING (cell_x, cell_y)
"""

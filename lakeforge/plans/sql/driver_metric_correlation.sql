WITH cur AS ({current_results}),
m AS (SELECT driverId, avg(grid) AS grid, avg(positionOrder) AS position_order, avg(points) AS points,
             avg(laps) AS laps FROM cur GROUP BY driverId),
k AS (SELECT * FROM m WHERE grid IS NOT NULL AND position_order IS NOT NULL AND points IS NOT NULL AND laps IS NOT NULL),
u AS (UNPIVOT k ON grid, position_order, points, laps INTO NAME x VALUE vx),
p AS (SELECT a.x, b.x AS y, a.vx AS vx, b.vx AS vy FROM u a JOIN u b ON a.driverId = b.driverId)
SELECT x, y, CASE WHEN var_samp(vx) > 0 AND var_samp(vy) > 0 AND count(*) >= 2
                  THEN CASE WHEN x = y THEN 1.0 ELSE corr(vx, vy) END END AS r
FROM p GROUP BY x, y

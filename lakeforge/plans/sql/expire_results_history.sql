-- Default cutoff: the version after the last delivery.
WITH h AS ({results_history}),
cut AS (SELECT count(DISTINCT file_date) - 1 AS c FROM results WHERE file_date IS NOT NULL),
n AS (SELECT *, lead(version) OVER (PARTITION BY result_id, race_id ORDER BY version) AS nxt FROM h)
SELECT result_id, race_id, version, op, driver_id, constructor_id, grid, position, position_text,
       position_order, points, laps, milliseconds, file_date
FROM n WHERE nxt IS NULL OR nxt > (SELECT c FROM cut)

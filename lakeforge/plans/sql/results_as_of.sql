-- Default version: the one after the last delivery.
WITH h AS ({results_history}),
upto AS (SELECT * FROM h WHERE version <= (SELECT max(version) FROM h WHERE op <> 'delete')),
last AS (SELECT * FROM upto QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY version DESC) = 1)
SELECT result_id, race_id, driver_id, constructor_id, grid, position, position_text, position_order,
       points, laps, milliseconds, file_date
FROM last WHERE op <> 'delete'

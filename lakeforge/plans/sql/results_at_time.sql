-- A version's change time is its delivery date; the final delete's is a day after the last.
WITH h AS ({results_history}),
t AS (SELECT version, CASE WHEN bool_or(op = 'delete') THEN (SELECT max(file_date) + 1 FROM results) ELSE max(file_date) END AS changed
      FROM h GROUP BY version),
upto AS (SELECT h.* FROM h JOIN t USING (version) WHERE changed <= DATE '2021-07-01'),
last AS (SELECT * FROM upto QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY version DESC) = 1)
SELECT result_id, race_id, driver_id, constructor_id, grid, position, position_text, position_order,
       points, laps, milliseconds, file_date
FROM last WHERE op <> 'delete'

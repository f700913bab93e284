-- The processed lap times after every delivery: per (race, driver, lap) the
-- newest delivery's row; rows that differ inside one delivery resolve to the
-- greatest (time, milliseconds).
SELECT * FROM lap_times WHERE file_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
                           ORDER BY file_date DESC, time DESC NULLS LAST, milliseconds DESC NULLS LAST) = 1

WITH cur AS ({current_results}),
f AS (SELECT c.resultId AS result_id, c.raceId AS race_id, c.driverId AS driver_id,
             c.constructorId AS constructor_id,
             NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = c.raceId) AS missing_race,
             NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = c.driverId) AS missing_driver,
             NOT EXISTS (SELECT 1 FROM constructors k WHERE k.constructorId = c.constructorId) AS missing_constructor
      FROM cur c)
SELECT * FROM f WHERE missing_race OR missing_driver OR missing_constructor

SELECT raceId AS race_Id, year, round, circuitId AS circuit_Id, name, strftime(date, '%Y-%m-%d') AS date, time, url
FROM races

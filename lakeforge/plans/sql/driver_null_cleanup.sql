SELECT driverId, coalesce(number, 0) AS number, coalesce(code, 'UNK') AS code,
       name.surname AS surname, dob
FROM drivers WHERE dob IS NOT NULL AND name.surname IS NOT NULL

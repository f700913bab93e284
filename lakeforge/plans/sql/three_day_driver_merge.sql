-- Days merged at 2024-01-01, 2024-01-02 and 2024-01-03 (the job's default times).
WITH k AS (SELECT count(*) // 4 AS k FROM drivers),
r AS (SELECT driverId, dob, name.forename AS forename, name.surname AS surname,
             row_number() OVER (ORDER BY driverId) AS rn FROM drivers),
q AS (SELECT *, (rn - 1) // (SELECT k FROM k) + 1 AS quarter FROM r WHERE rn <= 4 * (SELECT k FROM k))
SELECT driverId AS driver_id, dob,
       upper(forename) AS forename, upper(surname) AS surname,
       CASE quarter WHEN 1 THEN TIMESTAMP '2024-01-01' WHEN 2 THEN TIMESTAMP '2024-01-01'
                    WHEN 3 THEN TIMESTAMP '2024-01-02' ELSE TIMESTAMP '2024-01-03' END AS created_date,
       CASE quarter WHEN 1 THEN TIMESTAMP '2024-01-03' WHEN 2 THEN TIMESTAMP '2024-01-02' END AS updated_date
FROM q

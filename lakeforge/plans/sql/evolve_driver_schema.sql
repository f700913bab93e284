SELECT driverId, driverRef, dob, CASE WHEN driverId % 2 = 0 THEN nationality END AS nationality FROM drivers

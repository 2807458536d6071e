SELECT 'raw_results' AS dataset, 'race' AS reference, count(*) AS orphan_rows
FROM raw_results f
WHERE f.raceId IS NOT NULL
  AND f.raceId NOT IN (SELECT raceId FROM raw_races WHERE file_date = '2021-04-18' AND raceId IS NOT NULL)
UNION ALL
SELECT 'raw_results' AS dataset, 'driver' AS reference, count(*) AS orphan_rows
FROM raw_results f
WHERE f.driverId IS NOT NULL
  AND f.driverId NOT IN (SELECT driverId FROM raw_drivers WHERE file_date = '2021-04-18' AND driverId IS NOT NULL)
UNION ALL
SELECT 'raw_results' AS dataset, 'constructor' AS reference, count(*) AS orphan_rows
FROM raw_results f
WHERE f.constructorId IS NOT NULL
  AND f.constructorId NOT IN (SELECT constructorId FROM raw_constructors WHERE file_date = '2021-04-18' AND constructorId IS NOT NULL)
UNION ALL
SELECT 'raw_qualifying' AS dataset, 'race' AS reference, count(*) AS orphan_rows
FROM raw_qualifying f
WHERE f.raceId IS NOT NULL
  AND f.raceId NOT IN (SELECT raceId FROM raw_races WHERE file_date = '2021-04-18' AND raceId IS NOT NULL)
UNION ALL
SELECT 'raw_qualifying' AS dataset, 'driver' AS reference, count(*) AS orphan_rows
FROM raw_qualifying f
WHERE f.driverId IS NOT NULL
  AND f.driverId NOT IN (SELECT driverId FROM raw_drivers WHERE file_date = '2021-04-18' AND driverId IS NOT NULL)
UNION ALL
SELECT 'raw_qualifying' AS dataset, 'constructor' AS reference, count(*) AS orphan_rows
FROM raw_qualifying f
WHERE f.constructorId IS NOT NULL
  AND f.constructorId NOT IN (SELECT constructorId FROM raw_constructors WHERE file_date = '2021-04-18' AND constructorId IS NOT NULL)
UNION ALL
SELECT 'raw_pit_stops' AS dataset, 'race' AS reference, count(*) AS orphan_rows
FROM raw_pit_stops f
WHERE f.raceId IS NOT NULL
  AND f.raceId NOT IN (SELECT raceId FROM raw_races WHERE file_date = '2021-04-18' AND raceId IS NOT NULL)
UNION ALL
SELECT 'raw_pit_stops' AS dataset, 'driver' AS reference, count(*) AS orphan_rows
FROM raw_pit_stops f
WHERE f.driverId IS NOT NULL
  AND f.driverId NOT IN (SELECT driverId FROM raw_drivers WHERE file_date = '2021-04-18' AND driverId IS NOT NULL)
UNION ALL
SELECT 'raw_lap_times' AS dataset, 'race' AS reference, count(*) AS orphan_rows
FROM raw_lap_times f
WHERE f.raceId IS NOT NULL
  AND f.raceId NOT IN (SELECT raceId FROM raw_races WHERE file_date = '2021-04-18' AND raceId IS NOT NULL)
UNION ALL
SELECT 'raw_lap_times' AS dataset, 'driver' AS reference, count(*) AS orphan_rows
FROM raw_lap_times f
WHERE f.driverId IS NOT NULL
  AND f.driverId NOT IN (SELECT driverId FROM raw_drivers WHERE file_date = '2021-04-18' AND driverId IS NOT NULL)
UNION ALL
SELECT 'raw_races' AS dataset, 'circuit' AS reference, count(*) AS orphan_rows
FROM raw_races f
WHERE f.circuitId IS NOT NULL
  AND f.circuitId NOT IN (SELECT circuitId FROM raw_circuits WHERE file_date = '2021-04-18' AND circuitId IS NOT NULL)

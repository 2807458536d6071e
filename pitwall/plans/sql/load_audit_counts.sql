SELECT 'raw_circuits' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_circuits d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_circuits o GROUP BY file_date
UNION ALL
SELECT 'raw_races' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_races d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_races o GROUP BY file_date
UNION ALL
SELECT 'raw_constructors' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_constructors d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_constructors o GROUP BY file_date
UNION ALL
SELECT 'raw_drivers' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_drivers d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_drivers o GROUP BY file_date
UNION ALL
SELECT 'raw_results' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_results d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_results o GROUP BY file_date
UNION ALL
SELECT 'raw_pit_stops' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_pit_stops d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_pit_stops o GROUP BY file_date
UNION ALL
SELECT 'raw_lap_times' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_lap_times d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_lap_times o GROUP BY file_date
UNION ALL
SELECT 'raw_qualifying' AS dataset, file_date, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_qualifying d WHERE d.file_date = o.file_date)) AS distinct_rows
FROM raw_qualifying o GROUP BY file_date

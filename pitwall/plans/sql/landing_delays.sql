SELECT 'raw_circuits' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_circuits GROUP BY file_date
UNION ALL
SELECT 'raw_races' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_races GROUP BY file_date
UNION ALL
SELECT 'raw_constructors' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_constructors GROUP BY file_date
UNION ALL
SELECT 'raw_drivers' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_drivers GROUP BY file_date
UNION ALL
SELECT 'raw_results' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_results GROUP BY file_date
UNION ALL
SELECT 'raw_pit_stops' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_pit_stops GROUP BY file_date
UNION ALL
SELECT 'raw_lap_times' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_lap_times GROUP BY file_date
UNION ALL
SELECT 'raw_qualifying' AS dataset, file_date, count(*) AS rows, min((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS first_landing_hours,
       max((floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0) AS last_landing_hours, count(*) FILTER (WHERE (floor(epoch(landed_at)) - epoch(CAST(file_date AS TIMESTAMP))) / 3600.0 > 48.0) AS late_rows
FROM raw_qualifying GROUP BY file_date

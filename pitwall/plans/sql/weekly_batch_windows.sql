SELECT 'raw_circuits' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_circuits GROUP BY ALL
UNION ALL
SELECT 'raw_races' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_races GROUP BY ALL
UNION ALL
SELECT 'raw_constructors' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_constructors GROUP BY ALL
UNION ALL
SELECT 'raw_drivers' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_drivers GROUP BY ALL
UNION ALL
SELECT 'raw_results' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_results GROUP BY ALL
UNION ALL
SELECT 'raw_pit_stops' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_pit_stops GROUP BY ALL
UNION ALL
SELECT 'raw_lap_times' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_lap_times GROUP BY ALL
UNION ALL
SELECT 'raw_qualifying' AS dataset, file_date,
       strftime(CAST(to_timestamp(1615752000 + (floor((epoch(landed_at) - 1615752000) / 604800) + 1) * 604800) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS batch_date,
       count(*) AS rows
FROM raw_qualifying GROUP BY ALL

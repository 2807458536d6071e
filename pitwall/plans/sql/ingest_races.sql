SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
FROM raw_races WHERE file_date = '2021-04-18'

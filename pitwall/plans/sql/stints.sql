WITH lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
),
pit_stops_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_pit_stops WHERE file_date <= '2021-04-18'
),
pit_stops AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, stop) AS last_drop FROM pit_stops_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR stop IS NULL OR file_date = last_drop
),
keyed AS (SELECT * FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL),
stop_laps AS (
    SELECT DISTINCT race_id, driver_id, lap FROM pit_stops
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
),
tagged AS (
    SELECT k.*, 1 + (SELECT count(*) FROM stop_laps s
                     WHERE s.race_id = k.race_id AND s.driver_id = k.driver_id AND s.lap < k.lap) AS stint
    FROM keyed k
)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, avg(milliseconds) AS avg_ms
FROM tagged GROUP BY race_id, driver_id, stint

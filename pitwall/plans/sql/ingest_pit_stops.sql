WITH pit_stops_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_pit_stops WHERE file_date <= '2021-04-18'
),
pit_stops AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, stop) AS last_drop FROM pit_stops_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR stop IS NULL OR file_date = last_drop
)
SELECT * FROM pit_stops

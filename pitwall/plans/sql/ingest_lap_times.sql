WITH lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
)
SELECT * FROM lap_times

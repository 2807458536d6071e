WITH lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
),
keyed AS (SELECT * FROM lap_times WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL),
timed AS (SELECT * FROM keyed WHERE milliseconds IS NOT NULL),
best AS (SELECT race_id, min(milliseconds) AS ms FROM timed GROUP BY race_id)
SELECT t.race_id, t.driver_id, min(t.lap) AS lap, min(t.milliseconds) AS milliseconds
FROM timed t JOIN best b ON b.race_id = t.race_id AND b.ms = t.milliseconds
GROUP BY t.race_id, t.driver_id

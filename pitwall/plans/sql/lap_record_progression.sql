WITH lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
),
timed AS (
    SELECT * FROM lap_times
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL
),
calendar AS (
    SELECT DISTINCT raceId AS race_id, circuitId AS circuit_id, year, round FROM raw_races
    WHERE file_date = '2021-04-18' AND raceId IS NOT NULL AND circuitId IS NOT NULL AND year IS NOT NULL AND round IS NOT NULL
),
best AS (SELECT c.*, (SELECT min(milliseconds) FROM timed t WHERE t.race_id = c.race_id) AS record_ms FROM calendar c),
history AS (
    SELECT *, min(record_ms) OVER (PARTITION BY circuit_id ORDER BY year, round, race_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM best WHERE record_ms IS NOT NULL
)
SELECT DISTINCT h.circuit_id, h.race_id, t.driver_id, h.year AS race_year, h.record_ms, h.previous - h.record_ms AS improvement_ms
FROM history h JOIN timed t ON t.race_id = h.race_id AND t.milliseconds = h.record_ms
WHERE h.previous IS NULL OR h.record_ms < h.previous

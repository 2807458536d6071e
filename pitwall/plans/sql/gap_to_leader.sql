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
cumulative AS (
    SELECT race_id, driver_id, lap,
           CASE WHEN lap >= 1
                 AND (SELECT count(*) FROM keyed k2 WHERE k2.race_id = k.race_id AND k2.driver_id = k.driver_id
                        AND k2.lap BETWEEN 1 AND k.lap AND k2.milliseconds IS NOT NULL) = lap
                THEN (SELECT sum(CAST(k2.milliseconds AS BIGINT)) FROM keyed k2
                       WHERE k2.race_id = k.race_id AND k2.driver_id = k.driver_id AND k2.lap BETWEEN 1 AND k.lap)
           END AS cumulative_ms
    FROM keyed k
)
SELECT race_id, driver_id, lap, CAST(cumulative_ms AS BIGINT) AS cumulative_ms,
       CAST(cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM cumulative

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
timed AS (
    SELECT * FROM lap_times
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL
),
stops AS (
    SELECT DISTINCT race_id, driver_id, lap FROM pit_stops
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
),
clean AS (
    SELECT race_id, driver_id, median(milliseconds) AS usual FROM timed t
    WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.race_id = t.race_id AND s.driver_id = t.driver_id AND t.lap IN (s.lap, s.lap + 1))
    GROUP BY race_id, driver_id
),
losses AS (
    SELECT s.race_id, i.milliseconds - c.usual AS in_loss, o.milliseconds - c.usual AS out_loss
    FROM stops s
    JOIN clean c USING (race_id, driver_id)
    JOIN timed i ON i.race_id = s.race_id AND i.driver_id = s.driver_id AND i.lap = s.lap
    JOIN timed o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lap = s.lap + 1
)
SELECT race_id, count(*) AS stops, median(in_loss) AS in_lap_loss_ms, median(out_loss) AS out_lap_loss_ms,
       median(in_loss + out_loss) AS stop_loss_ms
FROM losses GROUP BY race_id

WITH results_shaped AS (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
           number, grid, position, positionText AS position_text, positionOrder AS position_order, points,
           laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
           fastestLapSpeed AS fastest_lap_speed, CAST(file_date AS TIMESTAMP) AS ingestion_date,
           '' AS data_source, file_date
    FROM raw_results WHERE file_date <= '2021-04-18'
),
results_batches AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, race_id, driver_id
            ORDER BY result_id NULLS LAST, race_id NULLS LAST, driver_id NULLS LAST, constructor_id NULLS LAST,
                     number NULLS LAST, grid NULLS LAST, position NULLS LAST, position_text NULLS LAST,
                     position_order NULLS LAST, points NULLS LAST, laps NULLS LAST, time NULLS LAST,
                     milliseconds NULLS LAST, fastest_lap NULLS LAST, rank NULLS LAST,
                     fastest_lap_time NULLS LAST, fastest_lap_speed NULLS LAST) AS pick
        FROM results_shaped)
    WHERE pick = 1
),
results AS (
    SELECT * EXCLUDE (last_drop) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS last_drop FROM results_batches)
    WHERE result_id IS NULL OR race_id IS NULL OR file_date = last_drop
),
qualifying_batches AS (
    SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, position, q1, q2, q3, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_qualifying WHERE file_date <= '2021-04-18'
),
qualifying AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY qualify_id, race_id) AS last_drop FROM qualifying_batches)
    WHERE qualify_id IS NULL OR race_id IS NULL OR file_date = last_drop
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
lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
),
calendar AS (
    SELECT DISTINCT raceId AS race_id, year AS race_year
    FROM (SELECT DISTINCT * EXCLUDE (file_date, landed_at) FROM raw_races WHERE file_date = '2021-04-18' AND raceId IS NOT NULL)
)
SELECT c.race_id, c.race_year,
       (SELECT arg_min(r.driver_id, r.result_id) FROM results r WHERE r.race_id = c.race_id AND r.position = 1) AS winner_driver_id,
       (SELECT arg_min(q.driver_id, q.qualify_id) FROM qualifying q WHERE q.race_id = c.race_id AND q.position = 1) AS pole_driver_id,
       (SELECT count(r.position) FROM results r WHERE r.race_id = c.race_id) AS finishers,
       (SELECT count(*) FROM pit_stops p WHERE p.race_id = c.race_id) AS pit_stops,
       (SELECT min(l.milliseconds) FROM lap_times l WHERE l.race_id = c.race_id) AS fastest_lap_ms
FROM calendar c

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
lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
),
ids AS (
    SELECT driver_id FROM results UNION SELECT driver_id FROM qualifying UNION SELECT driver_id FROM lap_times
)
SELECT i.driver_id, coalesce(r.starts, 0) AS starts, coalesce(r.wins, 0) AS wins, coalesce(r.podiums, 0) AS podiums,
       r.points, coalesce(q.poles, 0) AS poles, coalesce(l.laps, 0) AS laps
FROM ids i
LEFT JOIN (SELECT driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
                  count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, sum(CAST(points AS DOUBLE)) AS points
           FROM results GROUP BY driver_id) r USING (driver_id)
LEFT JOIN (SELECT driver_id, count(*) FILTER (WHERE position = 1) AS poles FROM qualifying GROUP BY driver_id) q USING (driver_id)
LEFT JOIN (SELECT driver_id, count(*) AS laps FROM lap_times GROUP BY driver_id) l USING (driver_id)
WHERE i.driver_id IS NOT NULL

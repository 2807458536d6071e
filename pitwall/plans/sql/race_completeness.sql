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
lap_times_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_lap_times WHERE file_date <= '2021-04-18'
),
lap_times AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_drop FROM lap_times_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL OR file_date = last_drop
),
listed AS (
    SELECT race_id, driver_id, coalesce(greatest(max(laps), 0), 0) AS laps FROM results
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY race_id, driver_id
),
driven AS (
    SELECT DISTINCT race_id, driver_id, lap FROM lap_times
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
),
numbers AS (SELECT race_id, driver_id, unnest(generate_series(1, laps)) AS lap FROM listed),
missing AS (SELECT * FROM numbers ANTI JOIN driven USING (race_id, driver_id, lap)),
races AS (SELECT race_id FROM listed UNION SELECT race_id FROM driven),
counted AS (
    SELECT race_id,
           (SELECT count(*) FROM listed l WHERE l.race_id = r.race_id) AS drivers,
           (SELECT count(*) FROM missing m WHERE m.race_id = r.race_id) AS missing_laps,
           (SELECT count(DISTINCT driver_id) FROM missing m WHERE m.race_id = r.race_id) AS short_drivers,
           (SELECT count(DISTINCT driver_id) FROM driven d
            WHERE d.race_id = r.race_id AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.race_id = d.race_id AND l.driver_id = d.driver_id)
           ) AS unlisted_drivers
    FROM races r
)
SELECT *, missing_laps = 0 AND unlisted_drivers = 0 AS complete FROM counted

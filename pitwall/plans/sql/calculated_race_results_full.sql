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
drop_drivers AS (
    SELECT DISTINCT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name
    FROM raw_drivers WHERE file_date = '2021-04-18'
),
drop_constructors AS (
    SELECT DISTINCT constructorId AS constructor_id, name AS team_name FROM raw_constructors WHERE file_date = '2021-04-18'
),
drop_races AS (
    SELECT DISTINCT raceId AS race_id, year AS race_year FROM raw_races WHERE file_date = '2021-04-18'
),
scored AS (
    SELECT ra.race_year, co.team_name, r.driver_id, dr.driver_name, r.race_id, r.position,
           CAST(trunc(r.points) AS INTEGER) AS points,
           CAST(CASE WHEN r.position = 10 THEN 0 ELSE 11 - r.position END AS INTEGER) AS calculated_points,
           TIMESTAMP '2021-04-18 00:00:00' AS created_date, TIMESTAMP '2021-04-18 00:00:00' AS updated_date,
           row_number() OVER (PARTITION BY r.driver_id, r.race_id
                              ORDER BY r.result_id NULLS LAST, r.position NULLS LAST, points NULLS LAST,
                                       dr.driver_name NULLS LAST, co.team_name NULLS LAST, ra.race_year NULLS LAST) AS pick
    FROM results r
    JOIN drop_drivers dr ON dr.driver_id = r.driver_id
    JOIN drop_constructors co ON co.constructor_id = r.constructor_id
    JOIN drop_races ra ON ra.race_id = r.race_id
    WHERE r.position <= 10
)
SELECT * EXCLUDE (pick) FROM scored WHERE pick = 1

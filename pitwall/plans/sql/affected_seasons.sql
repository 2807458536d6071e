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
races_b AS (
    SELECT DISTINCT raceId AS race_id, year AS race_year, circuitId AS circuit_id, name AS race_name,
           try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_date, file_date
    FROM raw_races WHERE file_date <= '2021-04-18'
),
circuits_b AS (
    SELECT DISTINCT circuitId AS circuit_id, location AS circuit_location, file_date
    FROM raw_circuits WHERE file_date <= '2021-04-18' AND circuitId < 70
),
drivers_b AS (
    SELECT DISTINCT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name,
           number AS driver_number, nationality AS driver_nationality, file_date
    FROM raw_drivers WHERE file_date <= '2021-04-18'
),
constructors_b AS (
    SELECT DISTINCT constructorId AS constructor_id, name AS team, file_date
    FROM raw_constructors WHERE file_date <= '2021-04-18'
),
rr_wide AS (
    SELECT r.result_id, r.race_id, ra.race_year, ra.race_name, ra.race_date, ci.circuit_location,
           dr.driver_name, dr.driver_number, dr.driver_nationality, co.team, r.grid, r.fastest_lap,
           r.time AS race_time, r.points, r.position, r.file_date, CAST(r.file_date AS TIMESTAMP) AS created_date
    FROM results_batches r
    JOIN races_b ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
    JOIN circuits_b ci ON ci.circuit_id = ra.circuit_id AND ci.file_date = r.file_date
    JOIN drivers_b dr ON dr.driver_id = r.driver_id AND dr.file_date = r.file_date
    JOIN constructors_b co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
),
rr_batches AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, race_id, driver_name
            ORDER BY result_id NULLS LAST, driver_number NULLS LAST, driver_nationality NULLS LAST,
                     team NULLS LAST, points NULLS LAST, position NULLS LAST, race_year NULLS LAST,
                     race_name NULLS LAST, race_date NULLS LAST, circuit_location NULLS LAST, grid NULLS LAST,
                     fastest_lap NULLS LAST, race_time NULLS LAST) AS pick
        FROM rr_wide)
    WHERE pick = 1
),
race_results AS (
    SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date, created_date FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_name) AS last_drop FROM rr_batches)
    WHERE race_id IS NULL OR driver_name IS NULL OR file_date = last_drop
)
SELECT * FROM race_results
WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = '2021-04-18' AND race_year IS NOT NULL)

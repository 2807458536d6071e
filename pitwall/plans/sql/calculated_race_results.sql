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
calc_drivers AS (
    SELECT DISTINCT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name, file_date
    FROM raw_drivers WHERE file_date <= '2021-04-18'
),
calc_constructors AS (
    SELECT DISTINCT constructorId AS constructor_id, name AS team_name, file_date
    FROM raw_constructors WHERE file_date <= '2021-04-18'
),
calc_races AS (
    SELECT DISTINCT raceId AS race_id, year AS race_year, file_date FROM raw_races WHERE file_date <= '2021-04-18'
),
calc_scored AS (
    SELECT ra.race_year, co.team_name, r.driver_id, dr.driver_name, r.race_id, r.position,
           CAST(trunc(r.points) AS INTEGER) AS points,
           CAST(CASE WHEN r.position = 10 THEN 0 ELSE 11 - r.position END AS INTEGER) AS calculated_points,
           r.result_id, r.file_date
    FROM results_batches r
    JOIN calc_drivers dr ON dr.driver_id = r.driver_id AND dr.file_date = r.file_date
    JOIN calc_constructors co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
    JOIN calc_races ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
    WHERE r.position <= 10
),
calc_batches AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, driver_id, race_id
            ORDER BY result_id NULLS LAST, position NULLS LAST, points NULLS LAST, driver_name NULLS LAST,
                     team_name NULLS LAST, race_year NULLS LAST) AS pick
        FROM calc_scored)
    WHERE pick = 1
),
calculated AS (
    SELECT arg_min_null(race_year, file_date) AS race_year, arg_min_null(team_name, file_date) AS team_name, driver_id,
           arg_min_null(driver_name, file_date) AS driver_name, race_id,
           arg_max_null(position, file_date) AS position, arg_max_null(points, file_date) AS points,
           arg_max_null(calculated_points, file_date) AS calculated_points,
           CAST(min(file_date) AS TIMESTAMP) AS created_date, CAST(max(file_date) AS TIMESTAMP) AS updated_date
    FROM calc_batches WHERE driver_id IS NOT NULL AND race_id IS NOT NULL
    GROUP BY driver_id, race_id
    UNION ALL
    SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points,
           CAST(file_date AS TIMESTAMP), CAST(file_date AS TIMESTAMP)
    FROM calc_batches WHERE driver_id IS NULL OR race_id IS NULL
)
SELECT * FROM calculated

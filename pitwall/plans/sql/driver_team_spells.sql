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
usable AS (
    SELECT r.*, c.year, c.round FROM results r
    JOIN (SELECT DISTINCT raceId, year, round FROM raw_races WHERE file_date = '2021-04-18') c ON c.raceId = r.race_id
    WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL AND c.year IS NOT NULL AND c.round IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY year, round, race_id, result_id NULLS LAST, constructor_id) AS place
    FROM usable
),
turned AS (
    SELECT *, CASE WHEN lag(constructor_id) OVER (PARTITION BY driver_id ORDER BY place) = constructor_id THEN 0 ELSE 1 END AS turn
    FROM placed
),
spells AS (SELECT *, sum(turn) OVER (PARTITION BY driver_id ORDER BY place) AS spell FROM turned)
SELECT driver_id, CAST(spell AS INTEGER) AS spell, min(constructor_id) AS constructor_id,
       arg_min(race_id, place) AS first_race_id, min(year) AS first_year,
       arg_max(race_id, place) AS last_race_id, max(year) AS last_year,
       count(*) AS starts, sum(CAST(points AS DOUBLE)) AS points
FROM spells GROUP BY driver_id, spell

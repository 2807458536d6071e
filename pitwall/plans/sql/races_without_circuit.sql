WITH calendar_circuits AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_circuits WHERE file_date = '2021-04-18' AND circuitId < 70
),
calendar_races AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_races WHERE file_date = '2021-04-18' AND year = 2019
)
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name AS race_name, date, time
FROM calendar_races r
WHERE NOT EXISTS (SELECT 1 FROM calendar_circuits c WHERE c.circuitId = r.circuitId)

WITH calendar_circuits AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_circuits WHERE file_date = '2021-04-18' AND circuitId < 70
),
calendar_races AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_races WHERE file_date = '2021-04-18' AND year = 2019
)
SELECT r.raceId AS race_id, r.name AS race_name, c.circuitId AS circuit_id, c.name AS circuit_name
FROM calendar_races r CROSS JOIN calendar_circuits c

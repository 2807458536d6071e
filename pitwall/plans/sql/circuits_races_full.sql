WITH calendar_circuits AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_circuits WHERE file_date = '2021-04-18' AND circuitId < 70
),
calendar_races AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_races WHERE file_date = '2021-04-18' AND year = 2019
)
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM calendar_circuits c FULL OUTER JOIN calendar_races r ON c.circuitId = r.circuitId

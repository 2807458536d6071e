WITH calendar_circuits AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_circuits WHERE file_date = '2021-04-18' AND circuitId < 70
),
calendar_races AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_races WHERE file_date = '2021-04-18' AND year = 2019
)
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM calendar_circuits c
WHERE EXISTS (SELECT 1 FROM calendar_races r WHERE r.circuitId = c.circuitId)

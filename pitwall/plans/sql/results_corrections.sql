WITH versions AS (
    SELECT DISTINCT resultId, file_date, raceId, driverId, position, positionText, points
    FROM raw_results WHERE resultId IS NOT NULL
),
per_result AS (
    SELECT resultId, count(DISTINCT file_date) AS versions,
           count(DISTINCT (raceId, driverId, position, positionText, points)) > 1 AS changed
    FROM (SELECT DISTINCT resultId, file_date, raceId, driverId, position, positionText, points FROM versions)
    GROUP BY resultId
    HAVING count(DISTINCT file_date) > 1
)
SELECT v.resultId, v.file_date, v.raceId, v.driverId, v.position, v.positionText, v.points, p.versions, p.changed
FROM versions v JOIN per_result p USING (resultId)

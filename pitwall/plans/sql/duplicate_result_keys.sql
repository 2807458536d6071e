SELECT file_date, raceId, driverId, count(*) AS rows, count(DISTINCT resultId) AS result_ids
FROM raw_results
WHERE raceId IS NOT NULL AND driverId IS NOT NULL
GROUP BY file_date, raceId, driverId
HAVING count(*) > 1

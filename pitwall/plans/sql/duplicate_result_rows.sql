SELECT r.*
FROM raw_results r
JOIN (SELECT file_date, raceId, driverId FROM raw_results
      WHERE raceId IS NOT NULL AND driverId IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1) d
  ON r.file_date = d.file_date AND r.raceId = d.raceId AND r.driverId = d.driverId

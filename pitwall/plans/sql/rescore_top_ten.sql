SELECT * REPLACE (CAST(CASE WHEN position <= 10 THEN 21 - position ELSE points END AS FLOAT) AS points)
FROM raw_results

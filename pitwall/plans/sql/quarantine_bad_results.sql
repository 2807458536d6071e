SELECT * FROM (
    SELECT *,
        CASE
            WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL THEN 'null_key'
            WHEN (position IS NOT NULL AND positionText IS DISTINCT FROM CAST(position AS VARCHAR))
              OR (position IS NULL AND coalesce(regexp_full_match(positionText, '[0-9]+'), false)) THEN 'position_mismatch'
            WHEN points IS NULL THEN 'null_points'
        END AS reason
    FROM raw_results)
WHERE reason IS NOT NULL

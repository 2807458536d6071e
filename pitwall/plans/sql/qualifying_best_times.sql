WITH qualifying_batches AS (
    SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, position, q1, q2, q3, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_qualifying WHERE file_date <= '2021-04-18'
),
qualifying AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY qualify_id, race_id) AS last_drop FROM qualifying_batches)
    WHERE qualify_id IS NULL OR race_id IS NULL OR file_date = last_drop
),
best AS (
    SELECT qualify_id, race_id, driver_id, CAST(least(CASE WHEN regexp_full_match(trim(q1), '[0-9]+:[0-9]{1,2}([.][0-9]{1,3})?')
     THEN CAST(split_part(trim(q1), ':', 1) AS INTEGER) * 60000
          + CAST(round(CAST(split_part(trim(q1), ':', 2) AS DECIMAL(12, 3)) * 1000) AS INTEGER) END, CASE WHEN regexp_full_match(trim(q2), '[0-9]+:[0-9]{1,2}([.][0-9]{1,3})?')
     THEN CAST(split_part(trim(q2), ':', 1) AS INTEGER) * 60000
          + CAST(round(CAST(split_part(trim(q2), ':', 2) AS DECIMAL(12, 3)) * 1000) AS INTEGER) END, CASE WHEN regexp_full_match(trim(q3), '[0-9]+:[0-9]{1,2}([.][0-9]{1,3})?')
     THEN CAST(split_part(trim(q3), ':', 1) AS INTEGER) * 60000
          + CAST(round(CAST(split_part(trim(q3), ':', 2) AS DECIMAL(12, 3)) * 1000) AS INTEGER) END) AS INTEGER) AS best_ms
    FROM qualifying WHERE qualify_id IS NOT NULL AND race_id IS NOT NULL
)
SELECT qualify_id, race_id, driver_id, best_ms,
       CASE WHEN best_ms IS NOT NULL THEN CAST(rank() OVER (PARTITION BY race_id ORDER BY best_ms NULLS LAST) AS INTEGER) END AS time_rank
FROM best

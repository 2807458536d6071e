WITH qualifying_batches AS (
    SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, position, q1, q2, q3, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_qualifying WHERE file_date <= '2021-04-18'
),
qualifying AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY qualify_id, race_id) AS last_drop FROM qualifying_batches)
    WHERE qualify_id IS NULL OR race_id IS NULL OR file_date = last_drop
)
SELECT * FROM qualifying

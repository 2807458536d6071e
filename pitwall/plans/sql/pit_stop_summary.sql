WITH pit_stops_batches AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
    FROM raw_pit_stops WHERE file_date <= '2021-04-18'
),
pit_stops AS (
    SELECT * EXCLUDE (last_drop, file_date) FROM (
        SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, stop) AS last_drop FROM pit_stops_batches)
    WHERE race_id IS NULL OR driver_id IS NULL OR stop IS NULL OR file_date = last_drop
)
SELECT race_id, driver_id, count(*) AS stops,
       sum(CAST(coalesce(milliseconds, CASE WHEN regexp_full_match(trim(duration), '([0-9]+:)?[0-9]{1,2}([.][0-9]{1,3})?')
     THEN coalesce(CAST(CASE WHEN contains(trim(duration), ':') THEN split_part(trim(duration), ':', 1) END AS BIGINT), 0) * 60000
          + CAST(round(CAST(CASE WHEN contains(trim(duration), ':') THEN split_part(trim(duration), ':', 2)
                                 ELSE trim(duration) END AS DECIMAL(12, 3)) * 1000) AS BIGINT)
END) AS BIGINT)) AS total_ms,
       max(CAST(coalesce(milliseconds, CASE WHEN regexp_full_match(trim(duration), '([0-9]+:)?[0-9]{1,2}([.][0-9]{1,3})?')
     THEN coalesce(CAST(CASE WHEN contains(trim(duration), ':') THEN split_part(trim(duration), ':', 1) END AS BIGINT), 0) * 60000
          + CAST(round(CAST(CASE WHEN contains(trim(duration), ':') THEN split_part(trim(duration), ':', 2)
                                 ELSE trim(duration) END AS DECIMAL(12, 3)) * 1000) AS BIGINT)
END) AS BIGINT)) AS longest_ms
FROM pit_stops WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY race_id, driver_id

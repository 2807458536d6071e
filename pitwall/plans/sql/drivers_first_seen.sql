WITH drops AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_drivers WHERE file_date <= '2021-04-18')
SELECT * EXCLUDE (first_drop) FROM (
    SELECT *, min(file_date) OVER (PARTITION BY driverId) AS first_drop FROM drops)
WHERE driverId IS NULL OR file_date = first_drop

SELECT 'lap' AS column_name, count(lap) AS count, avg(lap)::DOUBLE AS mean, stddev_samp(lap)::DOUBLE AS stddev,
       min(lap)::DOUBLE AS min, max(lap)::DOUBLE AS max
FROM raw_lap_times
UNION ALL
SELECT 'position' AS column_name, count(position) AS count, avg(position)::DOUBLE AS mean, stddev_samp(position)::DOUBLE AS stddev,
       min(position)::DOUBLE AS min, max(position)::DOUBLE AS max
FROM raw_lap_times
UNION ALL
SELECT 'milliseconds' AS column_name, count(milliseconds) AS count, avg(milliseconds)::DOUBLE AS mean, stddev_samp(milliseconds)::DOUBLE AS stddev,
       min(milliseconds)::DOUBLE AS min, max(milliseconds)::DOUBLE AS max
FROM raw_lap_times

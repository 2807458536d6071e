WITH versions AS (
    SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) - 1 AS INTEGER) AS v,
           CAST(file_date AS TIMESTAMP) AS ts
    FROM (SELECT DISTINCT file_date FROM raw_drivers)
),
last_version AS (SELECT max(v) AS v FROM versions),
snapshots AS (
    SELECT DISTINCT d.driverId, d.driverRef, d.number, d.code, d.name, d.dob, d.nationality, d.url, ver.v
    FROM raw_drivers d JOIN versions ver USING (file_date)
    WHERE d.driverId IS NOT NULL
),
marked AS (
    SELECT *,
           CASE WHEN lag(v) OVER w = v - 1
                 AND lag({'r': (driverRef, number, code, name, dob, nationality, url)}) OVER w
                     IS NOT DISTINCT FROM {'r': (driverRef, number, code, name, dob, nationality, url)}
                THEN 0 ELSE 1 END AS starts_run
    FROM snapshots WINDOW w AS (PARTITION BY driverId ORDER BY v)
),
runs AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY driverId ORDER BY v) AS run FROM marked
),
spans AS (
    SELECT driverId, any_value(driverRef) AS driverRef, any_value(number) AS number, any_value(code) AS code,
           any_value(name) AS name, any_value(dob) AS dob, any_value(nationality) AS nationality,
           any_value(url) AS url, min(v) AS first_v, max(v) AS last_v
    FROM runs GROUP BY driverId, run
),
history AS (
    SELECT s.driverId, s.driverRef, s.number, s.code, s.name, s.dob, s.nationality, s.url,
           CAST(s.first_v AS INTEGER) AS from_version,
           CAST(CASE WHEN s.last_v < (SELECT v FROM last_version) THEN s.last_v + 1 END AS INTEGER) AS to_version,
           (SELECT ts FROM versions WHERE v = s.first_v) AS from_ts,
           (SELECT ts FROM versions WHERE v = s.last_v + 1) AS to_ts,
           CASE WHEN s.first_v = 0 THEN 'bootstrap'
                WHEN EXISTS (SELECT 1 FROM snapshots p WHERE p.driverId = s.driverId AND p.v = s.first_v - 1) THEN 'update'
                ELSE 'insert' END AS from_op,
           CASE WHEN s.last_v = (SELECT v FROM last_version) THEN NULL
                WHEN EXISTS (SELECT 1 FROM snapshots n WHERE n.driverId = s.driverId AND n.v = s.last_v + 1) THEN 'update'
                ELSE 'delete' END AS to_op
    FROM spans s
)
SELECT driverId, driverRef, number, code, name, dob, nationality, url FROM history
WHERE from_ts <= TIMESTAMP '2021-04-05 12:00:00' AND (to_ts IS NULL OR TIMESTAMP '2021-04-05 12:00:00' < to_ts)

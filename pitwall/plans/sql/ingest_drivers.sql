SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality,
       CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
FROM raw_drivers WHERE file_date = '2021-04-18'

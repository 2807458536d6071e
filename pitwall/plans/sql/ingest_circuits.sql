SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, '' AS data_source, file_date, CAST(file_date AS TIMESTAMP) AS ingestion_date
FROM raw_circuits WHERE file_date = '2021-04-18'

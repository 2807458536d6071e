SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       CAST(file_date AS TIMESTAMP) AS ingestion_date, '' AS data_source, file_date
FROM raw_constructors WHERE file_date = '2021-04-18'

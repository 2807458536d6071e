SELECT * FROM raw_results
WHERE NOT coalesce(position > 10, false) AND NOT coalesce(points = 0, false)

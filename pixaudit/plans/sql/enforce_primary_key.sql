SELECT record_id, count(*) AS n_rows FROM image_records GROUP BY record_id HAVING count(*) > 1

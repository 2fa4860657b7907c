SELECT split, label_name, count(*) AS n FROM image_metadata GROUP BY split, label_name

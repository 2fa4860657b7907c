WITH f AS (
    SELECT regexp_extract(path, '[^/]*$') AS file_name, md5(content) AS actual_md5, length FROM array_archives
),
p AS (
    SELECT file_name, count(DISTINCT lower(md5)) AS n_md5, min(lower(md5)) AS md5, min(byte_size) AS lo,
           max(byte_size) AS hi
    FROM archive_digests GROUP BY file_name
)
SELECT coalesce(f.file_name, p.file_name) AS file_name,
       CASE WHEN f.file_name IS NULL THEN 'no_file' WHEN p.file_name IS NULL THEN 'no_digest'
            WHEN n_md5 > 1 THEN 'conflicting_digest' WHEN actual_md5 = md5 THEN 'ok' ELSE 'mismatch' END AS status,
       actual_md5, CASE WHEN n_md5 = 1 THEN md5 END AS expected_md5,
       CASE WHEN f.file_name IS NOT NULL AND p.file_name IS NOT NULL THEN length = lo AND length = hi END
           AS size_matches
FROM f FULL OUTER JOIN p ON f.file_name = p.file_name

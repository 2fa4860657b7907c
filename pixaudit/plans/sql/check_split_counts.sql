WITH expected(ord, split, n) AS (VALUES (0, 'train', 4708), (1, 'val', 524), (2, 'test', 624)),
observed AS (SELECT split, count(*) AS n FROM image_metadata GROUP BY split),
j AS (SELECT e.ord, coalesce(e.split, o.split) AS split, e.n AS expected, coalesce(o.n, 0) AS observed
      FROM expected e FULL OUTER JOIN observed o ON e.split = o.split)
SELECT 'split_counts' AS "check",
       CASE WHEN bool_and(ord IS NOT NULL AND observed = expected) THEN 'PASS' ELSE 'FAIL' END AS status,
       string_agg(printf('%s=%d (expected %d)', split, observed, expected), ', ' ORDER BY ord)
           FILTER (WHERE ord IS NOT NULL)
       || coalesce('; unexpected splits: [' || string_agg('''' || split || '''', ', ' ORDER BY split)
           FILTER (WHERE ord IS NULL) || ']', '') AS detail
FROM j

WITH per AS (
    SELECT split, count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS bad,
           count(DISTINCT label) AS k
    FROM image_metadata GROUP BY split
),
agg AS (
    SELECT sum(bad)::BIGINT AS bad, list_sort(coalesce(list(split) FILTER (WHERE k < 2), [])) AS thin FROM per
),
obs AS (SELECT list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS o FROM image_metadata)
SELECT 'label_values' AS "check",
       CASE WHEN bad = 0 AND len(thin) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       printf('%d rows with labels outside [0, 1]; observed [%s]', bad, array_to_string(o, ', '))
       || CASE WHEN len(thin) > 0
               THEN '; splits missing a class: [' || array_to_string(list_transform(thin, lambda s: '''' || s || ''''), ', ') || ']'
               ELSE '' END AS detail
FROM agg, obs

WITH per AS (
    SELECT site_code, count(*) AS n, count(*) FILTER (WHERE reason IS NOT NULL) AS bad
    FROM checked_deliveries GROUP BY site_code
)
SELECT coalesce(r.site_code, p.site_code) AS site_code, trim(r.site_name) AS site_name, r.active,
       coalesce(p.n, 0) AS n_deliveries, coalesce(p.bad, 0) AS n_invalid,
       coalesce(p.bad, 0) / nullif(coalesce(p.n, 0), 0) AS invalid_share
FROM site_registry r FULL OUTER JOIN per p ON r.site_code = p.site_code

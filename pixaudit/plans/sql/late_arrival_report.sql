WITH d AS (
    SELECT site_code, epoch(received_at) - epoch(acquired_at) AS lag
    FROM checked_deliveries WHERE acquired_at IS NOT NULL
)
SELECT site_code, count(*) AS n, count(*) FILTER (WHERE lag > 86400) AS n_late, median(lag) AS median_lag_s,
       floor(max(lag))::BIGINT AS max_lag_s
FROM d GROUP BY site_code

SELECT site_code, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_deliveries,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid, count(DISTINCT patient_ref) AS n_patients,
       coalesce(sum(octet_length(pixels)), 0)::BIGINT AS bytes
FROM checked_deliveries
GROUP BY site_code, day

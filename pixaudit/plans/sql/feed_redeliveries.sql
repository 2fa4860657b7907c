SELECT source_uri, count(*) AS n_deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       (count(*) FILTER (WHERE pixels IS NULL) = count(*))
       OR (count(*) FILTER (WHERE pixels IS NULL) = 0 AND count(DISTINCT pixels) = 1) AS same_content
FROM checked_deliveries
GROUP BY source_uri
HAVING count(*) >= 2

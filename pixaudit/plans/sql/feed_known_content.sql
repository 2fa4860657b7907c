WITH rec AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS k FROM image_records) WHERE k = 1
)
SELECT d.delivery_id, r.record_id, r.split, r.label AS record_label, d.label AS delivery_label
FROM checked_deliveries d JOIN rec r
  ON d.pixels = r.raw AND d.height = r.height AND d.width = r.width AND d.channels = r.channels
 AND d.dtype = r.dtype
WHERE d.pixels IS NOT NULL

SELECT delivery_id, source_uri, site_code, patient_ref, acquired_at, received_at,
       (received_at AT TIME ZONE 'UTC')::DATE AS ingest_date, label, height, width, channels, dtype,
       sha1(pixels) AS pixel_sha1, mean_intensity, std_intensity
FROM valid_delivery_profile

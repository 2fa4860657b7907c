SELECT entry_id, content_sha256, pipeline_version, len(source_uris)::BIGINT AS n_sources
FROM image_ledger
WHERE status = 'ok' AND pipeline_version < 3 AND content_sha256 IS NOT NULL

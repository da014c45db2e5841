SELECT source_system, file_name, file_name[9:20]::BIGINT AS shard, delivered_at, payload
FROM gcp_export_lines
WHERE regexp_full_match(file_name, '20240304\d{12}\.json') AND NOT regexp_full_match(payload, '[ \t]*')

SELECT source_system, file_name, delivered_at, count(*) AS line_count,
       count(DISTINCT payload) AS distinct_lines, sum(strlen(payload))::BIGINT AS payload_bytes
FROM gcp_export_lines
WHERE NOT regexp_full_match(payload, '[ \t]*')
GROUP BY ALL

-- uses: parsed_gcp_lines
SELECT line_id, source_system, delivered_at, usage_start, usage_end, service, sku_id, project_id, region,
       cost::DOUBLE AS cost
FROM parsed_gcp_lines
WHERE reason IS NULL

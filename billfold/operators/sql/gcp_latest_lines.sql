-- uses: ranked_gcp_lines
SELECT source_system, usage_start, service, project_id, delivered_at, sku_id, region, usage_end,
       cost::DOUBLE AS cost, candidates, newest_candidates
FROM ranked_gcp_lines
WHERE is_picked

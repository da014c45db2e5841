-- The valid GCP lines, marked if they are of their hour's newest delivery and if they are its one pick.
-- uses: parsed_gcp_lines
SELECT *, delivered_at = max(delivered_at) OVER same_hour AS is_newest,
       row_number() OVER (same_hour ORDER BY delivered_at DESC, sku_id, region, usage_end, cost) = 1 AS is_picked,
       count(*) OVER same_hour AS candidates,
       count(*) OVER (same_hour ORDER BY delivered_at DESC) AS newest_candidates
FROM parsed_gcp_lines
WHERE reason IS NULL
WINDOW same_hour AS (PARTITION BY source_system, usage_start, service, project_id)

-- The rows that loading all GCP lines losslessly merges into the clean zone.
-- uses: ranked_gcp_lines
SELECT usage_start::DATE AS start_date, service AS resource_group, source_system,
       coalesce(region, 'region') AS region, max(usage_end)::DATE AS end_date,
       string_agg(DISTINCT project_id, ',' ORDER BY project_id) AS tags, sum(cost) AS amount,
       count(*) AS line_count
FROM ranked_gcp_lines
WHERE is_newest
GROUP BY ALL

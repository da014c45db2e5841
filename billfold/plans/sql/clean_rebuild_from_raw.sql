-- uses: raw_aws_groups, raw_gcp_lines
WITH candidates AS (
    SELECT 'aws' AS provider, * REPLACE (coalesce(region, 'region') AS region) FROM raw_aws_groups
    UNION ALL BY NAME
    SELECT 'gcp' AS provider, usage_start::DATE AS start_date, service AS resource_group, source_system,
           coalesce(region, 'region') AS region, max(usage_end)::DATE AS end_date,
           string_agg(DISTINCT project_id, ',' ORDER BY project_id) AS tags, sum(cost) AS amount
    FROM raw_gcp_lines
    WHERE is_newest
    GROUP BY ALL
)
SELECT start_date, resource_group, source_system, region, end_date, tags, amount::DOUBLE AS amount
FROM candidates
QUALIFY row_number() OVER (PARTITION BY start_date, resource_group, source_system, region
                           ORDER BY provider, updated_at DESC, end_date, candidates.amount) = 1

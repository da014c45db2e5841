-- uses: parsed_aws_groups, parsed_gcp_lines
WITH good_groups AS (
    SELECT * FROM parsed_aws_groups QUALIFY count(reason) OVER (PARTITION BY report_id) = 0
), good_lines AS (
    SELECT * FROM parsed_gcp_lines QUALIFY count(reason) OVER (PARTITION BY source_system, file_name, delivered_at) = 0
), current_lines AS (
    SELECT * FROM good_lines
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_system, usage_start, service, project_id)
), candidates AS (
    SELECT 'aws' AS provider, start_date, resource_group, source_system, coalesce(region, 'region') AS region,
           amount, delivered_at, end_date
    FROM good_groups
    UNION ALL BY NAME
    SELECT 'gcp' AS provider, usage_start::DATE AS start_date, service AS resource_group, source_system,
           coalesce(region, 'region') AS region, sum(cost) AS amount
    FROM current_lines
    GROUP BY ALL
)
SELECT start_date, resource_group, source_system, region, amount::DOUBLE AS amount
FROM candidates
QUALIFY row_number() OVER (PARTITION BY start_date, resource_group, source_system, region
                           ORDER BY provider, delivered_at DESC, end_date, candidates.amount) = 1

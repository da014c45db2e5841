-- uses: aws_versions, parsed_gcp_lines
WITH aws_days AS (
    SELECT * FROM aws_versions
    WHERE run_date <= DATE '2024-03-05'
    QUALIFY bool_or(run_date = DATE '2024-03-05') OVER (PARTITION BY source_system, start_date)
), gcp_days AS (
    SELECT * FROM parsed_gcp_lines
    WHERE reason IS NULL AND file_name[:8] <= '20240304'
    QUALIFY bool_or(file_name[:8] = '20240304') OVER (PARTITION BY source_system, usage_start::DATE)
        AND row_number() OVER (PARTITION BY source_system, usage_start, service, project_id
                               ORDER BY delivered_at DESC, sku_id, region, usage_end, cost) = 1
), gcp_sums AS (
    SELECT usage_start::DATE AS start_date, service AS resource_group, source_system, region,
           usage_end::DATE AS end_date, project_id AS tags, sum(cost) AS amount
    FROM gcp_days
    GROUP BY ALL
), loaded AS (
    SELECT DISTINCT ON (start_date, resource_group, source_system, region) *
    FROM (SELECT 'aws' AS provider, * FROM aws_days
          UNION ALL BY NAME
          SELECT 'gcp' AS provider, * REPLACE (coalesce(region, 'region') AS region) FROM gcp_sums)
    ORDER BY provider, delivered_at DESC, end_date, tags, amount
)
SELECT start_date, resource_group, source_system, region,
       if(stored.id IS NULL, loaded.end_date, stored.end_date) AS end_date,
       if(stored.id IS NULL, loaded.tags, stored.tags) AS tags, loaded.amount::DOUBLE AS amount,
       if(stored.id IS NULL, 'inserted', 'updated') AS action, stored.amount::DOUBLE AS previous_amount
FROM loaded LEFT JOIN clean_spendings AS stored USING (start_date, resource_group, source_system, region)

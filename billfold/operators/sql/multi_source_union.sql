-- uses: distinct_aws_items, gcp_daily_rollup
SELECT 'aws' AS provider, source_system, usage_start::DATE AS start_date, usage_start::DATE + 1 AS end_date,
       service AS resource_group, NULL::VARCHAR AS tags, region, sum(blended_cost)::DOUBLE AS amount
FROM distinct_aws_items
WHERE usage_start IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'gcp', source_system, start_date, end_date, resource_group, tags, region, amount FROM gcp_daily_rollup

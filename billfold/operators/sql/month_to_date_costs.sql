-- uses: distinct_aws_items
SELECT source_system, usage_start::DATE AS start_date, usage_start::DATE + 1 AS end_date,
       service AS resource_group, region, sum(blended_cost)::DOUBLE AS amount, count(*) AS items
FROM distinct_aws_items
WHERE usage_start::DATE >= DATE '2024-03-01' AND usage_start::DATE < DATE '2024-03-15'
GROUP BY ALL

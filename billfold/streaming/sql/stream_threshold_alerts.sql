-- uses: distinct_aws_items
WITH running AS (
    SELECT *, usage_start::DATE AS usage_day,
           sum(blended_cost) OVER (PARTITION BY source_system, service, usage_day ORDER BY usage_start) AS so_far
    FROM distinct_aws_items
    WHERE usage_start IS NOT NULL AND blended_cost IS NOT NULL
)
SELECT source_system, service, usage_day, min(usage_start) FILTER (so_far >= 80) AS crossed_at,
       (arg_min(so_far, usage_start) FILTER (so_far >= 80))::DOUBLE AS cost_at_crossing,
       sum(blended_cost)::DOUBLE AS day_cost
FROM running
GROUP BY ALL
HAVING max(so_far) >= 80

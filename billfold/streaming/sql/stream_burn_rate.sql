-- uses: distinct_aws_items
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, usage_start) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM distinct_aws_items
    WHERE usage_start IS NOT NULL
)
SELECT source_system, period_start, period_start + INTERVAL 24 HOURS AS period_end, count(*) AS items,
       coalesce(sum(blended_cost), 0)::DOUBLE AS cost, cost / 24 AS cost_per_hour
FROM placed
GROUP BY source_system, period_start

-- uses: aws_versions
WITH versions AS (
    SELECT DISTINCT ON (start_date, resource_group, source_system, region, delivered_at) *
    FROM aws_versions
    WHERE amount IS NOT NULL
    ORDER BY end_date, amount
), steps AS (
    SELECT *, amount - lag(amount) OVER (PARTITION BY start_date, resource_group, source_system, region
                                         ORDER BY delivered_at) AS step
    FROM versions
)
SELECT source_system, (delivered_at::DATE - start_date)::INT AS age_days, count(*) AS comparisons,
       count(*) FILTER (step <> 0) AS changed, sum(step)::DOUBLE AS net_change,
       sum(abs(step))::DOUBLE AS absolute_change
FROM steps
WHERE step IS NOT NULL
GROUP BY ALL

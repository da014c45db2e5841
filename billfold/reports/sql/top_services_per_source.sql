-- uses: monthly_service_spend
WITH ranked AS (
    SELECT *, least(row_number() OVER (same_month ORDER BY spend DESC, resource_group), 6)::INT AS place,
           sum(spend) OVER same_month AS whole
    FROM monthly_service_spend
    WINDOW same_month AS (PARTITION BY source_system, month)
)
SELECT source_system, month, place, min(resource_group) FILTER (place < 6) AS resource_group,
       sum(spend)::DOUBLE AS amount, count(*) AS services, sum(spend) / nullif(min(whole), 0) AS share
FROM ranked
GROUP BY source_system, month, place

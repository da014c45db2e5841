-- uses: distinct_aws_items
WITH marked AS (
    SELECT *, coalesce(usage_start > max(usage_end) OVER (
                  PARTITION BY source_system, resource_id ORDER BY usage_start, line_item_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS after_gap
    FROM distinct_aws_items
    WHERE line_type = 'Usage' AND resource_id IS NOT NULL AND usage_end > usage_start
), numbered AS (
    SELECT *, sum(after_gap::INT) OVER (PARTITION BY source_system, resource_id ORDER BY usage_start) AS run
    FROM marked
)
SELECT source_system, resource_id, min(usage_start) AS session_start, max(usage_end) AS session_end,
       count(*) AS items, coalesce(sum(blended_cost), 0)::DOUBLE AS cost
FROM numbered
GROUP BY source_system, resource_id, run

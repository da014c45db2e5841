-- uses: distinct_aws_items
WITH months AS (
    SELECT source_system, date_trunc('month', usage_start)::DATE AS month,
           coalesce(sum(blended_cost), 0) AS whole,
           coalesce(sum(blended_cost) FILTER (usage_start::DATE = month_end), 0) AS final_day,
           coalesce(sum(blended_cost) FILTER (usage_start::DATE < month_end
                                              AND issued_at > month_end + INTERVAL 2 HOURS), 0) AS late
    FROM (SELECT *, last_day(usage_start::DATE) AS month_end FROM distinct_aws_items)
    WHERE usage_start IS NOT NULL
    GROUP BY ALL
)
SELECT source_system, month, whole::DOUBLE AS billed, final_day::DOUBLE AS on_last_day,
       late::DOUBLE AS issued_late, (final_day + late)::DOUBLE AS unfetched,
       (final_day + late) / nullif(whole, 0) AS unfetched_share
FROM months

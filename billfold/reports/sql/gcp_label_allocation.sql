WITH charges AS (
    SELECT source_system, date_trunc('month', usage_start_time)::DATE AS month, currency,
           [entry.value FOR entry IN labels IF entry.key = 'team' AND entry.value <> ''][1] AS team,
           coalesce(cost, 0) AS charged
    FROM gcp_line_items
    WHERE usage_start_time IS NOT NULL
)
SELECT source_system, month, currency, team, count(*) AS line_count, sum(charged)::DOUBLE AS cost,
       sum(charged) / nullif(sum(sum(charged)) OVER (PARTITION BY source_system, month, currency), 0) AS share
FROM charges
GROUP BY source_system, month, currency, team

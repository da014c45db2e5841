WITH projects AS (
    SELECT source_system, date_trunc('month', usage_start_time)::DATE AS month, currency,
           project.id AS project_id, coalesce(sum(cost), 0) AS own
    FROM gcp_line_items
    WHERE usage_start_time IS NOT NULL
    GROUP BY ALL
), bills AS (
    SELECT *, sum(if(project_id IS NULL, own, 0)) OVER same_bill AS pool,
           sum(if(project_id IS NOT NULL AND own > 0, own, 0)) OVER same_bill AS base
    FROM projects
    WINDOW same_bill AS (PARTITION BY source_system, month, currency)
)
SELECT source_system, month, currency, project_id, own::DOUBLE AS direct_cost,
       if(own > 0, pool::DOUBLE * own / base, 0) AS allocated_cost, direct_cost + allocated_cost AS total_cost
FROM bills
WHERE project_id IS NOT NULL
UNION ALL
SELECT source_system, month, currency, NULL, 0, pool, pool
FROM bills
WHERE project_id IS NULL AND base = 0 AND pool <> 0

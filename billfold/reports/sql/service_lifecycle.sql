WITH active AS (
    SELECT source_system, resource_group, region, date_trunc('month', start_date)::DATE AS month,
           min(start_date) AS first_day, max(start_date) AS final_day, sum(amount)::DOUBLE AS amount
    FROM clean_spendings
    WHERE clean_spendings.amount > 0
    GROUP BY ALL
), months AS (
    SELECT *, list(month) OVER (PARTITION BY source_system, resource_group, region) AS active_months,
           (month - INTERVAL 1 MONTH)::DATE AS month_before, (month + INTERVAL 1 MONTH)::DATE AS month_after
    FROM active
)
SELECT source_system, resource_group, region, month,
       if(month = list_min(active_months), 'started', 'resumed') AS event, first_day AS event_day, amount
FROM months
WHERE NOT list_contains(active_months, month_before)
UNION ALL
SELECT source_system, resource_group, region, month_after, 'stopped', final_day, amount
FROM months
WHERE NOT list_contains(active_months, month_after)
  AND month_after <= (SELECT max(start_date) FROM clean_spendings)
